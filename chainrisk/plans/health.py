"""Health reports over landed transactions, receipts, the prediction log and analyst verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainrisk.operators import health
from chainrisk.plans.features import engineer_features_job, valid_transactions
from chainrisk.sources.tables import read_table


def receipt_failure_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return health.receipt_failure_rates(valid_transactions(spark, root), read_table(spark, root, "tx_receipts"))


def late_landings_job(spark: SparkSession, root: str) -> DataFrame:
    return health.late_landings(read_table(spark, root, "chain_txs"))


def score_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return health.score_drift(read_table(spark, root, "prediction_log"))


def response_times_job(spark: SparkSession, root: str) -> DataFrame:
    return health.response_times(read_table(spark, root, "prediction_log"))


def rule_effectiveness_job(spark: SparkSession, root: str) -> DataFrame:
    return health.rule_effectiveness(engineer_features_job(spark, root), read_table(spark, root, "fraud_reports"))
