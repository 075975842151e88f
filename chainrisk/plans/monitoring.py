"""Monitoring and serving jobs over the prediction log, verdicts, requests and scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.operators import features as feat
from chainrisk.operators import monitoring, scoring
from chainrisk.plans.features import valid_transactions
from chainrisk.session import materialize
from chainrisk.sources.tables import read_table


def scored_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with the dashboard heuristic score, tier, flag and rule truth."""
    f = feat.engineer_features(valid_transactions(spark, root), extra=["block_number"], keep=materialize)
    return scoring.scored_transactions(f)


def _row_values(spark: SparkSession, root: str) -> DataFrame:
    """The scored columns that a transaction has by itself, without any profile."""
    return feat.basic_features(valid_transactions(spark, root)).select(
        F.timestamp_seconds(F.col("block_time").cast("long")).alias("timestamp"), "transaction_hash",
        F.col("transaction_amount").alias("value_eth"), "gas_price")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "prediction_log")


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fraud_reports")


def classification_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.classification_metrics(_log(spark, root), _reports(spark, root))


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.roc_auc(_log(spark, root), _reports(spark, root))


def daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.daily_metrics(_log(spark, root), _reports(spark, root))


def overview_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.overview_kpis(_log(spark, root))


def value_series_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.value_series(_row_values(spark, root))


def fraud_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.fraud_alerts(_log(spark, root))


def live_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.live_feed(_log(spark, root))


def audit_trail_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.audit_trail(_log(spark, root))


def scoring_throughput_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.scoring_throughput(_log(spark, root))


def histogram_job(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    scored = materialize(_row_values(spark, root), "row_values")
    return monitoring.histogram(scored, {"gas_price": F.col("gas_price"), "value_eth": F.col("value_eth")}, bins)


def risk_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return scoring.risk_tier(_log(spark, root))


def prediction_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.prediction_summary(read_table(spark, root, "score_requests"), _log(spark, root))


def normalize_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return scoring.normalize_requests(read_table(spark, root, "score_requests"))


def context_free_features_job(spark: SparkSession, root: str) -> DataFrame:
    return scoring.context_free_features(normalize_requests_job(spark, root))


def heuristic_score_job(spark: SparkSession, root: str, preset: str = "api") -> DataFrame:
    return scoring.heuristic_score(read_table(spark, root, "score_requests"), preset)


def tune_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    """Which flagging threshold would have served best, by model version."""
    return monitoring.tune_threshold(_log(spark, root), _reports(spark, root))
