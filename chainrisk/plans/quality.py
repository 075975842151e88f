"""Validation, data-quality and summary jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainrisk.operators import features as feat
from chainrisk.operators import summary, validation
from chainrisk.operators.joins import join_balances
from chainrisk.plans.features import engineer_features_job, valid_transactions
from chainrisk.schemas import TABLES
from chainrisk.session import materialize
from chainrisk.sources.tables import read_table

# Feature columns checked for outliers by default.
OUTLIER_COLUMNS = ["transaction_amount", "gas_price", "gas_used"]
# Text columns of the transaction table.
TEXT_COLUMNS = ["hash", "from_address", "to_address", "input"]


def validate_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed transaction row with its validity and full error list."""
    return validation.validate_transactions(read_table(spark, root, "chain_txs"))


def validate_blocks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed block row with its validity, errors and transaction count."""
    return validation.validate_blocks(read_table(spark, root, "chain_blocks"))


def validation_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Totals, pass rate and per-message counts of transaction validation."""
    checked = validation.with_transaction_errors(read_table(spark, root, "chain_txs"))
    return validation.validation_report(checked)


def table_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of the seven landed tables against their documented columns."""
    tables = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in TABLES}
    expected = {name: [f.name for f in schema.fields] for name, schema in TABLES.items()}
    return validation.table_quality(tables, expected)


def validate_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Model-input checks over the feature table joined with sender and receiver balances."""
    txs = valid_transactions(spark, root)
    f = feat.engineer_features(txs, keep=materialize)
    balances = join_balances(txs, read_table(spark, root, "address_balances")).select(
        "transaction_hash", "sender_balance", "receiver_balance")
    return validation.validate_features(f.join(balances, "transaction_hash"))


def zscore_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return validation.zscore_flags(engineer_features_job(spark, root), OUTLIER_COLUMNS)


def iqr_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles take a few passes, so the feature table is written once first."""
    return validation.iqr_flags(materialize(engineer_features_job(spark, root), "features"), OUTLIER_COLUMNS)


def approx_iqr_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return validation.iqr_flags(engineer_features_job(spark, root), OUTLIER_COLUMNS, approximate=True)


def categorical_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return summary.categorical_summary(read_table(spark, root, "chain_txs"), TEXT_COLUMNS)


def numeric_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact medians take a few passes, so the feature table is written once first."""
    return summary.numeric_summary(materialize(engineer_features_job(spark, root), "features"))


def chain_head_job(spark: SparkSession, root: str) -> DataFrame:
    return summary.chain_head(read_table(spark, root, "chain_blocks"))
