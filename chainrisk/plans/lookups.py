"""Lookup, privacy and cleaning jobs over the landed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.operators import cleaning, joins, privacy
from chainrisk.plans.features import valid_transactions
from chainrisk.sources.tables import read_table

# Scoring-request columns that are imputed.
REQUEST_NUMERIC = ["value", "gas_price", "gas_used"]


def join_receipts_job(spark: SparkSession, root: str) -> DataFrame:
    return joins.join_receipts(valid_transactions(spark, root), read_table(spark, root, "tx_receipts"))


def join_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return joins.join_balances(valid_transactions(spark, root), read_table(spark, root, "address_balances"))


def pseudonymize_job(spark: SparkSession, root: str, salt: str = "") -> DataFrame:
    txs = privacy.pseudonymize(valid_transactions(spark, root), salt=salt)
    return txs.select(F.col("hash").alias("transaction_hash"), "from_address_hash", "to_address_hash")


def audit_hash_job(spark: SparkSession, root: str) -> DataFrame:
    return privacy.audit_hash(read_table(spark, root, "chain_txs"))


def verify_integrity_job(spark: SparkSession, root: str) -> DataFrame:
    return privacy.verify_integrity(read_table(spark, root, "chain_txs"))


def secure_id_job(spark: SparkSession, root: str) -> DataFrame:
    return privacy.secure_id(valid_transactions(spark, root))


def mask_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return privacy.mask_columns(read_table(spark, root, "address_balances"))


def encrypt_columns_job(spark: SparkSession, root: str, key: bytes | str) -> DataFrame:
    """Encrypts the sensitive fields of the balance snapshots under ``key``."""
    return privacy.encrypt_columns(read_table(spark, root, "address_balances"), key)


def impute_median_job(spark: SparkSession, root: str, approximate: bool = False) -> DataFrame:
    requests = read_table(spark, root, "score_requests").select("request_id", *REQUEST_NUMERIC)
    return cleaning.impute_median(requests, REQUEST_NUMERIC, approximate=approximate)


def approx_impute_median_job(spark: SparkSession, root: str) -> DataFrame:
    return impute_median_job(spark, root, approximate=True)


def _feature_hashes(spark: SparkSession, root: str) -> DataFrame:
    """The hashes of all feature rows: those of the valid current transactions."""
    return valid_transactions(spark, root).select(F.col("hash").alias("transaction_hash"))


def train_test_split_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.train_test_split(_feature_hashes(spark, root))


def fast_train_test_split_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fast_train_test_split(_feature_hashes(spark, root))


def recent_transactions(txs: DataFrame, head: int | None = None, hours: int = 24,
                        blocks_per_hour: int = 300) -> DataFrame:
    """Rows whose block lies in ``[max(0, head - 300 * hours), head]``; a block-range filter.

    With no ``head`` the largest block number is used (a one-row aggregate joined back), so
    the filter stays a single lazy plan; a literal head lets the scan prune row groups.
    """
    span = blocks_per_hour * hours
    if head is not None:
        lo = max(0, head - span)
        return txs.where(F.col("block_number").between(lo, head))
    bounds = txs.agg(F.max("block_number").alias("_head")).select(
        "_head", F.greatest(F.col("_head") - span, F.lit(0)).alias("_lo"))
    j = txs.crossJoin(F.broadcast(bounds))
    return j.where(F.col("block_number").between(F.col("_lo"), F.col("_head"))).drop("_head", "_lo")


def recent_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_transactions(read_table(spark, root, "chain_txs"))
