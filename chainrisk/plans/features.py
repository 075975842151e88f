"""Feature jobs: the feature table, profiles, the network profile and the riskiest transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainrisk.functions.text import packed_hash, short_key, unpacked_hash
from chainrisk.operators import features as feat
from chainrisk.operators.validation import current_transactions, split_valid, valid_current_transactions
from chainrisk.schemas import MODEL_FEATURE_COLUMNS
from chainrisk.session import materialize, new_run_dir
from chainrisk.sources.tables import read_table


def valid_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid current transactions of ``chain_txs``: rule-passing rows, latest landing per hash.

    Written once per job (see ``materialize``), since most jobs read them in several branches.
    """
    return materialize(valid_current_transactions(read_table(spark, root, "chain_txs")), "valid_transactions")


def engineer_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The 26-column feature table over all valid current transactions."""
    return feat.engineer_features(valid_transactions(spark, root), keep=materialize)


def model_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The columns of the feature table that models read: hash, risk score and numeric features.

    Features only compare addresses, and of the call data they use the length. So short keys, packed hashes
    and lengths go through the shuffles, which halves what they move.
    """
    valid, _ = split_valid(read_table(spark, root, "chain_txs"))
    short = valid.select(
        packed_hash("hash").alias("hash"), *[short_key(c).alias(c) for c in ("from_address", "to_address")],
        "value", "gas_price", "gas_used", "timestamp", feat.input_length(valid).alias("input_length"), "landed_at")
    txs = materialize(current_transactions(short).drop("landed_at"), "valid_transactions")
    return feat.engineer_features(txs, keep=materialize).select(
        unpacked_hash("transaction_hash").alias("transaction_hash"), "risk_score", *MODEL_FEATURE_COLUMNS)


def riskiest(features: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest risk scores (ties by hash), with the numbers of the rules that fired.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so only k rows per
    partition travel; the rank is numbered over those k rows.
    """
    order = [F.col("risk_score").desc(), F.col("transaction_hash").asc()]
    top = features.withColumn("fired_rules", feat.fired_rules_column()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "transaction_hash", "from_address", "to_address", "transaction_amount", "gas_price", "risk_score",
        F.col("fired_rules").cast("array<int>").alias("fired_rules"),
    )


def riskiest_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Which transactions are riskiest, and why: the top 100 by score with their fired rules."""
    return riskiest(engineer_features_job(spark, root))


def network_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return feat.network_profile(valid_transactions(spark, root))


def store_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Writes the profile table keyed by address and returns it read back from storage."""
    profiles.write.mode("overwrite").parquet(path)
    return profiles.sparkSession.read.parquet(path)


def build_address_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds the per-address profile of all valid current transactions and stores it."""
    profiles = feat.address_profiles(valid_transactions(spark, root))
    return store_profiles(profiles, new_run_dir(spark, "address_profiles"))


def address_risk_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per sending address: how many of its transactions score high, for watch lists."""
    return feat.address_risk_rollup(engineer_features_job(spark, root))
