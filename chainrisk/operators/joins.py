"""Lookups of receipts and balance snapshots, written as aggregate-then-join.

Each lookup table is first reduced to one row per key (latest fetch wins) with a keyed
aggregate that combines map-side, then joined with a left equi-join. Neither side is forced to
broadcast: both grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.functions.units import wei_to_eth
from chainrisk.operators.skew import hot_keys, hot_split_left_join
from chainrisk.operators.validation import latest_per_key


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """One receipt per hash: the one fetched last."""
    return latest_per_key(receipts.select("hash", "gas_used", "status", "logs", "fetched_at"), "hash", ["fetched_at"])


def join_receipts(txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Actual gas, status and log count per transaction; null when no receipt matches the hash."""
    r = latest_receipts(receipts).select(
        F.col("hash").alias("_r_hash"),
        F.col("gas_used").alias("receipt_gas_used"),
        F.col("status"),
        F.col("logs").alias("log_count"),
    )
    j = txs.join(r, txs["hash"] == r["_r_hash"], "left")
    return j.select(
        F.col("hash").alias("transaction_hash"),
        F.col("gas_used").alias("gas_limit"),
        "receipt_gas_used",
        F.col("status").cast("int").alias("status"),
        F.col("log_count").cast("int").alias("log_count"),
    )


def latest_balances(balances: DataFrame) -> DataFrame:
    """One snapshot per address string: the largest block, then the latest fetch."""
    return latest_per_key(balances.select("address", "block_number", "fetched_at", "balance"),
                          "address", ["block_number", "fetched_at"])


def join_balances(txs: DataFrame, balances: DataFrame) -> DataFrame:
    """Sender and receiver balance in ETH from the latest snapshot; 0 when unknown or null.

    Addresses match exactly, so other casings of an account find no snapshot.
    """
    snap = latest_balances(balances).select("address", wei_to_eth("balance").alias("eth"))
    s = snap.select(F.col("address").alias("_s_addr"), F.col("eth").alias("sender_balance"))
    r = snap.select(F.col("address").alias("_r_addr"), F.col("eth").alias("receiver_balance"))
    rows = txs.select("hash", "from_address", "to_address")
    hot_senders, hot_receivers = hot_keys(rows, ["from_address", "to_address"])
    j = hot_split_left_join(rows, "from_address", s, "_s_addr", hot_senders)
    j = hot_split_left_join(j, "to_address", r, "_r_addr", hot_receivers)
    return j.select(
        F.col("hash").alias("transaction_hash"),
        "from_address",
        "to_address",
        F.coalesce("sender_balance", F.lit(0.0)).alias("sender_balance"),
        F.coalesce("receiver_balance", F.lit(0.0)).alias("receiver_balance"),
    )
