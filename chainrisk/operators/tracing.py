"""Follows money from confirmed fraud through later transfers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainrisk.functions.text import hash_key
from chainrisk.operators.monitoring import latest_verdicts
from chainrisk.operators.skew import hot_keys
from chainrisk.sources import store


def transfers_with_verdicts(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """``sender, receiver, timestamp, is_fraud`` of all transactions that move ETH, addresses lower-cased."""
    frauds = latest_verdicts(reports).where("truth = 1").select("hash_key", F.lit(True).alias("is_fraud"))
    moved = txs.where("value > 0").select(
        hash_key("hash").alias("hash_key"), F.lower("from_address").alias("sender"),
        F.lower("to_address").alias("receiver"), "timestamp")
    return moved.join(frauds, "hash_key", "left").select(
        "sender", "receiver", "timestamp", F.coalesce("is_fraud", F.lit(False)).alias("is_fraud"))


def trace_funds(transfers: DataFrame, path: str, hot: Sequence[str] | None = None) -> DataFrame:
    """Every address that money of a fraud can have reached: ``address, hops, first_reached``.

    A chain starts with a fraud; each further transfer is sent by the last receiver, at a strictly later
    time. ``hops`` is the length of the shortest chain to the address, ``first_reached`` the earliest time
    at which any chain, perhaps a longer one, gets there.

    Round by round the chains grow by one transfer. One time per address is enough to go on from, since
    whoever has the money earlier can use every transfer that is sent later. So a round only extends
    addresses that the last one reached for the first time or earlier than before; it stores them as a
    batch of the table at ``path``, and the result is a summary of all batches. The transfers are
    shuffled once and stay where they are; those of hot senders are spread over many partitions, to each
    of which the sender's arrival is sent (``hot`` names such senders, if known).
    """
    spark = transfers.sparkSession
    starts = transfers.where("is_fraud").groupBy(F.col("receiver").alias("address")).agg(
        F.min("timestamp").alias("first_reached"))
    store.put(starts.withColumn("hops", F.lit(1)), path, 1)
    earliest = store.read(spark, path).agg(F.min("first_reached")).first()[0]
    if earliest is not None:
        spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
        hot = hot_keys(transfers, ["sender"])[0] if hot is None else hot
        slot = F.when(F.col("sender").isin(*hot), F.pmod(F.hash("receiver", "timestamp"), F.lit(spread))).otherwise(0)
        later = transfers.where(F.col("timestamp") > earliest).select("sender", "receiver", "timestamp", slot.alias("slot"))
        later = later.repartition(spread, "sender", "slot").persist(StorageLevel.MEMORY_AND_DISK)
        slots = F.when(F.col("sender").isin(*hot), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
        hops = 1
        while _extend(later, slots, path, hops):
            hops += 1
        later.unpersist()
    reached = store.read(spark, path).groupBy("address")
    return reached.agg(F.min("hops").alias("hops"), F.min("first_reached").alias("first_reached"))


def _extend(later: DataFrame, slots: F.Column, path: str, hops: int) -> bool:
    """Adds the addresses that one more transfer reaches, or reaches earlier; False if there are none."""
    stored = store.read(later.sparkSession, path)
    last = stored.where(F.col(store.BATCH) == store.batch_name(hops)).select(
        F.col("address").alias("sender"), F.col("first_reached").alias("arrived"))
    sent = later.join(last.withColumn("slot", F.explode(slots)), ["sender", "slot"]).where("timestamp > arrived")
    found = sent.groupBy(F.col("receiver").alias("address")).agg(F.min("timestamp").alias("first_reached"))
    known = stored.groupBy("address").agg(F.min("first_reached").alias("known"))
    better = found.join(known, "address", "left").where("known IS NULL OR first_reached < known")
    store.put(better.select("address", "first_reached", F.lit(hops + 1).alias("hops")), path, hops + 1)
    return not store.read(later.sparkSession, path).where(F.col(store.BATCH) == store.batch_name(hops + 1)).isEmpty()
