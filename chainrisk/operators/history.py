"""What was known about an address before a point in time, for training without hindsight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainrisk.functions.text import hash_key
from chainrisk.functions.units import wei_to_eth
from chainrisk.operators.features import basic_features
from chainrisk.operators.monitoring import latest_verdicts

PERIOD_SECONDS = 86_400


def history_before(txs: DataFrame, address: str, counterparty: str) -> DataFrame:
    """For each address and each second in which it acts, its totals over all strictly earlier seconds.

    ``wei, n, counterparties, first_time, last_time``; the times are null without history. A
    counterparty counts from its first transaction with the address on, so distinct ones add up like
    amounts. Running sums are taken in two levels, over the days before and within the day. A window
    therefore holds one row per day, or one per second of a day, of one address, and never all
    transactions of a hot one.
    """
    sums = ["wei", "n", "counterparties"]
    no_wei = F.lit(0).cast("decimal(38,0)")
    acts = txs.select(F.col(address).alias("address"), "timestamp", F.col("value").alias("wei"),
                      F.lit(1).alias("n"), F.lit(0).alias("counterparties"))
    first_contacts = txs.groupBy(F.col(address).alias("address"), counterparty).agg(F.min("timestamp").alias("timestamp"))
    contacts = first_contacts.select("address", "timestamp", no_wei.alias("wei"), F.lit(0).alias("n"),
                                     F.lit(1).alias("counterparties"))
    moments = acts.unionByName(contacts).groupBy("address", "timestamp").agg(*[F.sum(c).alias(c) for c in sums])
    moments = moments.withColumn("period", F.floor(F.col("timestamp") / PERIOD_SECONDS))

    def before(window, column, how=F.sum):
        return how(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    periods = moments.groupBy("address", "period").agg(
        *[F.sum(c).alias(c) for c in sums], F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    by_period = Window.partitionBy("address").orderBy("period")
    earlier = periods.select(
        "address", "period", *[before(by_period, c).alias(f"earlier_{c}") for c in sums],
        before(by_period, "first_time", F.min).alias("earlier_first"), before(by_period, "last_time", F.max).alias("earlier_last"))
    in_period = Window.partitionBy("address", "period").orderBy("timestamp")
    zero = F.lit(0)
    return moments.join(earlier, ["address", "period"]).select(
        "address", "timestamp",
        *[(F.coalesce(before(in_period, c), zero) + F.coalesce(f"earlier_{c}", zero)).alias(c) for c in sums],
        F.coalesce("earlier_first", before(in_period, "timestamp", F.min)).alias("first_time"),
        F.coalesce(before(in_period, "timestamp", F.max), "earlier_last").alias("last_time"))


def training_set(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Every judged transaction with its verdict and the history that stood before its second.

    ``txs`` holds one row per hash. Transactions of the same second never count, and later ones change
    nothing. Only the history of addresses in judged transactions is summed.
    """
    verdicts = latest_verdicts(reports).withColumnRenamed("truth", "label")
    judged = basic_features(txs, extra=["timestamp"]).withColumn("hash_key", hash_key("transaction_hash")).join(verdicts, "hash_key")

    def history(address: str, counterparty: str, prefix: str) -> DataFrame:
        needed = judged.select(address).distinct()
        known = history_before(txs.join(needed, address, "left_semi"), address, counterparty)
        return known.select(F.col("address").alias(address), "timestamp",
                            *[F.col(c).alias(f"{prefix}_{c}") for c in known.columns[2:]])

    # A judged transaction is itself one of the moments, so inner joins lose none.
    rows = judged.join(history("from_address", "to_address", "s"), ["from_address", "timestamp"])
    rows = rows.join(history("to_address", "from_address", "r"), ["to_address", "timestamp"])
    sent = wei_to_eth("s_wei")
    average = F.when(F.col("s_n") > 0, sent / F.when(F.col("s_n") > 0, F.col("s_n"))).otherwise(0.0)
    age = (F.col("s_last_time") - F.col("s_first_time")).cast("double") / 3600.0
    return rows.select(
        "transaction_hash", "timestamp", F.col("label").cast("int").alias("label"), "transaction_amount", "gas_price",
        "gas_used", "is_contract_interaction", sent.alias("sender_total_sent"),
        F.col("s_n").cast("long").alias("sender_transaction_count"), average.alias("sender_avg_transaction_value"),
        F.col("s_counterparties").cast("long").alias("sender_unique_recipients"),
        F.coalesce(age, F.lit(0.0)).alias("sender_account_age_hours"), wei_to_eth("r_wei").alias("receiver_total_received"),
        F.col("r_counterparties").cast("long").alias("receiver_unique_senders"))
