"""Health of collectors, contracts, served models and rules, as small grouped reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainrisk.functions.rules import RISK_RULE_WEIGHTS
from chainrisk.functions.units import utc_date
from chainrisk.operators.features import fired_rules_column
from chainrisk.operators.joins import latest_receipts
from chainrisk.operators.monitoring import latest_verdicts
from chainrisk.operators.quantiles import group_quantiles
from chainrisk.operators.scoring import unique_events

SLOW_MS = 1000
LATE_SECONDS = 3600


def receipt_failure_rates(txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per called contract: receipts, how many failed, and the gas that the failed ones burned.

    ``txs`` are valid current transactions. A contract is a receiver that was called with input at
    least once; other transfers to it count too. Addresses are lower-cased.
    """
    joined = txs.select("hash", F.lower("to_address").alias("contract"), (F.length("input") > 2).alias("call")).join(
        latest_receipts(receipts).select("hash", "status", "gas_used"), "hash", "left")
    failed = F.col("status") == 0
    figures = joined.where("contract IS NOT NULL").groupBy("contract").agg(
        F.count("status").alias("receipts"), F.count_if(failed).alias("failed"),
        F.coalesce(F.sum(F.when(failed, F.col("gas_used"))), F.lit(0)).alias("gas_burned"),
        F.coalesce(F.bool_or("call"), F.lit(False)).alias("called"))
    return figures.where("called AND receipts > 0").select(
        "contract", "receipts", "failed", (F.col("failed") / F.col("receipts")).alias("failure_rate"), "gas_burned")


def late_landings(txs: DataFrame) -> DataFrame:
    """Per landing date: landed rows, those over an hour after their block, and the widest delay."""
    delay = F.unix_micros("landed_at") / 1e6 - F.col("timestamp")
    return txs.groupBy(utc_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > LATE_SECONDS).alias("late_rows"),
        F.max(delay).alias("widest_delay_seconds"))


def score_drift(log: DataFrame) -> DataFrame:
    """Per model version and date: mean confidence and flagged share, and their change since its first date."""
    confidence = F.coalesce(F.nanvl("confidence", F.lit(0.5)), F.lit(0.5))
    daily = unique_events(log).groupBy("model_version", utc_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(confidence).alias("mean_confidence"),
        F.avg((confidence > 0.6).cast("double")).alias("flagged_share"))
    by_day = Window.partitionBy("model_version").orderBy("day")
    change = {c: F.col(c) - F.first(c).over(by_day) for c in ("mean_confidence", "flagged_share")}
    return daily.select("*", change["mean_confidence"].alias("confidence_change"),
                        change["flagged_share"].alias("flagged_share_change"))


def response_times(log: DataFrame) -> DataFrame:
    """Per model version and date: latency quantiles, the slowest prediction and the share above a second."""
    events = unique_events(log).select("model_version", utc_date("logged_at").alias("day"), "latency_ms")
    keys = ["model_version", "day"]
    figures = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("predictions"), F.max("latency_ms").alias("max_ms"),
        F.avg((F.col("latency_ms") > SLOW_MS).cast("double")).alias("slow_share"))
    quantiles = group_quantiles(events, keys, "latency_ms", {"median_ms": 0.5, "p95_ms": 0.95})
    return figures.join(quantiles, keys, "left").select(
        *keys, "predictions", "median_ms", "p95_ms", "max_ms", "slow_share")


def rule_effectiveness(features: DataFrame, reports: DataFrame) -> DataFrame:
    """Per risk rule: how often it fires, and how analysts judged the transactions it fired on."""
    judged = features.select(F.lower("transaction_hash").alias("hash_key"), fired_rules_column().alias("fired")).join(
        latest_verdicts(reports), "hash_key", "left")
    # Rule 0 stands for all rows, whichever rules fired.
    counts = judged.select(F.explode(F.concat(F.array(F.lit(0)), F.col("fired").cast("array<int>"))).alias("rule"), "truth").groupBy(
        "rule").agg(F.count(F.lit(1)).alias("fired"), F.count("truth").alias("judged"),
                    F.count_if(F.col("truth") == 1).alias("confirmed"))
    weights = features.sparkSession.createDataFrame(
        [(rule, hundredths / 100) for rule, hundredths in RISK_RULE_WEIGHTS], "rule int, weight double")
    every = counts.where("rule = 0").select(F.col("confirmed").alias("all_confirmed"))
    none = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("fired", "judged", "confirmed")}
    rows = weights.join(F.broadcast(counts), "rule", "left").select("rule", "weight", *none.values())
    return rows.join(F.broadcast(every), F.lit(True), "left").select(
        "rule", "weight", *none, (F.col("confirmed") / F.greatest("judged", F.lit(1))).alias("precision"),
        (F.col("confirmed") / F.greatest(F.coalesce("all_confirmed", F.lit(0)), F.lit(1))).alias("recall"))
