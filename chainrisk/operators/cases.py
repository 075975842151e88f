"""Case files: everything the tables know about each reported transaction, in one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.functions.text import hash_key
from chainrisk.functions.units import wei_to_eth
from chainrisk.operators.scoring import unique_events

REPORT_FIELDS = ["report_id", "reported_at", "label", "category", "reporter", "note"]
PREDICTION_FIELDS = ["event_id", "logged_at", "model_version", "prediction", "confidence"]


def in_order(fields: Sequence[str], order: Sequence[str]) -> Column:
    """All rows of a group as an array of structs of ``fields``, sorted by ``order``."""
    rest = [f for f in fields if f not in order]
    rows = F.sort_array(F.collect_list(F.struct(*order, *rest)))
    return F.transform(rows, lambda r: F.struct(*[r[f].alias(f) for f in fields]))


def latest_match(rows: DataFrame, hash_col: str, time_col: str, fields: Sequence[Column]) -> DataFrame:
    """Per key the fields of the row with the latest time; of stored hashes that tie, the smallest wins."""
    earliness = F.struct(-F.unix_micros(time_col), F.col(hash_col))
    return rows.groupBy("hash_key").agg(F.min_by(F.struct(*fields), earliness).alias("found")).select("hash_key", "found.*")


def fraud_case_files(reports: DataFrame, log: DataFrame, txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per reported transaction: reports, verdict, served predictions, the transaction, its result.

    Hashes match without surrounding white space and lower-cased. Of the large tables only rows of reported
    transactions are grouped, so that an array is as long as one transaction's history.
    """
    cases = reports.withColumn("hash_key", hash_key("transaction_hash")).groupBy("hash_key").agg(
        in_order(REPORT_FIELDS, ["reported_at", "report_id"]).alias("reports"))

    def reported(rows: DataFrame, hash_col: str) -> DataFrame:
        keys = reports.select(hash_key("transaction_hash").alias("hash_key")).distinct()
        return rows.withColumn("hash_key", hash_key(hash_col)).join(keys, "hash_key", "left_semi")

    served = unique_events(reported(log, "transaction_hash")).groupBy("hash_key").agg(
        in_order(PREDICTION_FIELDS, ["logged_at", "event_id"]).alias("predictions"))
    landed = latest_match(reported(txs, "hash"), "hash", "landed_at", [
        F.col("from_address"), F.col("to_address"), wei_to_eth("value").alias("value_eth"), F.col("block_number")])
    results = latest_match(reported(receipts, "hash"), "hash", "fetched_at", [F.col("status").alias("receipt_status")])
    joined = cases.join(served, "hash_key", "left").join(landed, "hash_key", "left").join(results, "hash_key", "left")
    none = F.array().cast(served.schema["predictions"].dataType)
    return joined.select(
        F.col("hash_key").alias("transaction_hash"), F.element_at("reports", -1)["label"].cast("int").alias("verdict"),
        "from_address", "to_address", "value_eth", "block_number", F.col("receipt_status").cast("int").alias("receipt_status"),
        "reports", F.coalesce("predictions", none).alias("predictions"))
