"""What a model retrained every week would have caught, given only what was known at each release."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainrisk.functions.text import hash_key
from chainrisk.operators import ml
from chainrisk.operators.monitoring import latest_verdicts
from chainrisk.plans.investigation import build_training_set_job
from chainrisk.session import materialize
from chainrisk.sources.tables import read_table

DAY = 86_400
WEEK = 7 * DAY
RESULT = ("release date, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint, "
          "caught bigint, false_alarms bigint, train_accuracy double")


def rows_at_release(rows: DataFrame, reports: DataFrame, release: int) -> DataFrame:
    """The rows to train on, with the verdicts of that time, and those of the week after, with their final ones."""
    known = latest_verdicts(reports.where(F.col("reported_at") < F.timestamp_seconds(F.lit(release))))
    dated = rows.where(F.col("timestamp") < release + WEEK).withColumn("hash_key", hash_key("transaction_hash"))
    label = F.when(F.col("timestamp") < release, F.col("truth")).otherwise(F.col("label")).cast("int")
    return dated.join(known, "hash_key", "left").withColumn("label", label).where("label IS NOT NULL").drop("hash_key", "truth")


def judge_release(labelled: DataFrame, release: int, algorithm: str, seed: int) -> dict:
    """Trains on the rows before ``release`` and counts what the model gets right on both sides of it."""
    before, fraud = F.col("timestamp") < release, F.col("label") == 1
    figures = labelled.agg(
        F.count_if(before).alias("train_rows"), F.count_if(before & fraud).alias("train_frauds"),
        F.count_if(~before).alias("test_rows"), F.count_if(~before & fraud).alias("test_frauds")).first().asDict()
    if figures["train_frauds"] in (0, figures["train_rows"]):
        return figures | dict.fromkeys(("caught", "false_alarms", "train_accuracy"))
    columns = [f.name for f in labelled.schema if isinstance(f.dataType, T.NumericType) and f.name not in ("timestamp", "label")]
    model = ml.fit_model(labelled.where(before), algorithm, seed, columns=columns)
    judged = labelled.select("transaction_hash", "timestamp", "label").join(model.predict(labelled), "transaction_hash")
    flagged = F.col("prediction") == 1
    return figures | judged.agg(
        F.count_if(~before & flagged & fraud).alias("caught"), F.count_if(~before & flagged & ~fraud).alias("false_alarms"),
        F.avg(F.when(before, (flagged == fraud).cast("double"))).alias("train_accuracy")).first().asDict()


def backtest_model(rows: DataFrame, reports: DataFrame, algorithm: str = "random_forest", seed: int = 42) -> DataFrame:
    """One row per weekly release: what its model learned from, and what it would have caught in the week after.

    ``rows`` are judged transactions with the history that stood before each of them. Releases are a week
    apart, the first one a week after the first day. Without both labels there is no model, and its
    figures are null. An empty table gives no rows.
    """
    if algorithm not in ml.ALGORITHMS:
        raise ValueError(f"unknown algorithm {algorithm!r}; expected one of {ml.ALGORITHMS}")
    first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    releases = [] if first is None else range(first // DAY * DAY + WEEK, last + 1, WEEK)
    found = []
    for release in releases:
        labelled = materialize(rows_at_release(rows, reports, release), "backtest")
        day = dt.datetime.fromtimestamp(release, dt.timezone.utc).date()
        found.append({"release": day} | judge_release(labelled, release, algorithm, seed))
    return rows.sparkSession.createDataFrame(found, RESULT)


def backtest_model_job(spark: SparkSession, root: str, algorithm: str = "random_forest") -> DataFrame:
    return backtest_model(build_training_set_job(spark, root), read_table(spark, root, "fraud_reports"), algorithm)
