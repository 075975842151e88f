"""Alerts about hours in which the prediction service flags too much or answers too slowly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainrisk.operators.scoring import unique_events
from chainrisk.schemas import PREDICTION_LOG
from chainrisk.session import checkpoint_dir
from chainrisk.sources import store
from chainrisk.streaming.jobs import file_stream

HOUR = dt.timedelta(hours=1)
LATENESS = "1 hour"
FRAUD_RATE_LIMIT = 0.05
LATENCY_LIMIT_MS = 1000.0


def hourly_figures(events: DataFrame) -> DataFrame:
    """Per full hour: events, the share predicted as fraud and the mean latency. ``events`` hold no copies."""
    flagged = F.when(F.col("prediction") == 1, 1.0).otherwise(0.0)
    return events.groupBy(F.window("logged_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("events"), F.avg(flagged).alias("fraud_rate"), F.avg("latency_ms").alias("latency"),
    ).select(F.col("window.start").alias("hour"), "events", "fraud_rate", "latency")


def service_alerts(hours: DataFrame) -> DataFrame:
    """One row for each hour and figure above its threshold."""
    checks = F.array(*[
        F.struct(F.lit(name).alias("alert"), F.col(name).alias("value"), F.lit(limit).alias("threshold"))
        for name, limit in (("fraud_rate", FRAUD_RATE_LIMIT), ("latency", LATENCY_LIMIT_MS))])
    return hours.select("hour", "events", F.explode(checks).alias("c")).where("c.value > c.threshold").select(
        "hour", "c.alert", "events", "c.value", "c.threshold")


def close_hours(hours: DataFrame, store_dir: str, batch: int | str) -> None:
    """Appends the figures and alerts of complete hours, but for hours that another batch has closed.

    The alerts are written first: if the job stops in between, the hours still count as open, and the
    next attempt writes the same folders again.
    """
    closed = store.read_others(hours.sparkSession, f"{store_dir}/hours", batch)
    if closed is not None:
        hours = hours.join(closed.select("hour"), "hour", "left_anti")
    hours = hours.checkpoint(eager=True)
    store.put(service_alerts(hours), f"{store_dir}/alerts", batch)
    store.put(hours, f"{store_dir}/hours", batch)


def stream_service_alerts(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                          glob: str | None = None, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Checks each hour once the log has moved on, and appends its alerts to ``<store_dir>/alerts``.

    Spark keeps the open hours and the event ids of the last hour as state. Events over an hour late are
    left out. The newest hours stay open when the log falls silent; ``close_last_hours`` checks them.
    """
    checkpoint_dir(spark)
    events = file_stream(spark, source_dir, PREDICTION_LOG, glob, max_files).withWatermark("logged_at", LATENESS)
    hours = hourly_figures(events.dropDuplicatesWithinWatermark(["event_id"]))
    writer = hours.writeStream.queryName("stream_service_alerts").outputMode("append").option(
        "checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: close_hours(batch, store_dir, batch_id))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def close_last_hours(spark: SparkSession, source_dir: str, store_dir: str, glob: str | None = None,
                     now: dt.datetime | None = None) -> None:
    """Checks the hours that are over by ``now`` but that no later event has closed in the stream.

    Only events after the last closed hour are read. A stream that goes on later skips these hours.
    """
    checkpoint_dir(spark)
    reader = spark.read.schema(PREDICTION_LOG)
    log = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(source_dir)
    closed = store.read(spark, f"{store_dir}/hours")
    last = None if closed is None else closed.agg(F.max("hour")).first()[0]
    if last is not None:
        log = log.where(F.col("logged_at") >= F.lit(last + HOUR))
    over = F.col("hour") + F.expr("INTERVAL 1 HOUR") <= (F.current_timestamp() if now is None else F.lit(now))
    batch = "first" if last is None else f"after-{last:%Y%m%dT%H}"
    close_hours(hourly_figures(unique_events(log)).where(over), store_dir, batch)
