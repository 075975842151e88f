"""Hourly service alerts: the stream equals the whole table read at once, whatever stops it."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from chainrisk.schemas import PREDICTION_LOG
from chainrisk.sources import store
from chainrisk.sources.tables import read_table
from chainrisk.streaming import service

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
COLUMNS = ["hour", "alert", "events", "value", "threshold"]


def land(folder: str, name: str, events: list[tuple]) -> None:
    """Writes made-up events, each given as (event_id, minutes after the start, prediction, latency)."""
    os.makedirs(folder, exist_ok=True)
    rows = [{"event_id": i, "logged_at": START + dt.timedelta(minutes=m), "prediction": p, "latency_ms": ms} for i, m, p, ms in events]
    schema = pa.schema([("event_id", pa.int64()), ("logged_at", pa.timestamp("us", "UTC")),
                        ("prediction", pa.int32()), ("latency_ms", pa.float64())])
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


def alerts(spark, base):
    return sorted(((r["hour"].hour, r["alert"], r["events"], r["value"]) for r in
                   store.read(spark, f"{base}/alerts").collect()))


def test_hours_close_once(spark, scratch):
    source, base, ck = f"{scratch}/source", f"{scratch}/store", f"{scratch}/ck"

    def run():
        service.stream_service_alerts(spark, source, base, ck, max_files=1).awaitTermination()

    # Hour 0 is above both thresholds, with one event shipped twice. Hour 1 only meets them.
    land(source, "a", [(1, 0, 1, 3000.0), (1, 0, 1, 3000.0), (2, 59, 0, 1000.0)])
    run()
    land(source, "b", [(i, 60 + i, int(i == 10), 1000.0) for i in range(10, 30)])
    run()
    assert store.read(spark, f"{base}/alerts") is None or alerts(spark, base) == []
    land(source, "c", [(40, 130, 1, 10.0)])
    run()
    both = [(0, "fraud_rate", 2, 0.5), (0, "latency", 2, 2000.0)]
    assert alerts(spark, base) == both
    # The last hour is not over at half past two, but is at three o'clock.
    service.close_last_hours(spark, source, base, now=START + dt.timedelta(minutes=150))
    assert alerts(spark, base) == both
    service.close_last_hours(spark, source, base, now=START + dt.timedelta(minutes=180))
    assert alerts(spark, base) == [*both, (2, "fraud_rate", 1, 1.0)]
    # The stream goes on and closes hour 2 itself; its alert is not repeated.
    land(source, "d", [(50, 400, 0, 10.0)])
    run()
    assert alerts(spark, base) == [*both, (2, "fraud_rate", 1, 1.0)]


def test_empty_log(spark, scratch):
    spark.createDataFrame([], PREDICTION_LOG).write.parquet(f"{scratch}/source")
    service.stream_service_alerts(spark, f"{scratch}/source", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    service.close_last_hours(spark, f"{scratch}/source", f"{scratch}/store")
    assert store.read(spark, f"{scratch}/store/alerts").count() == 0
