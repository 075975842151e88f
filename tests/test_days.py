"""Day tables: expiry through the manifest alone, kept files untouched, nothing more on a second run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from chainrisk.sources.days import DayTable, expire_old_data
from chainrisk.sources.tables import read_table


def files(folder):
    found = {os.path.join(place, name) for place, _, names in os.walk(folder) for name in names}
    return {path: os.stat(path).st_mtime_ns for path in found}


def landed(spark, path, days):
    rows = spark.createDataFrame([(i, dt.datetime(2025, 1, day, hour)) for i, (day, hour) in enumerate(days)], "id int, landed_at timestamp")
    table = DayTable(spark, path, "landed_at")
    table.append(rows)
    return table


def test_old_days_leave_all_tables(spark, scratch):
    days = [(1, 0), (1, 0), (9, 23), (10, 0), (20, 5)]
    tables = {"a": landed(spark, f"{scratch}/a", days), "b": landed(spark, f"{scratch}/b", [(2, 1), (3, 1)]),
              "none": landed(spark, f"{scratch}/none", [])}
    tables["a"].append(tables["a"].read().where("id = 4"))
    before = files(f"{scratch}/a/landings")
    report = {r["table_name"]: tuple(r)[1:] for r in expire_old_data(tables, days=10).collect()}
    assert report == {"a": (6, 3, 3, dt.date(2025, 1, 10)), "b": (2, 2, 0, None), "none": (0, 0, 0, None)}
    assert sorted(r["id"] for r in tables["a"].read().collect()) == [3, 4, 4]
    assert tables["b"].read().count() == tables["none"].read().count() == 0
    assert files(f"{scratch}/a/landings") == before
    assert sorted(str(r["day"]) for r in tables["a"].unlisted().collect()) == ["2025-01-01", "2025-01-09"]
    versions = tables["a"].versions()
    again = {r["table_name"]: tuple(r)[1:] for r in expire_old_data(tables, days=10, as_of=dt.datetime(2025, 1, 20)).collect()}
    assert again == {"a": (3, 0, 3, dt.date(2025, 1, 10)), "b": (0, 0, 0, None), "none": (0, 0, 0, None)}
    assert tables["a"].versions() == versions


def test_rows_come_back_as_they_were(spark, data_root, scratch):
    for name, time in (("chain_blocks", "landed_at"), ("tx_receipts", "fetched_at")):
        rows = read_table(spark, f"{data_root}/odd", name)
        table = DayTable(spark, f"{scratch}/{name}", time)
        table.append(rows)
        assert table.read().schema == rows.schema
        assert sorted(map(str, table.read().collect())) == sorted(map(str, rows.collect()))
