"""Feature files read back as written, and each run leaves a record of what it held."""

from __future__ import annotations

import gzip
import glob
import logging
import os

import pytest
from pyspark.sql import types as T
from chainrisk.operators.features import network_profile
from chainrisk.plans.lookups import recent_transactions
from chainrisk.sources import files
from chainrisk.sources.tables import read_table

SCHEMA = T.StructType().add("name", "string").add("x", "double").add("n", "long").add("ok", "boolean")
ROWS = [("a,b", 0.1, 1, True), ('say "hi"', 1e-300, -(2**63), False), (None, None, None, None), ("é", 1 / 3, 2**63 - 1, True),
        ("x", float("inf"), 0, None)]


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_csv_round_trip(spark, scratch, caplog, compression):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    with caplog.at_level(logging.WARNING):
        files.write_csv(rows, f"{scratch}/csv", compression)
    assert {"features.x: 1 null values", "features.x: 1 infinite values"} <= {r.args[0] for r in caplog.records if r.args}
    assert sorted(files.read_csv(spark, f"{scratch}/csv", SCHEMA).collect(), key=str) == sorted(rows.collect(), key=str)
    part = max(glob.glob(f"{scratch}/csv/part-*"), key=os.path.getsize)
    assert part.endswith(".gz") == (compression == "gzip")
    with (gzip.open if compression else open)(part, "rt", encoding="utf-8") as text:
        assert text.readline() == "name,x,n,ok\n"


def test_rows_that_only_one_table_has_are_counted(spark):
    columns = "id long, name string, value double"
    left = spark.createDataFrame([(1, "a", 0.0), (1, "a", 0.0), (2, None, None), (3, "c", 1.5)], columns)
    right = spark.createDataFrame([(1, "a", -0.0), (2, None, None), (3, "c", 1.25)], columns)
    assert files.count_differences(left, right) == 3
    assert files.count_differences(left, left) == files.count_differences(left.limit(0), right.limit(0)) == 0
