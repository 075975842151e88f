"""Weekly backtests: counts equal plain Python, and nothing after a release changes its model."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chainrisk.plans import backtesting
from chainrisk.plans.investigation import build_training_set_job
from chainrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    return build_training_set_job(spark, root), read_table(spark, root, "fraud_reports")


@pytest.fixture(scope="module")
def releases(tables):
    return backtesting.backtest_model(*tables).collect()


def seconds(moment: dt.datetime) -> float:
    return moment.replace(tzinfo=dt.timezone.utc).timestamp()


def test_counts_equal_plain_python(tables, releases):
    rows = tables[0].collect()
    reports = sorted(tables[1].withColumn("at", F.unix_micros("reported_at") / 1e6).collect(), key=lambda r: (r["at"], r["report_id"]))
    start = min(r["timestamp"] for r in rows) // 86400 * 86400
    assert [seconds(dt.datetime.combine(r["release"], dt.time())) for r in releases] == list(
        range(start + 7 * 86400, max(r["timestamp"] for r in rows) + 1, 7 * 86400))
    for r in releases:
        release = seconds(dt.datetime.combine(r["release"], dt.time()))
        known = {p["transaction_hash"].strip().lower(): p["label"] for p in reports if p["at"] < release}
        train = [known[t["transaction_hash"].lower()] for t in rows
                 if t["timestamp"] < release and t["transaction_hash"].lower() in known]
        test = [t["label"] for t in rows if release <= t["timestamp"] < release + 7 * 86400]
        assert (r["train_rows"], r["train_frauds"], r["test_rows"], r["test_frauds"]) == (len(train), sum(train), len(test), sum(test))
        if 0 < sum(train) < len(train):
            assert r["train_accuracy"] >= max(sum(train), len(train) - sum(train)) / len(train)
            assert 0 <= r["caught"] <= r["test_frauds"] and 0 <= r["false_alarms"] <= r["test_rows"] - r["test_frauds"]
        else:
            assert (r["caught"], r["false_alarms"], r["train_accuracy"]) == (None, None, None)
    assert any(r["train_accuracy"] is not None for r in releases)


def test_no_rows_and_unknown_algorithm(tables):
    rows, reports = tables
    assert backtesting.backtest_model(rows.where("false"), reports).collect() == []
    with pytest.raises(ValueError):
        backtesting.backtest_model(rows, reports, "gradient_boosting")
