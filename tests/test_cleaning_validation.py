"""Imputation, summaries, splits, validation messages and ROC AUC against brute force."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainrisk.operators import monitoring, summary, validation
from chainrisk.operators.quantiles import group_quantiles, with_rows_below
from chainrisk.schemas import CHAIN_TXS

NAN, INF = float("nan"), float("inf")


def test_summaries(spark):
    df = spark.createDataFrame([(1.0, "A"), (2.0, "B"), (3.0, "A"), (4.0, "B"), (5.0, "A")], "n double, c string")
    s = summary.numeric_summary(df).collect()[0]
    assert s["mean"] == 3.0 and math.isclose(s["std"], 1.5811388, rel_tol=1e-7) and s["median"] == 3.0
    c = summary.categorical_summary(df, ["c"]).collect()[0]
    assert (c["unique_count"], c["most_common"], c["most_common_count"]) == (2, "A", 3)


def test_transaction_messages_on_odd_rows(spark):
    import datetime as dt
    from decimal import Decimal
    good = "0x" + "a" * 64
    rows = [
        (good, "0x" + "1" * 40, None, Decimal(1), 1, 1, 1, 1, 1, "0x", dt.datetime(2025, 1, 1)),
        ("0x123", "0x" + "1" * 40 + " ", "0x" + "2" * 39, Decimal(-1), 1, 1, 1, 1, 1, "0x", dt.datetime(2025, 1, 1)),
        (good + "\n", "0x" + "1" * 40, "0x" + "2" * 40, Decimal(0), None, 0, 0, 0, 0, None, dt.datetime(2025, 1, 1)),
    ]
    out = validation.validate_transactions(spark.createDataFrame(rows, CHAIN_TXS)).collect()
    assert out[0]["errors"] == ["Missing required field: to_address"]
    assert out[1]["errors"] == [
        "Invalid format for hash: does not match pattern ^0x[a-fA-F0-9]{64}$",
        "Invalid format for from_address: does not match pattern ^0x[a-fA-F0-9]{40}$",
        "Invalid format for to_address: does not match pattern ^0x[a-fA-F0-9]{40}$",
        "Invalid value for value: must be >= 0",
    ]
    assert out[2]["errors"] == ["Missing required field: gas_price",
                                "Invalid format for hash: does not match pattern ^0x[a-fA-F0-9]{64}$"]
    rep = validation.validation_report(validation.with_transaction_errors(spark.createDataFrame(rows, CHAIN_TXS)))
    r = rep.collect()[0]
    assert (r["total_validations"], r["passed_validations"], r["total_errors"], r["unique_errors"]) == (3, 0, 7, 6)


def test_feature_messages(spark):
    df = spark.createDataFrame([("h1", None, NAN, INF, -INF, -1e-18, 0.0, 1.0)],
                               "transaction_hash string, transaction_amount double, gas_price double, gas_used double,"
                               " block_time double, sender_balance double, receiver_balance double,"
                               " network_transaction_frequency double")
    e = validation.validate_features(df).collect()[0]["errors"]
    assert e == ["Feature transaction_amount is None", "Feature gas_price is NaN", "Feature gas_used is infinite",
                 "Feature block_time is infinite", "Feature block_time value -inf outside valid range [0, inf]",
                 "Feature sender_balance value -1e-18 outside valid range [0, inf]"]


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_matches_pair_count(spark, seed):
    rnd = random.Random(seed)
    rows = [("m" + str(i % 2), round(rnd.random(), 1), rnd.randint(0, 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r["roc_auc"] for r in monitoring.rank_auc(df, "g", "s", "y", buckets=4).collect()}
    for g in ("m0", "m1"):
        assert math.isclose(got[g], _brute_auc([(s, y) for gg, s, y in rows if gg == g]), rel_tol=1e-12)


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([("a", 0.3, 1), ("a", 0.4, 1)], "g string, s double, y int")
    assert monitoring.rank_auc(df, "g", "s", "y").collect()[0]["roc_auc"] is None


def test_histogram_bins(spark):
    vals = [0.0, 1.0, 2.5, 10.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = {r["bin"]: r["count"] for r in monitoring.histogram(df, {"x": F.col("x")}, bins=4).collect()}
    # Width 2.5: [0, 2.5) holds 0 and 1, [2.5, 5) holds 2.5, and the maximum falls in the last bin.
    assert h == {1: 2, 2: 1, 3: 0, 4: 2}
    flat = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h2 = {r["bin"]: r["count"] for r in monitoring.histogram(flat, {"x": F.col("x")}, bins=3).collect()}
    assert h2 == {1: 2, 2: 0, 3: 0}


@pytest.mark.parametrize("limit", [50_000, 10])
def test_exact_quantiles_match_sorting(spark, limit):
    from chainrisk.operators.quantiles import exact_quantiles
    rnd = random.Random(7)
    values = [rnd.choice([0.0, 21000.0, rnd.lognormvariate(0, 3), -rnd.random()]) for _ in range(3000)]
    values += [INF, -INF, INF, NAN, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, {"x": F.col("x")}, [0.0, 0.25, 0.5, 0.75, 1.0], buckets=8, direct_limit=limit)["x"]
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    for p, g in zip([0.0, 0.25, 0.5, 0.75, 1.0], got):
        pos = p * (len(clean) - 1)
        lo, hi = clean[math.floor(pos)], clean[math.ceil(pos)]
        want = lo if lo == hi else lo + (hi - lo) * (pos - math.floor(pos))
        assert g == want


def test_group_quantiles_match_sorting(spark):
    """Most values of the large group lie close together, and one is far away."""
    rnd = random.Random(3)
    groups = {"large": [1 + rnd.randrange(400) * 1e-9 for _ in range(2000)] + [1e6], "pair": [4.0, 1.0], "one": [7.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("pair", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in group_quantiles(df, ["g"], "x", {"low": 0.0, "middle": 0.5, "high": 0.95}).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert tuple(got[g])[1:] == pytest.approx(tuple(np.quantile(values, [0.0, 0.5, 0.95])), rel=1e-14)


def test_clustered_scores_are_spread(spark):
    counts = spark.createDataFrame([("g", 0.5 + i * 1e-9, 2) for i in range(1000)] + [("g", 1e9, 1)], "g string, s double, n int")
    ranked = with_rows_below(counts, ["g"], "s", "n", parts=10)
    assert [r["below"] for r in ranked.orderBy("s").collect()] == list(range(0, 2001, 2))


def test_approximate_quartile_fences(spark):
    """The 25th and 75th of 100 values are 23 and 73, so the fences lie at -52 and 148; values on them are inside."""
    values = [*range(1, 97), -52.0, -52.1, 148.0, 148.1, None]
    df = spark.createDataFrame([(str(v), None if v is None else float(v)) for v in values], "transaction_hash string, x double")
    flagged = validation.iqr_flags(df, ["x"], approximate=True).where("x_outlier").collect()
    assert {r[0] for r in flagged} == {"-52.1", "148.1"}


def test_quality_counts_copies(spark):
    rows = [(1, NAN), (1, NAN), (None, INF), (2, None), (2, 0.5), (2, 0.5), (2, 0.5)]
    df = spark.createDataFrame(rows, "`a.b` int, x double")
    found = {r["column_name"]: r for r in validation.table_quality({"t": df}, {"t": ["a.b", "x", "y"]}).collect()}
    assert {c: (r["rows"], r["duplicate_rows"], r["null_count"], r["infinite_count"]) for c, r in found.items()} == {
        "a.b": (7, 3, 1, 0), "x": (7, 3, 3, 1), "y": (7, 3, None, None)}
    empty = validation.table_quality({"t": df.where("false")}, {"t": ["x"]}).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, True, 0, 0, 0, False)]
