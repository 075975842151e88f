"""Feature table, profiles and rules on hand-built rows with hand-computed answers."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainrisk.functions import rules
from chainrisk.operators import features as feat
from chainrisk.operators.scoring import context_free_features, normalize_requests
from chainrisk.schemas import CHAIN_TXS, SCORE_REQUESTS

T0 = 1640995200
# Made-up addresses for the tests.
A = "0x" + "a" * 40
B = "0x" + "b" * 40
C = "0x" + "c" * 40


def tx(h, frm, to, eth, gwei, gas, t, inp="0x", landed=None):
    import datetime as dt
    return (("0x" + h * 64)[:66], frm, to, Decimal(int(eth * 10**18)), int(gwei * 10**9), gas, 15000000, t, 1, inp,
            landed or dt.datetime(2025, 1, 1))


@pytest.fixture()
def four_rows(spark):
    rows = [
        tx("1", A, B, 1, 20, 21000, T0),
        tx("2", A, C, 3, 20, 21000, T0 + 3600),
        tx("3", A, B, 2, 20, 21000, T0 + 7200),
        tx("4", B, C, 150, 100, 60000, T0 + 7200, "0xa9059cbb"),
    ]
    return spark.createDataFrame(rows, CHAIN_TXS)


def test_four_row_scores(four_rows):
    f = {r["transaction_hash"][2]: r for r in feat.engineer_features(four_rows).collect()}
    assert [f[k]["risk_score"] for k in "1234"] == [0.0, 0.0, 0.0, 0.55]
    assert f["1"]["transaction_amount"] == 1.0 and f["1"]["gas_price"] == 20.0
    assert f["4"]["is_contract_interaction"] and f["4"]["input_data_length"] == 10
    assert f["1"]["value_usd"] == 2000.0


def test_four_row_profiles(four_rows):
    p = {r["address"]: r for r in feat.address_profiles(four_rows).collect()}
    a, b, c = p[A], p[B], p[C]
    assert (a["total_sent"], a["total_received"], a["transaction_count"]) == (6.0, 0.0, 3)
    assert (a["avg_transaction_value"], a["min_transaction_value"], a["max_transaction_value"]) == (2.0, 1.0, 3.0)
    assert (a["first_transaction_time"], a["last_transaction_time"]) == (T0, T0 + 7200)
    assert (a["unique_recipients_count"], a["unique_senders_count"]) == (2, 0)
    assert (b["total_sent"], b["total_received"], b["transaction_count"], b["unique_senders_count"]) == (150.0, 3.0, 1, 1)
    assert (c["total_sent"], c["total_received"], c["transaction_count"], c["first_transaction_time"]) == (0.0, 153.0, 0, 0)
    assert c["unique_senders_count"] == 2


def test_four_row_network(four_rows):
    n = feat.network_profile(four_rows).collect()[0]
    assert n["avg_gas_price"] == 40.0 and n["max_gas_price"] == 100.0 and n["min_gas_price"] == 20.0
    assert math.isclose(n["gas_price_std"], 40.0)
    assert n["total_transaction_volume"] == 156.0 and n["avg_transaction_value"] == 39.0
    assert math.isclose(n["transaction_value_std"], 74.004504, rel_tol=1e-7)
    assert math.isclose(n["transaction_frequency"], 4 / 24)
    assert n["time_span_hours"] == 2.0 and n["avg_gas_used"] == 30750.0 and n["total_gas_used"] == 123000
    assert n["contract_interaction_rate"] == 0.25


def test_empty_batch_has_no_network_row(spark, four_rows):
    assert feat.network_profile(four_rows.limit(0)).count() == 0
    assert feat.engineer_features(four_rows.limit(0)).count() == 0


def test_self_transfer_counts_in_both_roles(spark):
    df = spark.createDataFrame([tx("5", A, A, 2, 10, 21000, T0)], CHAIN_TXS)
    p = feat.address_profiles(df).collect()
    assert len(p) == 1 and p[0]["total_sent"] == 2.0 and p[0]["total_received"] == 2.0
    assert p[0]["unique_recipients_count"] == 1 and p[0]["unique_senders_count"] == 1


def test_zero_gas_gives_zero_efficiency(spark):
    df = spark.createDataFrame([tx("6", A, B, 2, 10, 0, T0)], CHAIN_TXS)
    assert feat.engineer_features(df).collect()[0]["gas_efficiency"] == 0.0


def test_all_rules_on_direct_input(spark):
    df = spark.createDataFrame([(2.5, 6.0, 2, True, 15.0, 150.0, 150.0)],
                               "gas_price_anomaly double, transaction_value_anomaly double, sender_transaction_count long,"
                               " is_contract_interaction boolean, transaction_frequency_anomaly double,"
                               " sender_to_receiver_ratio double, transaction_amount double")
    out = feat.with_risk_score(df).withColumn("fired", feat.fired_rules_column()).collect()[0]
    assert out["risk_score"] == 1.0 and out["fired"] == [1, 2, 3, 4, 5, 6, 7]


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(2.0, 5.0, 3, False, 10.0, 100.0, 100.0)],
                               "gas_price_anomaly double, transaction_value_anomaly double, sender_transaction_count long,"
                               " is_contract_interaction boolean, transaction_frequency_anomaly double,"
                               " sender_to_receiver_ratio double, transaction_amount double")
    assert feat.with_risk_score(df).collect()[0]["risk_score"] == 0.0


def test_weights_sum_exactly(spark):
    # 0.10 + 0.20 must be exactly 0.3 after summing hundredths.
    df = spark.range(1).select(rules.weighted_score([(1, F.lit(True)), (4, F.lit(True))],
                                                    rules.RISK_RULE_WEIGHTS).alias("s"))
    assert df.collect()[0]["s"] == 0.3


def test_request_example(spark):
    req = spark.createDataFrame(
        [(1, "0x" + "1" * 64, A, B, 0.1, 20.5, 21000.0, 15000000, T0, None, None, None, None),
         (2, "0x" + "2" * 64, A, B, float("nan"), float("inf"), 1.5, 1, 0, 7, "", 3, None),
         (3, "0x" + "3" * 64, A, B, 1e-19, 1.5e-9, -2.7, 1, 0, 7, "0xab", 3, None)],
        SCORE_REQUESTS)
    n = {r["request_id"]: r for r in normalize_requests(req).collect()}
    assert n[1]["value"] == Decimal(10**17) and n[1]["gas_price"] == 20500000000 and n[1]["gas_used"] == 21000
    assert n[1]["nonce"] == 0 and n[1]["input"] == "0x"
    assert n[2]["value"] is None and n[2]["gas_price"] is None and n[2]["gas_used"] == 1 and n[2]["input"] == "0x"
    assert n[3]["value"] == Decimal(0) and n[3]["gas_price"] == 1 and n[3]["gas_used"] == -2
    cf = {r["request_id"]: r for r in context_free_features(normalize_requests(req)).collect()}
    assert cf[1]["risk_score"] == 0.15 and cf[1]["is_valid"]
    assert cf[2]["risk_score"] is None and "Missing required field: value" in cf[2]["errors"]


def _py_scaled(v, power):
    import math as m
    if v is None or m.isnan(v) or m.isinf(v):
        return None
    d = Decimal(repr(v)).scaleb(power)
    return int(d) if abs(int(d)) < 10**38 else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalization_matches_python_decimal(spark, data_root, scale):
    from chainrisk.sources.tables import read_table
    req = read_table(spark, f"{data_root}/{scale}", "score_requests")
    raw = {r["request_id"]: r for r in req.collect()}
    out = normalize_requests(req).collect()
    assert len(out) == len(raw)
    for r in out:
        src = raw[r["request_id"]]
        assert (int(r["value"]) if r["value"] is not None else None) == _py_scaled(src["value"], 18)
        want_gp = _py_scaled(src["gas_price"], 9)
        assert r["gas_price"] == (want_gp if want_gp is not None and abs(want_gp) < 2**63 else None)
        assert r["nonce"] == (src["nonce"] if src["nonce"] is not None else 0)
        assert r["input"] == (src["input_data"] if src["input_data"] else "0x")
    scores = {r["request_id"]: r for r in context_free_features(normalize_requests(req)).collect()}
    for rid, r in scores.items():
        if not r["is_valid"]:
            assert r["risk_score"] is None
            continue
        want = 15 + (10 if r["is_contract_interaction"] else 0) + (10 if r["transaction_amount"] > 100 else 0)
        assert r["risk_score"] == want / 100
