"""Money traces, unbiased training rows and recovered requests against brute force and fixed examples."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from chainrisk.operators.history import history_before, training_set
from chainrisk.operators.tracing import trace_funds
from chainrisk.plans import investigation
from chainrisk.plans.features import valid_transactions
from chainrisk.sources import store
from chainrisk.sources.tables import read_table


def slow_trace(transfers):
    """Grows every chain by every possible transfer until nothing new is found."""
    chains = {(receiver, at, 1) for _, receiver, at, fraud in transfers if fraud}
    new = chains
    while new:
        new = {(r, at, n + 1) for address, since, n in new for s, r, at, _ in transfers if s == address and at > since} - chains
        chains |= new
    return {a: (min(n for b, _, n in chains if b == a), min(t for b, t, _ in chains if b == a)) for a, _, _ in chains}


@pytest.mark.parametrize("seed", range(4))
def test_traces_equal_brute_force(spark, scratch, seed):
    """Small random graphs with cycles, transfers to oneself and many equal times; one sender counts as hot."""
    rng = random.Random(seed)
    transfers = [(f"a{rng.randrange(9)}", f"a{rng.randrange(9)}", rng.randrange(12), rng.random() < 0.06) for _ in range(30)]
    rows = spark.createDataFrame(transfers, "sender string, receiver string, timestamp bigint, is_fraud boolean")
    got = trace_funds(rows, f"{scratch}/{seed}", hot=["a1"] if seed % 2 else None).collect()
    assert {r["address"]: (r["hops"], r["first_reached"]) for r in got} == slow_trace(transfers)
    assert len(got) == len({r["address"] for r in got})


def test_longer_chains_can_arrive_earlier(spark, scratch):
    transfers = [("x", "a", 1, True), ("a", "d", 9, False), ("a", "b", 2, False), ("b", "d", 3, False), ("d", "e", 5, False)]
    schema = "sender string, receiver string, timestamp bigint, is_fraud boolean"
    got = trace_funds(spark.createDataFrame(transfers, schema), f"{scratch}/t")
    assert {tuple(r) for r in got.select("address", "hops", "first_reached").collect()} == {
        ("a", 1, 1), ("b", 2, 2), ("d", 2, 3), ("e", 4, 5)}
    assert trace_funds(spark.createDataFrame(transfers[1:], schema), f"{scratch}/none").count() == 0


def test_history_counts_strictly_earlier_seconds(spark):
    rng = random.Random(7)
    txs = [(rng.choice("abc"), rng.choice("xyz"), rng.randrange(40) * 20_000, rng.randrange(9)) for _ in range(150)]
    rows = spark.createDataFrame(txs, "from_address string, to_address string, timestamp bigint, value int").withColumn(
        "value", F.col("value").cast("decimal(38,0)"))
    got = history_before(rows, "from_address", "to_address").collect()
    assert len(got) == len({(s, t) for s, _, t, _ in txs})
    for r in got:
        past = [(to, t, v) for s, to, t, v in txs if s == r["address"] and t < r["timestamp"]]
        times = [t for _, t, _ in past]
        assert (r["wei"], r["n"], r["counterparties"]) == (sum(v for *_, v in past), len(past), len({to for to, *_ in past}))
        assert (r["first_time"], r["last_time"]) == (min(times, default=None), max(times, default=None))


def test_later_transactions_change_no_training_row(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    txs, reports = valid_transactions(spark, root), read_table(spark, root, "fraud_reports")
    before = {r["transaction_hash"]: r for r in training_set(txs, reports).collect()}
    middle = sorted(r["timestamp"] for r in before.values())[len(before) // 2]
    later = txs.where(F.col("timestamp") >= middle).withColumn("hash", F.concat(F.lit("0x"), F.sha2("hash", 256)))
    after = {r["transaction_hash"]: r for r in training_set(txs.unionByName(later), reports).collect()}
    kept = [h for h, r in before.items() if r["timestamp"] <= middle]
    assert len(kept) > 3 and all(after[h] == before[h] for h in kept)


HASH, SENDER, RECEIVER = "0x" + "a" * 64, "0x" + "b" * 40, "0x" + "C" * 40
GOOD = {"transaction_hash": HASH, "from_address": SENDER, "to_address": RECEIVER, "value": 1.5, "gas_price": 20, "gas_used": 21000,
        "block_number": 7, "timestamp": 1735689600, "nonce": 3, "input_data": "0x"}
NUMBER = "(<class 'int'>, <class 'float'>)"


def changed(**fields) -> str:
    return json.dumps(GOOD | fields)


# Made-up payloads: text, errors, and the fields in which the result differs from GOOD.
PAYLOADS = [
    (changed(), [], {}),
    (" " + changed() + "\n", [], {}),
    (changed(extra=[1, {"a": None}]), [], {}),
    (changed()[:-1], ["Invalid JSON"], None),
    (changed() + "x", ["Invalid JSON"], None),
    (f"[{changed()}]", ["Invalid JSON"], None),
    ("", ["Invalid JSON"], None),
    (None, ["Invalid JSON"], None),
    ("{\"a\":" * 5000, ["Invalid JSON"], None),
    (changed(value=True, block_number=False), [], {"value": 1.0, "block_number": 0}),
    (changed(value=float("nan")), [], {"value": "nan"}),
    (changed(value=float("-inf")), ["Invalid value for value: must be >= 0"], {"value": float("-inf")}),
    (changed(value=None, nonce=None), ["Missing required field: value"], {"value": None, "nonce": None}),
    (changed(value="1", to_address=5), [
        f"Invalid type for to_address: expected <class 'str'>, got <class 'int'>",
        f"Invalid type for value: expected {NUMBER}, got <class 'str'>",
        "Invalid format for to_address: does not match pattern ^0x[a-fA-F0-9]{40}$"], {"value": None, "to_address": None}),
    (changed(block_number=7.0), ["Invalid type for block_number: expected <class 'int'>, got <class 'float'>"], {"block_number": None}),
    (changed(block_number=-1.5), ["Invalid type for block_number: expected <class 'int'>, got <class 'float'>"], {"block_number": None}),
    (changed(gas_used=[1], gas_price={}), [
        f"Invalid type for gas_price: expected {NUMBER}, got <class 'dict'>",
        f"Invalid type for gas_used: expected {NUMBER}, got <class 'list'>"], {"gas_used": None, "gas_price": None}),
    (changed(transaction_hash="0x1", timestamp=-5), [
        "Invalid format for hash: does not match pattern ^0x[a-fA-F0-9]{64}$", "Invalid value for timestamp: must be >= 0"],
     {"transaction_hash": "0x1", "timestamp": -5.0}),
    (changed(block_number=2**63, nonce=1.0, input_data=4), [], {"block_number": None, "nonce": None, "input_data": None}),
    (changed().replace("1.5", "9" * 5000), [], {"value": None}),
    (changed().replace("1.5", "-" + "9" * 500), ["Invalid value for value: must be >= 0"], {"value": None}),
    (changed().replace("{", "{\"value\": \"old\", ", 1), [], {}),
    (changed(input_data="é\n") .replace("\\u00e9", "\\ud800"), [], {"input_data": "?\n"}),
    ("{}", [f"Missing required field: {f}" for f in ["hash", *list(GOOD)[1:8]]], dict.fromkeys(GOOD)),
]


def test_every_payload_message(spark, scratch):
    log = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(PAYLOADS)] * 2, "event_id bigint, input_json string")
    got = {r["event_id"]: r for r in investigation.recover_logged_requests(log, scratch).collect()}
    assert len(got) == len(PAYLOADS)
    for i, (text, errors, differences) in enumerate(PAYLOADS):
        row = got[i].asDict()
        assert (row["errors"], row["is_valid"]) == (errors, not errors), text
        want = dict.fromkeys(GOOD) if differences is None else GOOD | differences
        assert {c: "nan" if row[c] != row[c] else row[c] for c in GOOD} == want, text
    aside = store.read(spark, f"{scratch}/quarantine").collect()
    assert {r["event_id"]: r["input_json"] for r in aside} == {i: p[0] for i, p in enumerate(PAYLOADS) if p[1]}


def test_logged_requests_equal_the_sent_ones(spark, data_root):
    """What the log holds in full is what the service received."""
    root = os.path.join(data_root, "sf0.001")
    log = read_table(spark, root, "prediction_log")
    read = investigation.recover_logged_requests_job(spark, root)
    assert read.count() == log.select("event_id").distinct().count()
    pairs = read.join(log.select("event_id", "request_id").distinct(), "event_id").join(
        read_table(spark, root, "score_requests").withColumnRenamed("value", "sent_value").select("request_id", "sent_value"), "request_id")
    whole = pairs.where("NOT array_contains(errors, 'Invalid JSON')")
    assert whole.count() > 30 and whole.where("NOT value <=> sent_value").count() == 0


def test_token_calls_are_decoded(spark, scratch):
    """Made-up calls: whole ones, with more text after them, in capitals, failed, and broken in several ways."""
    a, b, big = "0" * 24 + "a" * 40, "0" * 24 + "B" * 40, "f" * 64
    calls = {
        "ok": "0xa9059cbb" + a + big, "more": "0xA9059CBB" + b + "0" * 63 + "a" + "12", "of": "0x23b872dd" + a + b + "0" * 64,
        "approve": "0x095ea7b3" + b + "0" * 62 + "10", "failed": "0xa9059cbb" + a + big, "short": "0xa9059cbb" + a + big[1:],
        "dirty": "0xa9059cbb1" + a[1:] + big, "no hex": "0xa9059cbb" + a + "g" * 64, "other": "0x12345678" + a + big, "none": "0x", "null": None}
    txs = spark.createDataFrame([(h, "0xFrom", "0xToken", data) for h, data in calls.items()],
                                "hash string, from_address string, to_address string, input string")
    receipts = spark.sql("SELECT h AS hash, 1L AS gas_used, s AS status, 0 AS logs, now() AS fetched_at FROM VALUES ('ok', 1), ('failed', 0) v(h, s)")
    got = {r["transaction_hash"]: tuple(r)[1:] for r in investigation.token_ledger(txs, receipts, scratch).collect()}
    x, y = "0x" + "a" * 40, "0x" + "b" * 40
    assert got == {
        "ok": ("transfer", "0xtoken", "0xfrom", x, str(2**256 - 1), True), "more": ("transfer", "0xtoken", "0xfrom", y, "10", False),
        "of": ("transfer", "0xtoken", x, y, "0", False), "approve": ("approval", "0xtoken", "0xfrom", y, "16", False)}
    aside = store.read(spark, f"{scratch}/undecoded").collect()
    assert {r["transaction_hash"] for r in aside} == {"short", "dirty", "no hex"}
