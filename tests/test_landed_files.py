"""Damaged block files and sealed landing days, with rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from itertools import groupby

from pyspark.sql import functions as F

from chainrisk.operators.sealing import seal_days, verify_days
from chainrisk.schemas import CHAIN_BLOCKS
from chainrisk.sources import block_files, store
from chainrisk.sources.tables import read_table


def block(number, hour=0, values=(1,)):
    transactions = [{"hash": "0x1", "from": "0x2", "to": None, "value": v, "gasPrice": 1, "gas": 1, "nonce": 0, "input": "0x"} for v in values]
    return {"number": number, "hash": "0x3", "timestamp": 5, "gas_limit": 9, "gas_used": 1, "transactions": transactions,
            "landed_at": f"2025-01-01T{hour:02d}:00:00.000001+00:00"}


def test_unreadable_records_are_set_aside(spark, scratch):
    whole = json.dumps(block(5))
    lines = {"a": [whole, whole[:40], json.dumps(block(6, 1)), json.dumps(block(6, 9, [None, 2 * 10**18]))],
             "b": ["", "not json", json.dumps(block(9)), json.dumps(block(2)), "[1]"]}
    os.mkdir(f"{scratch}/files")
    for name, records in lines.items():
        with open(f"{scratch}/files/{name}.json", "w") as file:
            file.write("\n".join(records))
    for _ in range(2):
        runs = block_files.load_block_files(spark, f"{scratch}/files", scratch, 3, 9).collect()
    assert sorted(tuple(r) for r in runs) == [
        (3, 4, False, 0, 0.0), (5, 6, True, 3, 2.000000000000000001), (7, 8, False, 0, 0.0), (9, 9, True, 1, 1e-18)]
    aside = {(os.path.basename(r["file"]), r["text"]) for r in store.read(spark, f"{scratch}/unreadable").collect()}
    assert aside == {("a.json", whole[:40]), ("b.json", "not json"), ("b.json", "[1]")}
    assert {r["number"] for r in store.read(spark, f"{scratch}/blocks").collect()} == {5, 6, 9}


def test_runs_go_on_across_stretches(spark, monkeypatch):
    monkeypatch.setattr(block_files, "NUMBERS_PER_STRETCH", 4)
    rng = random.Random(1)
    for share in (0.1, 0.5, 0.95, 1.0):
        landed = [n for n in range(10, 60) if rng.random() < share]
        rows = spark.createDataFrame([(n, None, None, None, None, [], None) for n in landed], CHAIN_BLOCKS)
        got = sorted(tuple(r)[:3] for r in block_files.block_runs(rows, 10, 59).collect())
        want = [(run[0], run[-1], has) for has, run in ((k, list(g)) for k, g in groupby(range(10, 60), lambda n: n in landed))]
        assert got == want


def test_each_altered_record_is_named(spark, data_root, scratch):
    records = read_table(spark, f"{data_root}/odd", "chain_txs").limit(400).cache()
    assert seal_days(records, scratch, bucket_digits=1).count() == records.select(F.to_date("landed_at")).distinct().count()
    copy = records.unionByName(records.limit(9)).repartition(5)
    assert verify_days(spark, copy, scratch).count() == 0
    removed, changed = [tuple(r) for r in records.select("hash", "landed_at").distinct().orderBy("hash").limit(2).collect()]
    at = F.struct("hash", "landed_at")

    def is_row(key):
        return at == F.struct(F.lit(key[0]), F.lit(key[1]))

    new = records.limit(1).withColumn("landed_at", F.lit(dt.datetime(2031, 1, 1)))
    altered = copy.where(~is_row(removed)).withColumn("gas_price", F.when(is_row(changed), -1).otherwise(F.col("gas_price")))
    found = {(r["hash"], r["landed_at"]): r["change"] for r in verify_days(spark, altered.unionByName(new), scratch).collect()}
    assert found == {removed: "removed", changed: "changed", (new.first()["hash"], dt.datetime(2031, 1, 1)): "added"}
