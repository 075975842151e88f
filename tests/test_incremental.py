"""Streams, batch merges and incremental profiles equal their batch versions, also after restarts."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainrisk.operators import features as feat
from chainrisk.operators import skew
from chainrisk.operators.scoring import context_free_features, normalize_requests
from chainrisk.operators.validation import (
    latest_per_key,
    valid_current_transactions,
    validation_report,
    with_transaction_errors,
)
from chainrisk.plans import batch, landing
from chainrisk.plans.lookups import recent_transactions
from chainrisk.sources import files, store
from chainrisk.sources.blocks import flatten_blocks
from chainrisk.sources.tables import read_table
from tests.helpers import assert_same, spark_rows


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def land_in_parts(src_table: str, out_dir: str, parts: int, order_col: str) -> list[str]:
    """Splits a table into ``parts`` files in arrival order (test input for the file streams)."""
    t = pq.read_table(src_table)
    t = t.take(pc.sort_indices(t, sort_keys=[(order_col, "ascending")]))
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(out_dir, f"staged-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def run_in_two_stops(spark, scratch, src_table, order_col, start, parts=4):
    staged, source = os.path.join(scratch, "staged"), os.path.join(scratch, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = land_in_parts(src_table, staged, parts, order_col)
    base, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    for i, f in enumerate(files):
        shutil.copy(f, source)
        if i in (0, parts - 1):
            start(spark, source, base, ck, max_files=1).awaitTermination()
    start(spark, source, base, ck, max_files=1).awaitTermination()
    return base


def test_merge_transactions_latest_wins_and_is_idempotent(spark, sf0001, scratch):
    txs = read_table(spark, sf0001, "chain_txs")
    got = landing.merge_transactions(txs, scratch, period="week")
    want = latest_per_key(txs, "hash", ["landed_at"])
    assert_same(spark_rows(got)[1], spark_rows(want.select(*got.columns))[1])
    files = set(glob.glob(f"{scratch}/transactions/*/*.parquet"))
    again = landing.merge_transactions(txs, scratch, period="week")
    assert set(glob.glob(f"{scratch}/transactions/*/*.parquet")) == files
    assert_same(spark_rows(again)[1], spark_rows(want.select(*got.columns))[1])


def test_upsert_profiles_equal_rebuild(spark, sf0001, scratch):
    txs = read_table(spark, sf0001, "chain_txs")
    got = landing.upsert_address_profiles(txs, scratch, period="week")
    want = feat.address_profiles(valid_current_transactions(txs))
    assert_same(spark_rows(got)[1], spark_rows(want.select(*got.columns))[1])
    resumed = landing.upsert_address_profiles(txs, scratch, period="week")
    assert_same(spark_rows(resumed)[1], spark_rows(want.select(*got.columns))[1])


def test_profiles_follow_replaced_landings(spark, sf0001, scratch):
    """Later rows of the same hashes, made up for the test, lower values and move them to other addresses."""
    txs = read_table(spark, sf0001, "chain_txs").where("landed_at < '2025-01-03'")
    less = F.floor(F.col("value") / 3).cast("decimal(38,0)")
    tied = txs.where("hash > '0xc'").withColumn("value", less)
    moved = txs.where("hash < '0x4'").withColumn("value", less).withColumn("to_address", F.col("from_address")) \
        .withColumn("landed_at", F.expr("landed_at + interval 7 days"))
    for landed in (txs, txs.union(tied), txs.union(tied).union(moved)):
        got = landing.upsert_address_profiles(landed, scratch, period="week")
        want = feat.address_profiles(valid_current_transactions(landed))
        assert_same(spark_rows(got)[1], spark_rows(want.select(*got.columns))[1])


def test_few_known_rows_are_found_without_a_shuffle_of_all(spark):
    stored = spark.range(10_000).selectExpr("cast(id as string) hash", "id value")
    found = landing.rows_known(stored, stored.where("value % 1000 = 7"), ["hash"])
    assert sorted(r.value for r in found.collect()) == list(range(7, 10_000, 1000))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_land_blocks_quarantines_and_reruns_idempotently(spark, data_root, scratch):
    blocks = read_table(spark, os.path.join(data_root, "odd"), "chain_blocks")
    first = landing.land_blocks(blocks, scratch).count()
    flat_invalid = with_transaction_errors(flatten_blocks(blocks)).where("NOT is_valid")
    assert flat_invalid.count() > 0
    quarantined = store.read(spark, f"{scratch}/quarantine")
    n_quarantined = quarantined.count()
    assert n_quarantined == flat_invalid.dropDuplicates().count()
    assert quarantined.where("size(errors) = 0").count() == 0
    stored = store.read(spark, f"{scratch}/transactions").count()
    assert landing.land_blocks(blocks, scratch).count() == first
    assert store.read(spark, f"{scratch}/transactions").count() == stored == first
    assert store.read(spark, f"{scratch}/quarantine").count() == n_quarantined


@pytest.mark.parametrize("step", [landing.merge_transactions, landing.upsert_address_profiles])
def test_rows_that_land_late_in_a_period_are_applied(spark, sf0001, scratch, step):
    txs = read_table(spark, sf0001, "chain_txs").where("landed_at < '2025-01-04'")
    half = txs.where("hour(landed_at) < 12")
    partly = step(half, scratch).count()
    got = step(txs, scratch)
    want = (latest_per_key(txs, "hash", ["landed_at"]) if step is landing.merge_transactions
            else feat.address_profiles(valid_current_transactions(txs)))
    assert 0 < partly < got.count()
    assert_same(spark_rows(got)[1], spark_rows(want.select(*got.columns))[1])
    assert step(txs.limit(0), os.path.join(scratch, "empty")).count() == 0


def test_retention_of_a_stored_table(spark, sf0001, scratch):
    landing.store_by_landing_date(read_table(spark, sf0001, "chain_txs"), f"{scratch}/t")
    report, kept = landing.apply_retention(spark, f"{scratch}/t", days=10)
    kept.write.partitionBy("landing_date").parquet(f"{scratch}/kept")
    assert report.where("expired").count() > 0
    assert kept.count() == report.where("not expired").agg(F.sum("rows")).first()[0]
    assert landing.apply_retention(spark, f"{scratch}/kept", days=10)[0].where("expired").count() == 0


def test_one_run_at_a_time(spark, scratch):
    first = batch.Lock(spark, f"{scratch}/locks", lease_seconds=3)
    time.sleep(4)  # renewed meanwhile
    with pytest.raises(batch.RunRefused):
        batch.Lock(spark, f"{scratch}/locks", lease_seconds=3)
    first.release()
    batch.Lock(spark, f"{scratch}/locks").release()


def test_batch_without_data_has_a_record(spark, sf0001, scratch):
    none = read_table(spark, sf0001, "chain_txs").limit(0)
    status, record = batch.run_feature_batch(none, f"{scratch}/out", f"{scratch}/runs")
    assert status.first().status == "no_data"
    assert files.read_runs(spark, f"{scratch}/runs").first().run_at == record["run_at"]


def test_lookup_with_a_hot_key(spark):
    rows = spark.range(900).selectExpr(
        "id", "case when id % 3 = 0 then 'hot' when id % 3 = 1 then null else cast(id as string) end address")
    lookup = spark.range(0, 900, 4).selectExpr("cast(id as string) key", "id value").union(
        spark.sql("select 'hot', -1L"))
    assert skew.hot_keys(rows, ["address", "id"], min_rows=100) == [["hot"], []]
    want = rows.join(lookup, rows["address"] == lookup["key"], "left").select("id", "address", "value")
    for hot in (None, ["hot"], ["hot", "unknown", "8"]):
        got = skew.hot_split_left_join(rows, "address", lookup, "key", hot)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert skew.hot_split_left_join(rows.limit(0), "address", lookup, "key").count() == 0
