"""Seals over whole landing days, which show rows that were removed or added as well as changed ones.

A day's records are the leaves of a hash tree: records fall into buckets by their key, a bucket's digest
covers the digests of its records, and the day's seal covers those of its buckets. To check a copy, its
digests are built in the same way. Days with an equal seal are done. In the others only the buckets that
differ are compared record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.functions.units import utc_date
from chainrisk.operators.privacy import audit_hash
from chainrisk.session import materialize
from chainrisk.sources import store

KEYS = ["landing_date", "bucket"]


def leaves(records: DataFrame, bucket_digits: int) -> DataFrame:
    """One row per record, copies (equal hash and landing time) once: its day, bucket, key and audit hash."""
    once = audit_hash(records).groupBy("hash", "landed_at").agg(F.min("audit_hash").alias("audit_hash"))
    bucket = F.substring(F.sha2(F.coalesce("hash", F.lit("")), 256), 1, bucket_digits)
    return once.select(utc_date("landed_at").alias("landing_date"), bucket.alias("bucket"), "hash", "landed_at", "audit_hash")


def digests(rows: DataFrame) -> DataFrame:
    """One digest per day and bucket, whatever the order of the records."""
    record = F.concat_ws(":", F.coalesce("hash", F.lit("")), F.unix_micros("landed_at"), "audit_hash")
    return rows.groupBy(*KEYS).agg(F.sha2(F.array_join(F.sort_array(F.collect_list(record)), "\n"), 256).alias("digest"))


def seals(buckets: DataFrame) -> DataFrame:
    """One seal per day, over at most ``16 ** bucket_digits`` bucket digests."""
    all_buckets = F.array_join(F.sort_array(F.collect_list(F.concat("bucket", "digest"))), "\n")
    return buckets.groupBy("landing_date").agg(F.sha2(all_buckets, 256).alias("seal"))


def seal_days(records: DataFrame, path: str, bucket_digits: int = 3) -> DataFrame:
    """Stores the hash trees of all landing days under ``path`` and returns their seals.

    More ``bucket_digits`` keep buckets small where a day has very many records.
    """
    spark = records.sparkSession
    store.put(leaves(records, bucket_digits), f"{path}/records", 0)
    store.put(digests(store.read(spark, f"{path}/records")), f"{path}/buckets", 0)
    store.put(seals(store.read(spark, f"{path}/buckets")), f"{path}/seals", 0)
    return store.read(spark, f"{path}/seals").drop(store.BATCH)


def verify_days(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Names every record that was removed, added or changed since its day was sealed.

    ``landing_date, hash, landed_at, change``; no rows for an unaltered copy, in any order and with
    repeated rows.
    """
    sealed = {name: store.read(spark, f"{path}/{name}").drop(store.BATCH) for name in ("records", "buckets", "seals")}
    digits = sealed["buckets"].agg(F.max(F.length("bucket"))).first()[0]
    found = materialize(leaves(records, digits or 1), "checked_records")
    found_buckets = materialize(digests(found), "checked_buckets")
    days = _differing(sealed["seals"], seals(found_buckets), ["landing_date"], "seal")
    buckets = materialize(_differing(*(b.join(days, "landing_date", "left_semi") for b in (sealed["buckets"], found_buckets)),
                                     KEYS, "digest"), "differing_buckets")
    before, now = (rows.join(buckets, KEYS, "left_semi").alias(name) for name, rows in (("b", sealed["records"]), ("n", found)))
    same = F.col("b.hash").eqNullSafe(F.col("n.hash")) & (F.col("b.landed_at") == F.col("n.landed_at"))
    change = F.when(F.col("n.audit_hash").isNull(), "removed").when(F.col("b.audit_hash").isNull(), "added").when(
        F.col("n.audit_hash") != F.col("b.audit_hash"), "changed")
    return before.join(now, same, "full_outer").select(
        *[F.coalesce(f"b.{c}", f"n.{c}").alias(c) for c in ("landing_date", "hash", "landed_at")], change.alias("change")
    ).where("change IS NOT NULL")


def _differing(before: DataFrame, now: DataFrame, keys: list[str], digest: str) -> DataFrame:
    """Keys whose digests differ, or that only one side has."""
    joined = before.join(now.withColumnRenamed(digest, "now"), keys, "full_outer")
    return joined.where(~F.col(digest).eqNullSafe(F.col("now"))).select(*keys)
