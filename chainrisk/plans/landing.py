"""Landing jobs: blocks into the transaction store, batch merges, incremental profiles, retention.

State lives in tables with one folder per batch (see ``chainrisk.sources.store``) and a log of the
batches applied. A batch is named by its period and content, so rows that land late in a period
make it a new batch, and applying a batch again changes nothing. The driver loops over
batch names only; Spark processes the rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.functions.units import utc_date, utc_wall_clock
from chainrisk.operators import features as feat
from chainrisk.operators.validation import current_transactions, latest_per_key, split_valid, validate_blocks
from chainrisk.schemas import ADDRESS_PROFILE, TRANSACTION_COLUMNS
from chainrisk.session import checkpoint_dir, materialize, new_run_dir
from chainrisk.sources import store
from chainrisk.sources.blocks import block_range, flatten_blocks
from chainrisk.sources.tables import read_table

log = logging.getLogger(__name__)

PROFILE_COLUMNS = [f.name for f in ADDRESS_PROFILE.fields]


def record_id(df: DataFrame) -> F.Column:
    """Content id of a landed row (all fields and the landing time), for idempotent quarantine."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def quarantine(rejected: DataFrame, path: str, batch: int | str) -> None:
    """Stores rejected rows with their errors; ``record_id`` tells copies of a row apart from others."""
    store.put(rejected.withColumn("record_id", record_id(rejected.drop("errors"))).dropDuplicates(["record_id"]), path, batch)


def land_blocks(blocks: DataFrame, store_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Validates blocks, flattens them, quarantines invalid transactions and merges valid ones.

    Invalid blocks are counted and kept. Per hash the transaction from the latest block
    landing wins. Returns exactly the rows merged into ``<store_dir>/transactions``.
    """
    in_range = block_range(blocks, start, end)
    batch = store.content_id(in_range.select("number", "hash", "landed_at"))
    invalid_blocks = validate_blocks(in_range).where(~F.col("is_valid")).count()
    if invalid_blocks:
        log.warning("%d landed block rows fail the block rules; their transactions are kept", invalid_blocks)
    valid, rejected = split_valid(flatten_blocks(in_range))
    quarantine(rejected, f"{store_dir}/quarantine", batch)
    path = f"{store_dir}/transactions"
    store.put(current_transactions(valid), path, batch)
    stored = store.read(blocks.sparkSession, path)
    return stored.where(F.col(store.BATCH) == store.batch_name(batch)).select(*TRANSACTION_COLUMNS)


def land_blocks_job(spark: SparkSession, root: str, start: int | None = None, end: int | None = None,
                    store_dir: str | None = None) -> DataFrame:
    return land_blocks(read_table(spark, root, "chain_blocks"), store_dir or new_run_dir(spark, "landing"),
                       start, end)


def landing_batches(txs: DataFrame, period: str = "day") -> list[tuple[str, int, int]]:
    """Batches in landing order: name, first second (UTC) and first second after it.

    A batch is a day or week of landings, named by its start and a checksum of its rows.
    """
    if period not in ("day", "week"):
        raise ValueError("period is 'day' or 'week'")
    start = F.date_trunc(period, utc_wall_clock("landed_at")).cast("date")
    row = F.xxhash64(*txs.columns).cast("decimal(38,0)")
    found = txs.groupBy(start.alias("start")).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("sum")).orderBy("start")
    seconds = 86_400 * (7 if period == "week" else 1)
    out = []
    for r in found.collect():
        first = (r["start"] - dt.date(1970, 1, 1)).days * 86_400
        out.append((f"{r['start']}:{r['n']}:{r['sum']}", first, first + seconds))
    return out


def batch_rows(txs: DataFrame, batch: tuple[str, int, int]) -> DataFrame:
    """The landings of one batch; a range of ``landed_at`` that the scan can prune by."""
    first, end = (F.timestamp_seconds(F.lit(x)) for x in batch[1:])
    return txs.where((F.col("landed_at") >= first) & (F.col("landed_at") < end))


def new_batches(txs: DataFrame, log_path: str, period: str) -> list[tuple[int, tuple[str, int, int]]]:
    """Batches not yet applied, each with its number; a stopped batch gets the same number again."""
    done = store.applied_batches(txs.sparkSession, log_path)
    return list(enumerate((b for b in landing_batches(txs, period) if b[0] not in done), len(done)))


def merge_transactions(txs: DataFrame, store_dir: str, period: str = "day") -> DataFrame:
    """Adds landing batches to a table from which the latest landing of each hash is read.

    Every row is kept, valid or not; hashes compare exactly as stored. Rows that land after their
    day or week was first merged are merged by the next run.
    """
    path, log_path = f"{store_dir}/transactions", f"{store_dir}/transactions_log"
    for number, batch in new_batches(txs, log_path, period):
        store.put(latest_per_key(batch_rows(txs, batch), "hash", ["landed_at"]), path, number)
        store.record_batch(txs.sparkSession, log_path, number, batch[0])
    merged = store.read_latest(txs.sparkSession, path, ["hash"], ["landed_at"])
    return txs.limit(0) if merged is None else merged.select(*txs.columns)


def merge_transactions_job(spark: SparkSession, root: str, store_dir: str | None = None,
                           period: str = "week") -> DataFrame:
    return merge_transactions(read_table(spark, root, "chain_txs"), store_dir or new_run_dir(spark, "merge"), period)


PAIR_KEYS = ["from_address", "to_address"]
CONTRIBUTION = [*PAIR_KEYS, "value", "timestamp"]
# A landing as it is compared with others of its hash: by time, then by its other columns in table order.
LANDING = ["landed_at", *PAIR_KEYS, "value", "gas_price", "gas_used", "block_number", "timestamp"]


def rows_known(stored: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``stored`` rows that may agree with one of ``rows`` in ``columns``; none that does is missing.

    Of all stored rows only 8-byte hashes are shuffled. The hashes found are stored, so that Spark knows how few
    they are and can pick the rows where they lie.
    """
    hashed = F.xxhash64(*columns).alias("_id")
    ids = stored.select(hashed).join(rows.select(hashed), "_id", "left_semi").distinct()
    return stored.withColumn("_id", hashed).join(materialize(ids, "known"), "_id", "left_semi").drop("_id")


def transaction_changes(landings: DataFrame, stored: DataFrame | None) -> DataFrame:
    """What valid ``landings`` change: rows that become current (``sign`` 1) and those that they replace (-1).

    ``stored`` holds the changes of earlier batches. ``moved`` tells whether the profiles change with it.
    """
    both = landings.select("hash", F.struct(*LANDING).alias("after"))
    if stored is None:
        both = both.withColumn("before", F.when(F.lit(False), F.col("after")))
    else:
        known = rows_known(stored.where("sign = 1"), landings, ["hash"])
        both = both.unionByName(known.select("hash", F.struct(*LANDING).alias("before")), allowMissingColumns=True)
    latest = both.groupBy("hash").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    changed = latest.where("after IS NOT NULL AND (before IS NULL OR after > before)")
    same = [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in CONTRIBUTION]
    moved = F.col("before").isNull() | ~(same[0] & same[1] & same[2] & same[3])
    entries = F.array(F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")),
                      F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))
    return changed.select("hash", moved.alias("moved"), F.inline(entries)).where("row IS NOT NULL") \
        .select("hash", "moved", "sign", "row.*")


def apply_profile_batch(rows: DataFrame, store_dir: str, number: int) -> None:
    """Applies one landing batch to the stored address profiles.

    The changes to current transactions are stored first. Transactions that are new add to the stored totals of
    their addresses. Where one was replaced, the totals of its addresses are built again from all stored
    changes, since a largest or first value can't be taken back. All of this is read from stored rows, so a
    batch that was stopped anywhere gives the same tables when it is applied again. Addresses that no longer
    have a transaction are stored with no transactions.
    """
    spark = rows.sparkSession
    change_path, profile_path = f"{store_dir}/transaction_changes", f"{store_dir}/profile_totals"
    valid, _ = split_valid(rows)
    store.put(transaction_changes(valid.select("hash", *LANDING), store.read_others(spark, change_path, number)), change_path, number)
    stored = store.read(spark, change_path)
    is_own = F.col(store.BATCH) == store.batch_name(number)
    moved = stored.where(is_own & F.col("moved"))
    added = moved.where("sign = 1").select(*CONTRIBUTION)
    pairs = feat.added_pairs(added, rows_known(stored.where(~is_own), added, PAIR_KEYS))
    replaced = materialize(moved.where("sign = -1").select(F.explode(F.array(*PAIR_KEYS)).alias("address"))
                           .where("address IS NOT NULL").distinct(), "replaced")
    totals = feat.sent_totals(pairs).unionByName(feat.received_totals(pairs), allowMissingColumns=True) \
        .join(replaced, "address", "left_anti").withColumn("rebuilt", F.lit(False))
    again = replaced.withColumn("rebuilt", F.lit(True))
    for side, side_totals in zip(PAIR_KEYS, (feat.sent_totals, feat.received_totals)):
        of_side = stored.join(replaced, stored[side] == replaced["address"], "left_semi")
        current = of_side.groupBy("hash", *LANDING).agg(F.sum("sign").alias("n")).where("n > 0")
        again = again.unionByName(side_totals(feat.address_pairs(current)).withColumn("rebuilt", F.lit(True)), allowMissingColumns=True)
    before = store.read_others(spark, profile_path, number)
    store.put(feat.updated_totals(totals.unionByName(again), before, store.BATCH), profile_path, number)


def stored_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """The address profiles as of the last applied batch."""
    totals = store.read_latest(spark, f"{store_dir}/profile_totals", ["address"])
    return feat.profiles_from_totals(totals.where("transaction_count > 0 OR unique_senders_count > 0"))


def upsert_address_profiles(txs: DataFrame, store_dir: str, period: str = "day") -> DataFrame:
    """Keeps stored address profiles current batch by batch; resumes after the last applied batch."""
    spark = txs.sparkSession
    checkpoint_dir(spark)
    log_path = f"{store_dir}/profile_totals_log"
    for number, batch in new_batches(txs, log_path, period):
        apply_profile_batch(batch_rows(txs, batch), store_dir, number)
        store.record_batch(spark, log_path, number, batch[0])
    if not store.exists(spark, f"{store_dir}/profile_totals"):
        return spark.createDataFrame([], ADDRESS_PROFILE)
    return stored_profiles(spark, store_dir).select(*PROFILE_COLUMNS)


def upsert_address_profiles_job(spark: SparkSession, root: str, store_dir: str | None = None,
                                period: str = "week") -> DataFrame:
    return upsert_address_profiles(read_table(spark, root, "chain_txs"),
                                   store_dir or new_run_dir(spark, "profiles"), period)


def retention_report(txs: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per UTC landing date: rows and whether the date is expired (strictly before as_of - days)."""
    by_date = txs.groupBy(utc_date("landed_at").alias("landing_date")).agg(F.count(F.lit(1)).alias("rows"))
    if as_of is None:
        cut = txs.agg(F.date_sub(utc_date(F.max("landed_at")), days).alias("_cut"))
    else:
        cut = txs.sparkSession.range(1).select(F.date_sub(utc_date(F.lit(as_of).cast("timestamp")), days).alias("_cut"))
    return by_date.crossJoin(F.broadcast(cut)).select(
        "landing_date", "rows", (F.col("landing_date") < F.col("_cut")).alias("expired"))


def store_by_landing_date(txs: DataFrame, table_dir: str) -> None:
    """Adds landed rows to a table with one folder per landing date."""
    txs.withColumn("landing_date", utc_date("landed_at")).repartition("landing_date") \
        .write.mode("append").partitionBy("landing_date").parquet(table_dir)


def apply_retention(spark: SparkSession, table_dir: str, as_of=None, days: int = 30) -> tuple[DataFrame, DataFrame]:
    """The report and the kept rows of a table stored by landing date, as of ``as_of`` (default: the last landing).

    No stored file is changed: the kept rows are a filter on the partition column, and applying it
    again drops nothing more. Only the job that wrote a table removes its folders.
    """
    stored = spark.read.parquet(table_dir)
    report = retention_report(stored, as_of, days)
    expired = report.where("expired").select("landing_date")
    return report, stored.join(F.broadcast(expired), "landing_date", "left_anti")


def apply_retention_job(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Stores the landed rows by date, removes the expired dates from that table and reports them."""
    checkpoint_dir(spark)
    table_dir = new_run_dir(spark, "retention")
    store_by_landing_date(read_table(spark, root, "chain_txs"), table_dir)
    report = apply_retention(spark, table_dir, as_of, days)[0].checkpoint(eager=True)
    for r in report.where("expired").select("landing_date").collect():
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/landing_date={r['landing_date']}")
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return report
