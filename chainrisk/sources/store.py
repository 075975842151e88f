"""Tables that grow by batches, stored as Parquet with one folder per batch.

A batch writes its own folder and no other, so a small batch costs a small write, and replaying one
replaces what it wrote before. Readers see the rows of all batches, or the latest row of each key.
``compact`` writes the latest rows as a new table with a single batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.operators.validation import latest_per_key

BATCH = "_batch"


def exists(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def batch_name(batch: int | str) -> str:
    """Folder value of a batch: text that sorts like the batch numbers."""
    return f"b{batch:012d}" if isinstance(batch, int) else f"b-{batch}"


def put(rows: DataFrame, path: str, batch: int | str) -> None:
    """Stores ``rows`` as batch ``batch`` of the table, in place of what that batch held."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_name(batch)}")


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """All stored rows with their batch, or None before the first batch."""
    return spark.read.parquet(path) if exists(spark, path) else None


def read_others(spark: SparkSession, path: str, batch: int | str) -> DataFrame | None:
    """The rows that batches other than ``batch`` stored."""
    rows = read(spark, path)
    return None if rows is None else rows.where(F.col(BATCH) != batch_name(batch))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame | None:
    """Per key the stored row that is largest in ``order``, then in its batch."""
    rows = read(spark, path)
    return None if rows is None else latest_per_key(rows, list(keys), [*order, BATCH]).drop(BATCH)


def compact(spark: SparkSession, path: str, target: str, keys: Sequence[str], order: Sequence[str] = ()) -> None:
    """Writes the latest row of each key to the new table ``target``."""
    rows = read_latest(spark, path, keys, order)
    if rows is not None:
        put(rows, target, 0)


def content_id(rows: DataFrame) -> str:
    """Names a batch by what it holds: equal rows, in any order, give the same name."""
    n, total = rows.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")), F.lit(0))
    ).first()
    return f"{n}-{abs(int(total)) % (1 << 64):016x}{'m' if total < 0 else ''}"


def applied_batches(spark: SparkSession, log_path: str) -> set[str]:
    """Ids of the batches already applied to a table (a small log, one row per batch)."""
    log = read(spark, log_path)
    return set() if log is None else {r[0] for r in log.select("batch_id").distinct().collect()}


def record_batch(spark: SparkSession, log_path: str, batch: int, batch_id: str) -> None:
    put(spark.createDataFrame([(batch_id,)], "batch_id string").withColumn("applied_at", F.current_timestamp()), log_path, batch)
