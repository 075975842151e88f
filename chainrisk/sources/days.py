"""Tables stored by day, with a manifest that says which days belong to them.

Every landing writes a folder of its own, with one folder for each day in it. The manifest lists these
day folders with their row counts; a change writes the next version of the manifest and touches no data.
So days expire without a scan, kept days keep their files, and a reader that started before a change
still finds everything it listed. ``unlisted`` names the folders that can be removed later.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.functions.units import utc_date
from chainrisk.sources import store
from chainrisk.sources.locks import Lock, fs_path

ENTRY = "day date, folder string, rows bigint, latest timestamp"


class DayTable:
    """A table at ``path`` whose rows belong to the UTC date of ``time_column``."""

    def __init__(self, spark: SparkSession, path: str, time_column: str):
        self.spark, self.path, self.time_column = spark, path, time_column

    def versions(self) -> list[int]:
        """Numbers of the complete versions of the manifest, oldest first."""
        folder, fs = fs_path(self.spark, f"{self.path}/manifest")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n) for n in names if store.exists(self.spark, f"{self.path}/manifest/{n}/_SUCCESS"))

    def manifest(self, version: int | None = None) -> DataFrame:
        """One row per stored day folder; no rows before the first landing."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(f"{self.path}/manifest/{versions[-1] if version is None else version:012d}")

    def _publish(self, entries: DataFrame) -> None:
        """Stores the next version of the manifest; readers see it once it is complete. Needs the lock."""
        folder, fs = fs_path(self.spark, f"{self.path}/manifest")
        # A version that a stopped run left incomplete keeps its number.
        used = [int(f.getPath().getName()) for f in fs.listStatus(folder)] if fs.exists(folder) else []
        entries.coalesce(1).write.parquet(f"{self.path}/manifest/{max(used, default=0) + 1:012d}")

    def append(self, rows: DataFrame) -> None:
        """Adds rows, as one landing."""
        landing = f"{self.path}/landings/{uuid.uuid4().hex}"
        by_day = rows.withColumn("_day", utc_date(self.time_column))
        by_day.repartition("_day").write.partitionBy("_day").parquet(landing)
        rows.limit(0).write.mode("ignore").parquet(f"{self.path}/columns")
        new = self.spark.createDataFrame([], ENTRY)
        if not rows.isEmpty():
            new = self.spark.read.parquet(landing).groupBy(F.col("_day").alias("day")).agg(
                F.concat(F.lit(f"{landing}/_day="), F.first("_day").cast("string")).alias("folder"),
                F.count(F.lit(1)).alias("rows"), F.max(self.time_column).alias("latest"))
        lock = Lock(self.spark, f"{self.path}/locks")
        try:
            self._publish(self.manifest().unionByName(new))
        finally:
            lock.release()

    def expire(self, first_kept: dt.date) -> None:
        """Takes the days before ``first_kept`` out of the table; does nothing where there are none."""
        lock = Lock(self.spark, f"{self.path}/locks")
        try:
            entries = self.manifest()
            if not entries.where(F.col("day") < first_kept).isEmpty():
                self._publish(entries.where(F.col("day") >= first_kept))
        finally:
            lock.release()

    def read(self) -> DataFrame:
        """All rows of the table. The manifest is small: one row per day and landing."""
        folders = [r["folder"] for r in self.manifest().select("folder").collect()]
        columns = self.spark.read.parquet(f"{self.path}/columns")
        return self.spark.read.schema(columns.schema).parquet(*folders) if folders else columns

    def unlisted(self) -> DataFrame:
        """Day folders that only earlier versions of the manifest list, for a later clean-up."""
        earlier = self.spark.createDataFrame([], ENTRY)
        for version in self.versions()[:-1]:
            earlier = earlier.unionByName(self.manifest(version))
        return earlier.select("day", "folder").distinct().join(self.manifest().select("folder"), "folder", "left_anti")


EXPIRY = "table_name string, rows bigint, expired_rows bigint, kept_rows bigint, oldest_kept_date date"


def expire_old_data(tables: dict[str, DayTable], days: int = 30, as_of: dt.datetime | None = None) -> DataFrame:
    """Expires the days of all tables that lie over ``days`` days before ``as_of``, and reports each table.

    ``as_of`` is in UTC and defaults to the latest time in any of the tables, so that one cutoff serves
    all. Only manifests are read. Running it again with the same ``as_of`` expires nothing more.
    """
    spark = next(iter(tables.values())).spark
    entries = spark.createDataFrame([], f"table_name string, {ENTRY}")
    for name, table in tables.items():
        entries = entries.unionByName(table.manifest().withColumn("table_name", F.lit(name)))
    last_day = entries.agg(utc_date(F.max("latest"))).first()[0] if as_of is None else as_of.date()
    first_kept = dt.date.min if last_day is None else last_day - dt.timedelta(days=days)
    kept = F.col("day") >= F.lit(first_kept)
    found = entries.groupBy("table_name").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(~kept, F.col("rows"))), F.lit(0)).alias("expired_rows"),
        F.min(F.when(kept, F.col("day"))).alias("oldest_kept_date")).collect()
    by_name = {r["table_name"]: (r["rows"], r["expired_rows"], r["rows"] - r["expired_rows"], r["oldest_kept_date"]) for r in found}
    for table in tables.values():
        table.expire(first_kept)
    return spark.createDataFrame([(name, *by_name.get(name, (0, 0, 0, None))) for name in tables], EXPIRY)
