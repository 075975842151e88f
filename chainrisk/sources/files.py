"""Raw JSON copies, CSV feature files and the runs table.

All writers use Spark's file sources, so each task writes its own part file; readers always
pass a declared schema, so nothing is inferred and a missing field reads as null.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from chainrisk.operators.validation import quality_findings, row_digest
from chainrisk.schemas import FEATURES, TRANSACTION_FIELDS

log = logging.getLogger(__name__)

# Schema of the secured raw transaction copies.
RAW = T.StructType(TRANSACTION_FIELDS + [
    T.StructField("audit_hash", T.StringType()),
    T.StructField("encrypted_at", T.StringType()),
    T.StructField("date", T.DateType()),
])

RUNS = T.StructType([
    T.StructField("run_at", T.TimestampType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("feature_count", T.IntegerType()),
    T.StructField("unique_addresses", T.LongType()),
    T.StructField("network_profile", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("processed_columns", T.IntegerType()),
])


def write_raw(secured: DataFrame, path: str) -> None:
    """JSON Lines partitioned by date; rewriting the same dates replaces them, adding no copies."""
    (secured.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").json(path))


def read_raw(spark: SparkSession, lines_path: str | None = None, array_paths: Sequence[str] = ()) -> DataFrame:
    """Reads secured raw copies with the declared schema, without validation.

    ``lines_path`` holds JSON Lines partitioned by ``date``; ``array_paths`` are files that
    each hold a single JSON array of records (read with ``multiLine``; such a file is one task).
    """
    parts = []
    if lines_path:
        parts.append(spark.read.schema(RAW).json(lines_path).select(*RAW.fieldNames()))
    for p in array_paths:
        parts.append(spark.read.schema(RAW).option("multiLine", True).json(p).select(*RAW.fieldNames()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_differences(left: DataFrame, right: DataFrame) -> int:
    """How many rows only one of two tables with the same columns has; copies of a row count.

    Rows are compared by the SHA-256 digest of all their values, so that 32 bytes of each are shuffled.
    """
    signed = [rows.select(row_digest(rows).alias("digest"), F.lit(sign).alias("sign")) for rows, sign in ((left, 1), (right, -1))]
    surplus = signed[0].union(signed[1]).groupBy("digest").agg(F.abs(F.sum("sign")).alias("n"))
    return surplus.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def warn_quality(df: DataFrame, expected: Sequence[str], name: str) -> list[str]:
    findings = quality_findings(df, expected, name)
    for f in findings:
        log.warning("data quality: %s", f)
    return findings


def write_csv(df: DataFrame, path: str, compression: str | None = "gzip", check_quality: bool = True) -> None:
    """CSV with a header; data-quality findings are logged as warnings and never stop the write.

    Doubles are written in their shortest round-trip form, so they read back to the same value;
    nulls are empty fields.
    """
    if check_quality:
        warn_quality(df, df.columns, "features")
    w = df.write.mode("overwrite").option("header", True)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = FEATURES,
             check_quality: bool = True) -> DataFrame:
    """Plain or gzip CSV with a header, read with a declared schema; empty fields are null."""
    df = spark.read.option("header", True).schema(schema).option("mode", "PERMISSIVE").csv(path)
    if check_quality:
        warn_quality(df, schema.fieldNames(), "features")
    return df


def append_run(spark: SparkSession, row: dict, path: str) -> None:
    spark.createDataFrame([row], RUNS).write.mode("append").parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(RUNS).parquet(path)
    except AnalysisException:
        return None
