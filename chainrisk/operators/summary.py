"""Column summaries and the chain head.

Summaries are one aggregation per table whose single result row is unpivoted with ``inline``.
Text columns are stacked into (column, value) pairs and counted with one keyed aggregate that
combines map-side, so a hot value (an exchange wallet) never reaches one task unreduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainrisk.functions.units import nan_to_null
from chainrisk.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Per numeric column: rows, nulls (NaN included), mean, sample std, min, max and median.

    The median interpolates between the two middle values and is found exactly by distributed
    range refinement (``chainrisk.operators.quantiles``), or is ``percentile_approx`` when
    ``approximate`` is set.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    medians = {} if approximate else exact_quantiles(df, {c: F.col(c) for c in cols}, [0.5])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        med = F.percentile_approx(x, 0.5, accuracy) if approximate else F.lit(medians[c][0])
        aggs += [
            F.count_if(x.isNull()).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), med.cast("double").alias(f"md{i}"),
        ]
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"n{i}").cast("long").alias("null_count"),
            F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"), F.col(f"md{i}").alias("median"),
        )
        for i, c in enumerate(cols)
    ])))


def categorical_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: distinct non-null values, and the most common one (ties: smallest value)."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns
    ])).alias("p")).select("p.column_name", "p.v").where(F.col("v").isNotNull())
    counts = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("unique_count"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("v").alias("v"))).alias("top"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    j = names.join(per_col, "column_name", "left")
    return j.select(
        "column_name",
        F.coalesce("unique_count", F.lit(0)).cast("long").alias("unique_count"),
        F.col("top.v").alias("most_common"),
        (-F.col("top.neg_n")).cast("long").alias("most_common_count"),
    )


def chain_head(blocks: DataFrame) -> DataFrame:
    """The head block (latest landing of the largest number): time, size and median gas price."""
    head = blocks.orderBy(F.col("number").desc(), F.col("landed_at").desc()).limit(1)
    prices = F.transform(F.coalesce("transactions", F.array()), lambda t: t["gasPrice"].cast("double") / 1e9)
    return head.select(
        F.col("number").alias("latest_block"),
        F.timestamp_seconds("timestamp").alias("block_time"),
        F.coalesce(F.size("transactions"), F.lit(0)).cast("long").alias("transaction_count"),
        F.explode_outer(prices).alias("g"),
    ).groupBy("latest_block", "block_time", "transaction_count").agg(
        F.percentile("g", 0.5).cast("double").alias("median_gas_price_gwei")
    )
