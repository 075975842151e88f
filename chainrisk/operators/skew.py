"""Keys that hold a large share of all rows, and joins that spread such keys over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 10_000


def hot_keys(rows: DataFrame, columns: Sequence[str], max_hot: int = MAX_HOT_KEYS,
             min_rows: int = MIN_HOT_ROWS) -> list[list]:
    """Per column the values that over ``1 / max_hot`` of the rows have, so at most ``max_hot`` each.

    Values of under ``min_rows`` rows are no burden to a task and stay out. One aggregate with a sketch
    per column; it reads these columns only.
    """
    tops = [F.expr(f"approx_top_k(`{c}`, {max_hot}, {8 * max_hot})").alias(f"_{i}") for i, c in enumerate(columns)]
    # Grouping by a constant gives no row, instead of a failing sketch, for an empty table.
    found = rows.groupBy(F.lit("all")).agg(F.count(F.lit(1)).alias("_n"), *tops).first()
    if found is None:
        return [[] for _ in columns]
    least = max(min_rows, found["_n"] // max_hot + 1)
    frequent = [[t for t in found[f"_{i}"] if t["count"] >= least] for i in range(len(columns))]
    return [[t["item"] for t in top if t["item"] is not None] for top in frequent]


def hot_split_left_join(rows: DataFrame, row_key: str, lookup: DataFrame, key: str,
                        hot: Sequence | None = None) -> DataFrame:
    """Left join of ``rows`` to a one-row-per-key ``lookup`` that spreads hot keys, in one shuffle join.

    The lookup rows of the hot keys (at most ``MAX_HOT_KEYS``) are broadcast, and in the shuffle join
    that all rows take, rows with a hot or null key go by a hash of their own instead, whether or not the
    lookup knows the key. An exchange wallet sending a third of all rows therefore never lands in a
    single join task. Pass ``hot`` when several joins follow each other, so that the rows are looked
    through once, before the first join.
    """
    if hot is None:
        hot = hot_keys(rows, [row_key])[0]
    payload = [c for c in lookup.columns if c != key]
    is_hot = F.coalesce(F.col(row_key).isin(*hot), F.lit(True))  # null keys match nothing
    own_hash = F.concat(F.lit("#"), F.xxhash64(*[F.col(c) for c in rows.columns]))
    keyed = rows.withColumn("_join_key", F.when(is_hot, own_hash).otherwise(F.col(row_key)))
    joined = keyed.join(lookup, F.col("_join_key") == F.col(key), "left")
    if not hot:
        return joined.select(*rows.columns, *payload)
    hot_rows = lookup.where(F.col(key).isin(*hot)).select(
        F.col(key).alias("_hot_key"), *[F.col(c).alias(f"_hot_{c}") for c in payload])
    return joined.join(F.broadcast(hot_rows), F.col(row_key) == F.col("_hot_key"), "left").select(
        *rows.columns, *[F.coalesce(f"_hot_{c}", c).alias(c) for c in payload])
