"""Exact deduplication with a separate path for heavy hitters, in DataFrame functions only.

Each text is reduced to its SHA-256 digest. A Misra-Gries sketch over all digests names those that
can be frequent; their groups are counted exactly (one row per task and digest is shuffled) and
the few winners are broadcast, so that copies of a text that fills a third of the corpus are
resolved where they lie. All other digests are resolved by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainrisk.llm.storage import settle


def frequent_values(df: DataFrame, column: str, counters: int = 4096, merge_groups: int = 64) -> DataFrame:
    """Values of a bigint column that can hold over 1/``counters`` of the rows, at most ``counters`` rows.

    Every value above that share is in the result; rarer ones may be. Sketches are merged in
    ``merge_groups`` groups first, so that no task merges those of all partitions.
    """
    sketches = (
        df.groupBy((F.spark_partition_id() % merge_groups).alias("merge_group"))
        .agg(F.expr(f"approx_top_k_accumulate({column}, {counters})").alias("sketch"))
        .groupBy(F.lit("all"))  # an empty table has no sketch to estimate from
        .agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {counters})").alias("top"))
    )
    return sketches.select(F.explode("top").alias("top")).select(F.col("top.item").alias(column))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 4096) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Rows whose texts are identical form a group; the largest id of the group is ``keep_id``. A null
    text counts as empty. Null ids rank below all others, and a group of null ids only is kept.
    Rows that repeat both id and text all count in ``group_size`` and share one ``kept``. Other
    columns of ``docs`` are not read. An empty table gives an empty result.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    rows = settle(
        docs.select(F.col(id_col).alias("doc_id"), digest.alias("digest")).withColumn("short", F.xxhash64("digest"))
    )
    frequent = F.broadcast(frequent_values(rows, "short", counters))
    winners = settle(
        rows.join(frequent, "short", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    marked = rows.join(F.broadcast(winners), "digest", "left")
    same = Window.partitionBy("digest")
    hot = marked.where("group_size IS NOT NULL").select("doc_id", "digest", "keep_id", "group_size")
    cold = marked.where("group_size IS NULL").select(
        "doc_id",
        "digest",
        F.max("doc_id").over(same).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    return hot.unionByName(cold).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
