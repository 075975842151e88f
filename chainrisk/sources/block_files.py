"""Block files as the collector leaves them: one JSON record per line, some of them damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainrisk.functions.units import wei_to_eth
from chainrisk.operators.validation import latest_per_key
from chainrisk.schemas import CHAIN_BLOCKS
from chainrisk.session import materialize
from chainrisk.sources import store
from chainrisk.sources.blocks import block_range

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NUMBERS_PER_STRETCH = 65_536


def read_block_files(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, with the file each came from; ``unreadable`` holds the text of broken ones."""
    schema = T.StructType([*CHAIN_BLOCKS.fields, T.StructField("unreadable", T.StringType())])
    reader = spark.read.schema(schema).option("columnNameOfCorruptRecord", "unreadable").option("timestampFormat", TIME_FORMAT)
    return reader.json(path).withColumn("file", F.col("_metadata.file_path"))


def block_runs(blocks: DataFrame, start: int, end: int) -> DataFrame:
    """Longest runs of consecutive numbers from ``start`` to ``end`` that all have a block, or all lack one.

    ``blocks`` holds one row per number. Numbers are first grouped within stretches of fixed length, each in
    a task of its own. Only the runs that touch a border of a stretch, at most two for each, are then
    put in order to join those that go on in the next one.
    """
    spark = blocks.sparkSession
    per_block = blocks.select(
        "number", F.lit(True).alias("landed"), F.coalesce(F.size("transactions"), F.lit(0)).alias("transactions"),
        F.aggregate("transactions", F.lit(0).cast("decimal(38,0)"),
                    lambda total, t: (total + F.coalesce(t["value"], F.lit(0))).cast("decimal(38,0)")).alias("wei"))
    numbers = spark.range(start, end + 1).withColumnRenamed("id", "number").join(per_block, "number", "left").select(
        "number", F.expr(f"(number - {start}) div {NUMBERS_PER_STRETCH}").alias("stretch"),
        F.coalesce("landed", F.lit(False)).alias("landed"), "transactions", "wei")
    same = Window.partitionBy("stretch", "landed").orderBy("number")
    totals = [F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"), F.coalesce(F.sum("wei"), F.lit(0)).alias("wei")]
    pieces = numbers.withColumn("run", F.col("number") - F.row_number().over(same)).groupBy("stretch", "landed", "run").agg(
        F.min("number").alias("first_block"), F.max("number").alias("last_block"), *totals)
    offset = F.lit(NUMBERS_PER_STRETCH)
    at_border = ((F.col("first_block") - start) % offset == 0) | ((F.col("last_block") - start + 1) % offset == 0)
    in_order = Window.orderBy("first_block")
    goes_on = (F.lag("landed").over(in_order) == F.col("landed")) & (F.lag("last_block").over(in_order) + 1 == F.col("first_block"))
    border = pieces.where(at_border).withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    joined = border.withColumn("run", F.sum("starts").over(in_order)).groupBy("run", "landed").agg(
        F.min("first_block").alias("first_block"), F.max("last_block").alias("last_block"),
        F.sum("transactions").alias("transactions"), F.sum("wei").alias("wei"))
    columns = ["first_block", "last_block", "landed", F.col("transactions").cast("long").alias("transactions"), wei_to_eth("wei").alias("value_eth")]
    return joined.select(*columns).unionByName(pieces.where(~at_border).select(*columns))


def load_block_files(spark: SparkSession, path: str, store_dir: str, start: int, end: int) -> DataFrame:
    """Lands the readable blocks numbered ``start`` to ``end`` and shows which ranges landed and which lack.

    Of several records of a block the one landed last counts, whether or not it passes the block rules.
    Unreadable records go to ``<store_dir>/unreadable`` with their text and file name; blocks to
    ``<store_dir>/blocks``. Loading the same files again replaces both.
    """
    records = materialize(read_block_files(spark, path), "block_records")  # each file is parsed once
    broken = records.where("unreadable IS NOT NULL").select("file", F.col("unreadable").alias("text"))
    store.put(broken, f"{store_dir}/unreadable", f"{start}-{end}")
    readable = block_range(records.where("unreadable IS NULL AND number IS NOT NULL"), start, end)
    blocks = latest_per_key(readable.select(*[f.name for f in CHAIN_BLOCKS.fields]), "number", ["landed_at"])
    store.put(blocks, f"{store_dir}/blocks", f"{start}-{end}")
    stored = store.read(spark, f"{store_dir}/blocks").where(F.col(store.BATCH) == store.batch_name(f"{start}-{end}"))
    return block_runs(stored, start, end)
