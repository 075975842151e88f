"""Reading the corpus tables and cutting lineage between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainrisk.session import checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and keeps it in the checkpoint folder that all executors share.

    The folder is the session's ``spark.checkpoint.dir``. Later steps read the stored rows, so a
    lost executor costs a re-read and never another pass over the texts, and values that depend
    on row order stay as they were first computed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
