"""Landed node blocks: range scans and flattening into transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_range(blocks: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Blocks whose number lies in ``[start, end]`` (either end open when None).

    A literal range is pushed to the Parquet scan as a row-group filter.
    """
    if start is not None:
        blocks = blocks.where(F.col("number") >= start)
    if end is not None:
        blocks = blocks.where(F.col("number") <= end)
    return blocks


def flatten_blocks(blocks: DataFrame) -> DataFrame:
    """One row per transaction, inheriting the block's number, time and landing time.

    Node field names become table names: ``from``, ``to``, ``gasPrice`` and ``gas`` are
    ``from_address``, ``to_address``, ``gas_price`` and ``gas_used`` (the gas limit). Empty
    blocks contribute nothing.
    """
    tx = blocks.select(
        F.col("number").alias("block_number"),
        F.col("timestamp"),
        F.col("landed_at"),
        F.explode("transactions").alias("t"),
    )
    return tx.select(
        F.col("t.hash").alias("hash"),
        F.col("t.from").alias("from_address"),
        F.col("t.to").alias("to_address"),
        F.col("t.value").alias("value"),
        F.col("t.gasPrice").alias("gas_price"),
        F.col("t.gas").alias("gas_used"),
        "block_number",
        "timestamp",
        F.col("t.nonce").alias("nonce"),
        F.col("t.input").alias("input"),
        "landed_at",
    )
