"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainrisk.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads ``<root>/<name>.parquet`` and projects the documented columns of the table.

    Parquet carries its own types; the projection pins the column order so that every job sees
    the declared schema, and lets Catalyst prune unused columns at the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
