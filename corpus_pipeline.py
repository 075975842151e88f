"""Turns raw documents into packed training sequences, one stored step at a time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.llm.line_dedup import drop_repeated_lines
from chainrisk.llm.packing import pack_documents
from chainrisk.llm.quality_rules import quality_rules
from chainrisk.llm.queries import vocabulary
from chainrisk.llm.simhash import near_duplicates
from chainrisk.llm.storage import read_table
from chainrisk.llm.suffix_dedup import drop_repeated_passages
from chainrisk.session import checkpoint_dir, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules(docs).where("quality.kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that at least five of them share."""
    cleaned = drop_repeated_lines(docs, min_chars=40, min_docs=5)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id.

    Rows are told apart by a stored number, not by their ids. So a document without an id stays unless
    its group has one with an id, and of rows that share the least id one stays.
    """
    number = F.monotonically_increasing_id().alias("number")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number).alias("place")
    numbered = materialize(docs.select(F.struct(*docs.columns).alias("doc"), place), "numbered_documents")
    groups = near_duplicates(numbered, max_distance=3, words_per_shingle=3, id_col="place", text_col="doc.text")
    first = groups.select(F.col("component_id.number").alias("number")).distinct()
    return numbered.join(first, F.col("place.number") == first["number"], "left_semi").select("doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 bytes or more that one with a smaller id has too."""
    cleaned = drop_repeated_passages(docs, length=50)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the tokenized documents in training sequences of 4,096 tokens."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("passage dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table; each result is stored in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
