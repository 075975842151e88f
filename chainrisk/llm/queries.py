"""Corpus jobs over a folder of tables (documents, labels): one function (spark, root) per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.llm.bpe import encode_digests
from chainrisk.llm.exact_dedup import exact_duplicates
from chainrisk.llm.fill_in_middle import fill_in_middle, restore_texts
from chainrisk.llm.language import identify_language
from chainrisk.llm.line_dedup import drop_repeated_lines
from chainrisk.llm.packing import pack_documents
from chainrisk.llm.ppm import score_texts
from chainrisk.llm.quality_rules import quality_rules
from chainrisk.llm.resampling import resample
from chainrisk.llm.rule_ensemble import score_quality
from chainrisk.llm.secrets import find_secrets, listed
from chainrisk.llm.simhash import near_duplicates
from chainrisk.llm.storage import read_table
from chainrisk.llm.suffix_dedup import drop_repeated_passages


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Splits documents by a checksum of their id, so that a row's part never changes."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicates(read_table(spark, root, "documents"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(read_table(spark, root, "documents"), max_distance=3, words_per_shingle=3)


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    cleaned = drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"), min_chars=40, min_docs=5)
    return cleaned.select("doc_id", "lines.*", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    cleaned = drop_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"), length=50)
    return cleaned.select(
        "doc_id",
        "passages.n_bytes",
        "passages.n_removed",
        "passages.n_spans",
        F.sha2("passages.kept", 256).alias("kept_sha256"),
    )


def encode_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_digests(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    return pack_documents(documents, vocabulary("word_bpe_49k.json"), capacity=4096, end_id=1)


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_rules(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def score_texts_job(spark: SparkSession, root: str) -> DataFrame:
    return score_texts(read_table(spark, root, "documents"), held_out=fold(7) == 2)


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    labels = read_table(spark, root, "labels").withColumnRenamed("quality", "label")
    scored = score_quality(read_table(spark, root, "documents"), labels, training=fold(4) != 2)
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def identify_language_job(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    found = identify_language(documents, fold(4) != 2, vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def resample_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def find_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of spans of each rule, a digest of these spans, and all spans as text."""
    secrets = F.col("secrets")
    base = F.filter(secrets, lambda s: s["kind"] < 3)

    def spans_of(kind: int) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")

    counts = [spans_of(kind).alias(name) for kind, name in enumerate(["n_assign", "n_access", "n_hex"])]
    found = find_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(secrets).alias("spans"))


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """Rearranges every text, restores it from the result, and returns digests of both."""
    moved = fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    restored = restore_texts(moved.withColumn("output_sha256", F.sha2("text", 256)))
    return restored.select("doc_id", "cuts.*", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))
