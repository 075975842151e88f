"""Draws the documents that look most like a target collection, by importance resampling.

Words and word pairs are hashed into buckets. A bucket's gain is the logarithm of how much more
frequent it is in the target than in the corpus, and a document's weight is its mean gain. Adding
Gumbel noise to the weights and taking the highest sums draws documents in proportion to their weight,
without replacement. The order comes from a radix sort that Spark runs digit by digit.
"""

from __future__ import annotations

import math
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainrisk.llm.storage import settle

BUCKETS = 10_000
SCALE = 1000
DIGIT_BITS = 16
BYTES_AT_ONCE = 2_000_000
# Lower-cases A-Z, keeps digits, letters and all bytes outside ASCII, and blanks everything else.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)


def feature_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, then the bucket of each feature and the text it belongs to.

    Features are all words and all pairs of neighbouring words, joined by a space, with repeats.
    """
    split = [text.translate(WORD_BYTES).split() for text in texts]
    n_words = np.array([len(words) for words in split], dtype=np.int64)
    words = [word for words in split for word in words]
    text_of = np.repeat(np.arange(len(texts)), n_words)
    single = list(map(crc32, words))
    # A checksum goes on from that of the text before it, so pairs cost no new strings.
    pairs = np.fromiter(map(crc32, words[1:], map(crc32, repeat(b" "), single)), dtype=np.uint32)
    within = text_of[1:] == text_of[:-1]
    hashes = np.concatenate([np.array(single, dtype=np.uint32), pairs[within]])
    return n_words, (hashes % buckets).astype(np.int64), np.concatenate([text_of, text_of[1:][within]])


def blocks(texts: pd.Series):
    """The texts as bytes, in runs of bounded size."""
    run, size = [], 0
    for text in texts:
        run.append(bytes(text))
        size += len(text)
        if size > BYTES_AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task counts into one array. The arrays are added in groups and then together, so the result
    alone, whose size is a parameter, reaches the driver.
    """
    merge_groups = 256

    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for run in blocks(batch["text"]):
                total += np.bincount(feature_buckets(run, buckets)[1], minlength=buckets)
        yield pd.DataFrame({"part": [TaskContext.get().partitionId() % merge_groups], "counts": [total.astype(float)]})

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    counted = docs.select(text).mapInPandas(count, "part int, counts array<double>")
    # The L1 norm of counts is their sum, exact for whole numbers.
    added = counted.groupBy("part").agg(Summarizer.normL1(array_to_vector("counts")).alias("counts"))
    total = added.groupBy(F.lit("all")).agg(Summarizer.normL1(F.col("counts")).alias("counts"))
    found = total.select(vector_to_array("counts")).first()  # none for a table without partitions
    return np.array(found[0] if found else np.zeros(buckets), dtype=np.int64)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the scaled log ratio of its smoothed shares in the target and in the corpus, floored."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def radix_rank(rows: DataFrame, keys: list[Column], digit_bits: int = DIGIT_BITS) -> DataFrame:
    """Adds ``place``: the row's place, from 0, in ascending order of ``keys``, the most important first.

    Keys are long columns without nulls. Rows with equal keys get neighbouring places. Each pass is a
    stable counting sort by one digit of one key, from the last digit to the first. Rows are counted per
    digit and block of neighbouring places; sums over smaller digits and earlier blocks give each count
    its first destination. No task sees more than a block of any digit, however frequent the digit is.
    Digits that are the same in all rows need no pass.
    """
    shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [f"key_{i}" for i in range(len(keys))]
    rows = settle(
        rows.select(
            F.struct(*rows.columns).alias("row"),
            *[key.cast("long").alias(name) for key, name in zip(keys, names)],
            F.monotonically_increasing_id().alias("place"),
        )
    )
    digits = [
        F.shiftrightunsigned(F.col(name).bitwiseXOR(F.lit(-(2**63))), shift).bitwiseAND(2**digit_bits - 1)
        for name in reversed(names)
        for shift in range(0, 64, digit_bits)
    ]
    spread = [F.max(digit) - F.min(digit) for digit in digits]
    total, *spreads = rows.agg(F.count(F.lit(1)), *spread).first()
    block_size = max(1, -(-total // shards))
    block = F.shiftright("place", 33)  # the first places are numbered within each partition
    passes = [digit for digit, differs in zip(digits, spreads) if differs] or digits[:1]
    for digit in passes:
        cell = Window.partitionBy("digit", "block")
        rows = settle(
            rows.withColumn("digit", digit)
            .withColumn("block", block)
            .withColumn("within", F.row_number().over(cell.orderBy("place")) - 1)
        )
        cells = rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("items"))
        earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        # One row per digit, so this unpartitioned window has 2 ** digit_bits rows at most.
        firsts = cells.groupBy("digit").agg(F.sum("items").alias("items"))
        firsts = firsts.select("digit", F.coalesce(F.sum("items").over(smaller), F.lit(0)).alias("first"))
        starts = cells.withColumn("before", F.coalesce(F.sum("items").over(earlier), F.lit(0))).drop("items")
        starts = starts.join(F.broadcast(firsts), "digit")
        rows = rows.join(starts, ["digit", "block"]).select(
            "row", *names, (F.col("first") + F.col("before") + F.col("within")).alias("place")
        )
        block = F.expr(f"place div {block_size}")
    return rows.select("row.*", "place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    buckets: int = BUCKETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score and, if drawn, its rank from 1.

    Draws ``percent`` of the documents with at least ``min_words`` words, the highest scores first and
    ties by smaller id. ``target`` holds the texts to resemble, in a column of the same name. A null text
    has no words and weight 0. Equal ids get equal noise, null ids that of an empty id, and they come last
    in ties. Ids are whole numbers. Other columns are not read. An empty table gives an empty result, and
    an empty target favours documents of rare words.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = [np.zeros((0, 3), dtype=np.int64)]
        for run in blocks(texts):
            n_words, bucket, text_of = feature_buckets(run, buckets)
            n_features = np.bincount(text_of, minlength=len(run))
            total = np.zeros(len(run), dtype=np.int64)
            np.add.at(total, text_of, gains[bucket])
            parts.append(np.column_stack([n_words, n_features, total // np.maximum(n_features, 1)]))
        return pd.DataFrame(np.concatenate(parts), columns=["n_words", "n_features", "weight"])

    doc_id = F.col(id_col).cast("long")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")
    scored = settle(
        docs.select(doc_id.alias("doc_id"), weigh(text).alias("found"), noise.alias("noise")).select(
            "doc_id",
            "found.n_features",
            "found.weight",
            (F.col("found.weight") + F.col("noise")).alias("score"),
            (F.col("found.n_words") >= min_words).alias("eligible"),
        )
    )
    drawn = scored.where("eligible").count() * percent // 100
    last_in_ties = F.coalesce("doc_id", F.lit(2**63 - 1))
    ranked = radix_rank(scored, [(~F.col("eligible")).cast("long"), -F.col("score"), last_in_ties])
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
