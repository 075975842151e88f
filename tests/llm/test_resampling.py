"""Importance resampling against a plain computation, and the distributed order against sorting."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainrisk.llm.resampling import radix_rank, resample
from tests.llm.helpers import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = WORD.findall(lowered)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(rows, target, percent=25, min_words=20, seed=7, buckets=10_000):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(map(bucket, features(text)[1]))
    for text in target:
        wanted.update(map(bucket, features(text)[1]))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    out = []
    for doc_id, text in rows:
        words, found = features(text)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
            for b in map(bucket, found)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))
        out.append((doc_id, len(found), weight, weight + noise, len(words) >= min_words))
    ranked = sorted((-x[3], x[0] is None, x[0] or 0) for x in out if x[4])
    drawn = ranked[: percent * len(ranked) // 100]
    return out, drawn


def test_draws_equal_a_plain_computation(spark):
    texts = odd_texts() + [prose(i, 15 + i % 30, vocabulary=60 + i) + " É漢 9" for i in range(150)]
    rows = list(enumerate(texts))
    target = [prose(900, 300, vocabulary=50), None, "A b-c"]
    out, drawn = expected(rows, target)
    got = resample(documents(spark, texts, partitions=5), documents(spark, target)).collect()
    assert sorted(r[:4] for r in got) == sorted(x[:4] for x in out)
    by_rank = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, len(drawn) + 1))
    assert [(-r["score"], r["doc_id"] is None, r["doc_id"]) for r in by_rank] == drawn


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = prose(1, 25)
    docs = documents(spark, [text] * 8, ids=[5, 5, None, None, 7, 7, 7, -3])
    got = resample(docs, documents(spark, []), percent=100).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 9))
    order = [(-r["score"], r["doc_id"] is None, r["doc_id"] or 0) for r in sorted(got, key=lambda r: r["rank"])]
    assert order == sorted(order)
    assert resample(documents(spark, []), documents(spark, [text])).count() == 0


@pytest.mark.parametrize("digit_bits", [4, 16])
def test_places_equal_sorted_places(spark, digit_bits):
    """Negative, huge and repeated keys, most rows in one value."""
    rng = random.Random(5)
    keys = [(rng.choice([0, 0, 0, 0, -9, 70_000, -(2**63)]), rng.choice([1, rng.randrange(-(2**62), 2**62)])) for _ in range(400)]
    rows = spark.createDataFrame(keys, "a long, b long").repartition(7)
    got = radix_rank(rows, [F.col("a"), F.col("b")], digit_bits).collect()
    assert [r["place"] for r in sorted(got, key=lambda r: r["place"])] == list(range(400))
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["place"])] == sorted(keys)
