"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, length string, fingerprint string"


def documents(spark, texts, ids=None, partitions=3):
    """A documents table with extra columns whose names clash with those that operators add."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, None, None if t is None else len(t), "x", "y", "z") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def odd_texts() -> list[str | None]:
    """Null, empty, blank and very long texts, repeated texts, and characters outside ASCII."""
    return [None, "", " ", "\n\n", "a", "a", "ÀÉ ñ 漢字 🎉", "word " * 40_000, "x" * 60_000, "tab\tand\x00nul\r\n end ", None]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{'.' if rng.random() < 0.1 else ''}" for _ in range(words))
