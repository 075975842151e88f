"""Passages shared across documents, against a search for every string of the given length."""

from __future__ import annotations

import random

import numpy as np
import pytest

from chainrisk.llm import suffix_dedup
from chainrisk.llm.suffix_dedup import drop_repeated_passages, maximal_repeats
from tests.llm.helpers import documents, odd_texts, prose


def slow_passages(texts, length):
    raw = [(t or "").encode() for t in texts]
    first: dict[bytes, int] = {}
    for i, r in enumerate(raw):
        for at in range(len(r) - length + 1):
            first.setdefault(r[at : at + length], i)
    out = {}
    for i, r in enumerate(raw):
        gone = np.zeros(len(r) + 1, dtype=bool)
        for at in range(len(r) - length + 1):
            if first[r[at : at + length]] < i:
                gone[at : at + length] = True
        kept = bytes(b for b, g in zip(r, gone) if not g)
        out[i] = (len(r), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    return out


@pytest.mark.parametrize("batch", [5, 10_000])
def test_repeated_passages(spark, batch):
    rng = random.Random(8)
    texts = [t if len(t or "") < 3000 else t[:3000] for t in odd_texts()]
    passages = [prose(i, rng.choice([8, 12, 40]), 90) for i in range(12)] + ["ab" * 60, "é" * 70]
    for i in range(120):
        parts = [prose(1000 + i, rng.randrange(30), 90)]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            parts += [passage[cut:] if rng.random() < 0.5 else passage[: cut + 45], prose(2000 + rng.randrange(999), 9, 90)]
        texts.append("".join(parts))
    texts += [texts[20], texts[21] + " more", texts[20]]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = drop_repeated_passages(documents(spark, texts)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == len(texts)
    got = {r.doc_id: (r.passages.n_bytes, r.passages.n_removed, r.passages.n_spans, bytes(r.passages.kept)) for r in rows}
    expected = slow_passages(texts, 50)
    assert sum(x[2] for x in expected.values()) > 40
    assert got == expected


@pytest.mark.parametrize("batch", [7, 10_000])
def test_passages_with_crowded_ends(spark, monkeypatch, batch):
    """Very many documents hold one passage between texts of their own; no group gets all of them."""
    monkeypatch.setattr(suffix_dedup, "PASSAGES_SORTED", 30)
    monkeypatch.setattr(suffix_dedup, "FEW", 2)
    shared = prose(5, 60)
    texts = [prose(100 + i, 12) + shared[i % 3 :] + prose(500 + i // 2, 12) for i in range(150)]
    docs = documents(spark, texts).select("doc_id", "text")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        crowded = suffix_dedup.repeated_anchors(docs, 50).where("doc_id IS NULL").collect()
        rows = drop_repeated_passages(docs).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert crowded
    got = {r.doc_id: (r.passages.n_bytes, r.passages.n_removed, r.passages.n_spans, bytes(r.passages.kept)) for r in rows}
    assert got == slow_passages(texts, 50)


def test_passages_without_ids_or_rows(spark):
    text = prose(1, 30)
    rows = drop_repeated_passages(documents(spark, [text] * 4, ids=[None, None, 7, 7])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, text), (0, text), (7, ""), (7, "")]
    assert drop_repeated_passages(documents(spark, [])).count() == 0


def test_maximal_repeats():
    texts = [b"xxabcdefghijkl1", b"yyabcdefghijkl2", b"zabcdefghi", b"cdefghijkl2"]
    found = {
        (texts[own[0]][at[0] : at[0] + deep], tuple(sorted(own.tolist())))
        for own, at, deep in maximal_repeats(texts, np.zeros(4), 8)
    }
    assert found == {(b"abcdefghijkl", (0, 1)), (b"abcdefghi", (0, 1, 2)), (b"cdefghijkl", (0, 1, 3)), (b"cdefghijkl2", (1, 3))}
