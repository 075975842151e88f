"""Exact, near and line duplicates against brute force over small tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from chainrisk.llm.exact_dedup import exact_duplicates
from chainrisk.llm.line_dedup import drop_repeated_lines
from chainrisk.llm.simhash import near_duplicates
from tests.llm.helpers import documents, odd_texts, prose


def test_exact_duplicates(spark):
    rng = random.Random(2)
    texts = odd_texts() + [f"copy {min(rng.randrange(9), 3)}" for _ in range(600)] + [prose(i, 20) for i in range(50)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    rows = exact_duplicates(documents(spark, texts), counters=16).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[texts[r.doc_id] or ""]
        digest = hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == digest


def test_exact_duplicates_without_ids_or_rows(spark):
    rows = exact_duplicates(documents(spark, ["a", "a", "b", "b", "c"], ids=[None, 3, None, None, 5])).collect()
    assert sorted((r.text_sha256[:2], r.doc_id or 0, r.keep_id or 0, r.kept) for r in rows) == sorted(
        [("ca", 0, 3, False), ("ca", 3, 3, True), ("3e", 0, 0, True), ("3e", 0, 0, True), ("2e", 5, 5, True)]
    )
    assert exact_duplicates(documents(spark, [])).count() == 0


def slow_fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    rng = random.Random(4)
    texts = odd_texts()[:7]
    for base in range(30):
        words = prose(base, 150).split()
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
        group = [group[g] for g in group]
    assert len(set(group)) < len(set(prints)) < len(texts)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert near_duplicates(documents(spark, [])).count() == 0


def slow_line_dedup(texts, min_chars, min_docs):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line).decode()) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("batch", [7, 10_000])
def test_repeated_lines(spark, batch):
    rng = random.Random(3)
    texts = odd_texts()
    for i in range(300):
        lines = [f"Line {min(rng.randrange(60), rng.randrange(400))} é".ljust(12 + rng.randrange(2)) for _ in range(6)]
        texts.append("\n".join([*lines, "one LINE that nearly all hold" if i % 9 else "own", "one line that nearly all hold "]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = drop_repeated_lines(documents(spark, texts), min_chars=9, min_docs=5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.text, r.lines.n_lines, r.lines.n_dropped) for r in rows} == slow_line_dedup(texts, 9, 5)


def test_lines_after_a_dropped_line_stay(spark):
    shared = "a line that is long enough to count here"
    texts = ["\n".join([*["own"] * (i % 11), shared, *[f"own {i}"] * (i % 7)]) for i in range(80)]
    rows = drop_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.lines.n_lines, r.lines.n_dropped) for r in rows} == slow_line_dedup(texts, 40, 5)


def test_repeated_lines_without_ids_or_rows(spark):
    shared = "a line that is long enough to count here"
    rows = drop_repeated_lines(documents(spark, [shared] * 6, ids=[None, None, 1, 2, 3, 4])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, ""), (0, ""), (1, ""), (2, ""), (3, ""), (4, shared)]
    assert drop_repeated_lines(documents(spark, [])).count() == 0
