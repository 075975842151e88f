"""Rearranged texts against string slicing, and the exact way back."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chainrisk.llm.fill_in_middle import fill_in_middle, rearrange, restore, restore_texts
from tests.llm.helpers import documents, odd_texts, prose

MARKS = ("<P>", "<S>", "<M>")


def expected(doc_id, text, seed=1, rearranged=90, suffix_first=20):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, form, order = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    if not text or any(mark in text for mark in MARKS) or form % 100 >= rearranged:
        return text, len(text), "plain", None, None
    first, second = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if order % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(text), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(text), "psm", len(prefix), len(middle)


def test_texts_are_cut_and_restored(spark):
    texts = odd_texts() + ["a <P> b", "<M>", "half <S", "P> <", *[prose(i, 30) + " é漢🎉" * (i % 3) for i in range(150)]]
    docs = documents(spark, texts).withColumnRenamed("kept", "cuts")
    moved = fill_in_middle(docs)
    assert moved.columns == docs.columns
    got = {r["doc_id"]: (r["text"], *r["cuts"]) for r in moved.collect()}
    assert got == {i: expected(i, text) for i, text in enumerate(texts)}
    assert {form for _, _, form, _, _ in got.values()} == {"plain", "psm", "spm"}
    assert {r["doc_id"]: r["text"] for r in restore_texts(moved).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = documents(spark, ["same text here", "same text here", "other", "no id"], ids=[3, 3, 3, None])
    got = sorted((r["doc_id"] is None, r["text"]) for r in fill_in_middle(docs, rearranged_percent=100).collect())
    want = [(3, "same text here"), (3, "same text here"), (3, "other"), (None, "no id")]
    assert got == sorted((i is None, expected(i, t, rearranged=100)[0]) for i, t in want)
    assert restore_texts(fill_in_middle(documents(spark, []))).count() == 0


@given(st.text(), st.integers(0, 10**6), st.integers(0, 10**6), st.sampled_from(["psm", "spm"]))
def test_rotations_are_undone(text, one, other, form):
    if any(mark in text for mark in MARKS):
        return
    first, second = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    output = rearrange(text.encode(), form, first, second - first)
    assert restore(output, form) == text.encode()


@pytest.mark.parametrize("text", ["<", "<P", "a<", "<<", "P>"])
def test_broken_sentinels_do_not_mislead(text):
    for form in ("psm", "spm"):
        for first in range(len(text) + 1):
            for second in range(first, len(text) + 1):
                assert restore(rearrange(text.encode(), form, first, second - first), form) == text.encode()
