"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

from corpus_pipeline import remove_near_duplicates
from tests.llm.helpers import documents, prose


def test_one_document_of_each_near_duplicate_group_stays(spark):
    a, b, c, d, e = (prose(seed, 80) for seed in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (None, e), (9, e), (8, e)]
    docs = documents(spark, [text for _, text in rows], ids=[i for i, _ in rows])
    kept = remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(None, a), (None, b), (7, c), (7, d), (8, e)], key=str)
