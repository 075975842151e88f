"""Row-wise operators keep every row, and the rules of the quality classifier mean what the trees say."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainrisk.llm.bpe import encode_digests
from chainrisk.llm.language import identify_language
from chainrisk.llm.quality_rules import quality_rules
from chainrisk.llm.rule_ensemble import STATISTICS, fit_rules, rule_column, score_quality, tree_rules
from tests.llm.helpers import documents, prose

# A printed tree as Spark ML writes it, made up for the test.
TREE = """DecisionTreeClassificationModel: depth=2, numNodes=5, numClasses=2, numFeatures=10
  If (feature 0 <= 10.5)
   Predict: 0.0
  Else (feature 0 > 10.5)
   If (feature 4 <= 0.2)
    Predict: 1.0
   Else (feature 4 > 0.2)
    Predict: 0.0
"""


def operators():
    folder = os.environ["TOKENIZER_DIR"]
    every = F.lit(True)
    labels = lambda docs: docs.where("doc_id IS NOT NULL").select("doc_id", F.lit(1).alias("label")).distinct()
    return {
        "tokens": lambda docs: encode_digests(docs, f"{folder}/byte_bpe_50k.json"),
        "quality rules": quality_rules,
        "language": lambda docs: identify_language(docs.withColumn("lang", F.lit("xx")), every, f"{folder}/piece_bpe_32k.model"),
        "quality score": lambda docs: score_quality(docs, labels(docs), every),
    }


@pytest.mark.parametrize("name", ["tokens", "quality rules", "language", "quality score"])
def test_every_row_is_kept(spark, name):
    apply = operators()[name]
    ids = [None, None, 3, 3, 4]
    docs = documents(spark, [prose(1, 30), None, prose(2, 30), prose(2, 30), ""], ids)
    assert apply(docs.where("false")).collect() == []
    assert Counter(r.doc_id for r in apply(docs).select("doc_id").collect()) == Counter(ids)


def measured(seed: int, n: int) -> list[tuple[float, ...]]:
    rng = random.Random(seed)
    return [(float(rng.randrange(21)), *[rng.choice([0.0, 0.2, 0.21, 1.0]) for _ in STATISTICS[1:]]) for _ in range(n)]


def test_rules_are_the_paths_of_a_tree(spark):
    many, few = ("words", ">", 10.5), ("words", "<=", 10.5)
    rules = sorted(tree_rules(TREE))
    assert rules == sorted([(few,), (many,), (("digits", "<=", 0.2), many), (("digits", ">", 0.2), many)])
    rows = measured(1, 200)
    found = spark.createDataFrame(rows, list(STATISTICS)).select("*", *[rule_column(r).alias(f"r{i}") for i, r in enumerate(rules)])
    for row in found.collect():
        holds = [all(row[s] <= x if side == "<=" else row[s] > x for s, side, x in rule) for rule in rules]
        assert [row[f"r{i}"] for i in range(len(rules))] == holds


def test_rules_learn_a_conjunction(spark):
    """Good texts have many words and few digits; neither alone tells them apart."""
    good = lambda row: float(row[0] > 10 and row[4] <= 0.2)
    schema = [*STATISTICS, "label"]
    score = fit_rules(spark.createDataFrame([(*row, good(row)) for row in measured(2, 600)], schema))
    unseen = spark.createDataFrame([(*row, good(row)) for row in measured(3, 300)], schema).select("label", score.alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in unseen)
    assert sum((r.score > 0.5) == (r.label == 1) for r in unseen) >= 0.97 * len(unseen)
