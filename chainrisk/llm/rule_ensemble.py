"""Text quality classifier: a sparse ensemble of rules over statistics of a text.

Shallow trees are grown on labelled texts, each path from a root becomes a rule ("few distinct words
and long lines"), and a logistic regression with an L1 penalty keeps the rules that matter. What is
left compiles into one Spark column expression.
"""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainrisk.llm.storage import settle

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>@^~_=+\\{}[]/"
SHOUTS = b"!?"
STATISTICS = (
    "words",
    "letters_per_word",
    "distinct_words",
    "uppercase",
    "digits",
    "symbols_per_word",
    "shouts_per_word",
    "words_per_line",
    "repeated_lines",
    "adjacent_repeats",
)

Rule = tuple[tuple[str, str, float], ...]  # conditions: statistic, "<=" or ">", threshold


def statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one text; all zero for a text without words."""
    raw = text.encode("utf-8")
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), sum(map(len, words))
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    lines = raw.split(b"\n")
    return (
        float(n),
        size / n,
        len(set(words)) / n,
        count(UPPER) / size,
        count(DIGITS) / size,
        count(SYMBOLS) / n,
        count(SHOUTS) / n,
        n / len(lines),
        1 - len(set(lines)) / len(lines),
        sum(map(bytes.__eq__, words, words[1:])) / n,
    )


def tree_rules(tree: str) -> set[Rule]:
    """Every path that starts at the root of a tree, read from its printed form."""
    rules: set[Rule] = set()
    path: list[tuple[str, str, float]] = []
    margin = None
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            margin = len(found[1]) if margin is None else margin
            path = path[: len(found[1]) - margin]
            path.append((STATISTICS[int(found[2])], found[3], float(found[4])))
            rules.add(tuple(sorted(set(path))))
    return rules


def rule_column(rule: Rule) -> Column:
    return reduce(Column.__and__, [F.col(s) <= x if side == "<=" else F.col(s) > x for s, side, x in rule])


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> Column:
    """A column expression over ``STATISTICS`` for the chance that ``label`` (0 or 1) is 1.

    With labels of one kind only, or none, the expression is a constant.
    """
    classes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(classes) < 2:
        return F.lit((classes.get(1.0, 0) + 1) / (sum(classes.values()) + 2))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.fit(vectors).trees)))
    if not rules:
        return F.lit(classes[1.0] / sum(classes.values()))
    held = settle(labelled.select("label", array_to_vector(F.array(*[rule_column(r).cast("double") for r in rules])).alias("features")))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    terms = [float(w) * rule_column(r).cast("double") for r, w in zip(rules, fitted.coefficients.toArray()) if w]
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(Column.__add__, terms, F.lit(float(fitted.intercept)))))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    training,
    threshold: float = 0.7,
    max_labelled: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).

    ``labels`` has doc_id and label; of the rows where the boolean column expression ``training``
    over doc_id holds, the classifier is fitted on at most ``max_labelled``, picked by a hash of the
    id. Null labels are passed over. Null and empty texts get the score of a text without words. Null
    or repeated ids keep their rows. Other columns are not read.
    """

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(text or "") for text in texts], columns=list(STATISTICS))

    rows = settle(docs.select(F.col(id_col).alias("doc_id"), measured(F.col(text_col)).alias("s")).select("doc_id", "s.*"))
    known = labels.where(F.col("label").isNotNull()).select("doc_id", F.col("label").cast("double").alias("label"))
    sample = rows.where(training).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    score = fit_rules(settle(sample))
    return rows.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
