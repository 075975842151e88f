"""Finds passwords, keys and tokens in texts, in DataFrame functions only.

Fixed rules find assignments such as ``password = ...``, access keys and long hex numbers. Secrets
without such a form are found by two character Markov models, one of random strings and one of ordinary
identifiers: a long run of token characters is reported when the first explains it far better than the
second. Both are learned from labelled samples, by default from what the rules found in the same texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainrisk.llm.storage import settle

TOKEN = "A-Za-z0-9+/_.=-"
ASSIGNMENT = rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{TOKEN}]+)"""
# In the order in which spans that start together are listed. Runs are judged by the models.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": rf"[{TOKEN}]{{16,}}",
}
# Digits beside letters, or a small letter between capitals.
MIXED = "[0-9][A-Za-z]|[A-Za-z][0-9]|[A-Z][a-z][A-Z]"
SHORTEST_VALUE = 6
SMOOTHING = 0.5
CODES = 96  # character codes from the blank, which stands for the start of a string, to DEL
MIN_LOG_RATIO = 12.0


def pieces(text: Column, kind: str) -> Column:
    """The matches of a kind's pattern, each with the number of characters between it and the one before."""
    pattern = F.lit(PATTERNS[kind])
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    rows = F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), x["gap"].alias("gap"), x["match"].alias("match")))
    return F.when(F.regexp_like(text, pattern), F.filter(rows, lambda x: x["match"].isNotNull()))


def with_value(found: DataFrame) -> DataFrame:
    """Adds ``value``: what an assignment assigns, or else the whole match."""
    assigned = F.regexp_extract("match", ASSIGNMENT, 2)
    return found.withColumn("value", F.when(F.col("kind") == "assign", assigned).otherwise(F.col("match")))


def rule_samples(found: DataFrame) -> DataFrame:
    """Labelled samples (value, is_random) from what the rules found, each string of a text once.

    Long values that a rule found count as random. Other runs count as ordinary if they are words and
    numbers side by side, so that random strings which no rule found don't pass for identifiers.
    """
    same = found.groupBy("row", "value").agg(F.bool_or(F.col("kind") != "random").alias("is_random"))
    ordinary = ~F.regexp_like("value", F.lit(MIXED))
    return same.where((F.length("value") >= 16) & (F.col("is_random") | ordinary)).select("value", "is_random")


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of character codes, how much likelier the second follows the first in random strings.

    Entry ``previous * CODES + next`` is a difference of natural logarithms. Counts are summed by Spark;
    the driver sees at most two per pair of characters.
    """
    pair = F.explode(
        F.zip_with(
            F.split(F.concat(F.lit(" "), "value"), ""),
            F.split("value", ""),
            lambda previous, following: (F.ascii(previous) - 32) * CODES + F.ascii(following) - 32,
        )
    )
    counts = samples.select("is_random", pair.alias("pair")).where("pair IS NOT NULL").groupBy("is_random", "pair").count()
    tables = {True: [0] * CODES**2, False: [0] * CODES**2}
    for row in counts.collect():
        tables[row["is_random"]][row["pair"]] = row["count"]
    ratios = [0.0] * CODES**2
    for previous in range(CODES):
        at = range(previous * CODES, (previous + 1) * CODES)
        totals = {label: sum(table[i] for i in at) + SMOOTHING * CODES for label, table in tables.items()}
        for i in at:
            random, ordinary = (math.log((tables[label][i] + SMOOTHING) / totals[label]) for label in (True, False))
            ratios[i] = random - ordinary
    return ratios


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string of token characters: above 0 when it is likelier to be random."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")  # folded into one constant
    steps = F.zip_with(
        F.split(F.concat(F.lit(" "), value), ""),
        F.split(value, ""),
        lambda previous, following: table[(F.ascii(previous) - 32) * CODES + F.ascii(following) - 32],
    )
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.coalesce(step, F.lit(0.0)))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, PATTERNS))
    parts = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def find_secrets(
    docs: DataFrame,
    samples: DataFrame | None = None,
    min_log_ratio: float = MIN_LOG_RATIO,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``secrets``, an array of (start, kind, end) in this order.

    Places count code points from 0, and ``end`` is exclusive. ``kind`` is the place in ``PATTERNS``: 0 to 2
    for the rules, 3 for runs of 16 or more token characters whose log-likelihood ratio is at least
    ``min_log_ratio``. Spans of one kind never overlap, spans of different kinds may. ``samples`` has the
    columns value (token characters only) and is_random. A null or empty text has no secrets. Rows with equal
    or null ids are searched alike and stay apart. Other columns are not read. An empty table gives an empty
    result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.filter(F.array(*[pieces(text, kind) for kind in PATTERNS]), lambda x: x.isNotNull())
    rows = settle(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.flatten(found).alias("found")
        )
    )
    matches = rows.select("row", F.posexplode("found").alias("at", "piece")).select("row", "at", "piece.*")
    matches = with_value(matches)
    ratios = log_ratios(rule_samples(matches) if samples is None else samples)

    is_secret = (
        F.when(F.col("kind") == "assign", F.length("value") >= SHORTEST_VALUE)
        .when(F.col("kind") == "random", log_ratio(F.col("value"), ratios) >= min_log_ratio)
        .otherwise(True)
    )
    kind = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int") - 1
    sized = matches.select("row", "at", "gap", F.length("match").alias("size"), kind.alias("kind"), is_secret.alias("is_secret"))
    before = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    spans = (
        sized.withColumn("end", end)
        .where("is_secret")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "kind", "end"))).alias("secrets"))
    )
    none = F.array().cast(spans.schema["secrets"].dataType)
    return rows.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("secrets", none).alias("secrets")
    )
