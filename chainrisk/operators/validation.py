"""Validation, quarantine and data-quality operators.

Rule checks are one projection per table: every rule is a ``when`` inside an ``array``, so a
row's full error list is computed in codegen with no Python. Reports are single aggregations
with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainrisk.functions import rules
from chainrisk.functions.text import with_python_float_repr
from chainrisk.functions.units import is_infinite
from chainrisk.operators.quantiles import exact_quantiles


def with_transaction_errors(df: DataFrame) -> DataFrame:
    """Adds ``errors`` (every failed rule, in rule order) and ``is_valid`` to transaction rows."""
    return df.withColumn("errors", rules.transaction_errors()).withColumn(
        "is_valid", F.size("errors") == 0
    )


def validate_transactions(txs: DataFrame) -> DataFrame:
    """One row per input row: ``hash, landed_at, is_valid, errors``."""
    return with_transaction_errors(txs).select("hash", "landed_at", "is_valid", "errors")


def validate_blocks(blocks: DataFrame) -> DataFrame:
    """Block rule check; invalid blocks are reported and kept. Adds the transaction count."""
    errors = rules.block_errors()
    return blocks.select(
        "number",
        "landed_at",
        (F.size(errors) == 0).alias("is_valid"),
        errors.alias("errors"),
        F.when(F.col("transactions").isNull(), F.lit(0)).otherwise(F.size("transactions"))
        .cast("int").alias("transaction_count"),
    )


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the check columns, rejected rows with their ``errors``)."""
    checked = with_transaction_errors(df)
    valid = checked.where("is_valid").drop("errors", "is_valid")
    rejected = checked.where(~F.col("is_valid")).drop("is_valid")
    return valid, rejected


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keeps, per key, the row that is largest in ``order`` (then in the remaining columns).

    Written as ``max(struct(...))`` grouped by key, so it is a hash aggregate with map-side
    partial aggregation: a key landed many times is reduced before the shuffle, and ties are
    broken deterministically by the remaining columns instead of by arrival order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in df.columns if c not in keys]).select(
        *df.columns
    )


def current_transactions(txs: DataFrame) -> DataFrame:
    """The latest landing of each hash (hash compared exactly as stored)."""
    return latest_per_key(txs, "hash", ["landed_at"])


def valid_current_transactions(txs: DataFrame) -> DataFrame:
    """Rows passing the transaction rules, then per hash the latest valid landing."""
    valid, _ = split_valid(txs)
    return current_transactions(valid)


def validation_report(checked: DataFrame) -> DataFrame:
    """One row of totals over validated rows, with a map of message to occurrence count.

    The map is bounded by the number of distinct rule messages, not by the data.
    """
    totals = checked.agg(
        F.count(F.lit(1)).alias("total_validations"),
        F.count_if(F.col("is_valid")).alias("passed_validations"),
        F.coalesce(F.sum(F.size("errors")), F.lit(0)).cast("long").alias("total_errors"),
    )
    per_message = (
        checked.select(F.explode("errors").alias("message"))
        .groupBy("message")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.count(F.lit(1)).alias("unique_errors"),
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("message", "n")))).alias("error_counts"),
        )
    )
    return totals.crossJoin(per_message).select(
        "total_validations",
        "passed_validations",
        (F.col("total_validations") - F.col("passed_validations")).alias("failed_validations"),
        F.when(F.col("total_validations") > 0,
               F.col("passed_validations") / F.when(F.col("total_validations") > 0, F.col("total_validations")))
        .otherwise(F.lit(0.0)).alias("success_rate"),
        "total_errors",
        F.col("unique_errors").cast("long").alias("unique_errors"),
        F.coalesce(F.col("error_counts"), F.create_map().cast("map<string,bigint>")).alias("error_counts"),
    )


def feature_errors(features: Sequence[str] = rules.REQUIRED_FEATURES) -> Column:
    """Presence and finiteness first, per feature; then the non-negative range check.

    Needs the ``_repr_<feature>`` columns added by ``with_feature_reprs``.
    """
    checks: list[tuple[Column, str]] = []
    for f in features:
        c = F.col(f)
        problem = (
            F.when(c.isNull(), F.lit(f"Feature {f} is None"))
            .when(F.isnan(c), F.lit(f"Feature {f} is NaN"))
            .when(is_infinite(c), F.lit(f"Feature {f} is infinite"))
        )
        checks.append(problem)
    for f in features:
        c = F.col(f)
        bad = c.isNotNull() & ~F.isnan(c) & (c < 0)
        checks.append(F.when(bad, F.concat(
            F.lit(f"Feature {f} value "), F.col(f"_repr_{f}"), F.lit(" outside valid range [0, inf]"))))
    return F.array_compact(F.array(*checks))


def with_feature_reprs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    for f in features:
        df = with_python_float_repr(df, f, f"_repr_{f}")
    return df


def validate_features(df: DataFrame, features: Sequence[str] = rules.REQUIRED_FEATURES,
                      key: str = "transaction_hash") -> DataFrame:
    errors = feature_errors(features)
    staged = with_feature_reprs(df.select(key, *features), features)
    return staged.select(key, (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"))


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def row_digest(df: DataFrame) -> Column:
    """SHA-256 digest of all values of a row: 32 bytes that stand for the row when equal rows are looked for."""
    values = [(F.col(f"`{f.name}`") + F.lit(0.0)).alias(f.name) if _is_floating(f.dataType) else F.col(f"`{f.name}`")
              for f in df.schema.fields]  # adding zero makes -0.0 and 0.0 equal
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256))


def table_quality(tables: Mapping[str, DataFrame], expected: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per (table, expected column): rows, presence, nulls, infinities and duplicates.

    Each table is read once: equal rows are counted first, and all figures are sums over these counts.
    """
    parts = []
    for name, df in tables.items():
        types = dict((f.name, f.dataType) for f in df.schema.fields)
        entries, conditions = [], []

        def affected(condition):
            conditions.append(F.first(condition).alias(f"_{len(conditions)}"))
            return F.coalesce(F.sum(F.when(F.col(f"_{len(conditions) - 1}"), F.col("_copies"))), F.lit(0))

        for c in expected[name]:
            if c in types:
                colref = F.col(f"`{c}`")
                nulls = colref.isNull() | F.isnan(colref) if _is_floating(types[c]) else colref.isNull()
                infs = affected(is_infinite(colref)) if _is_floating(types[c]) else F.lit(0)
                entries.append((c, True, affected(nulls), infs))
            else:
                entries.append((c, False, F.lit(None), F.lit(None)))
        copies = df.groupBy(row_digest(df).alias("_digest")).agg(F.count(F.lit(1)).alias("_copies"), *conditions)
        stats = copies.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            *[e[2].cast("long").alias(f"n{i}") for i, e in enumerate(entries)],
            *[e[3].cast("long").alias(f"i{i}") for i, e in enumerate(entries)],
        )
        rows = stats.select(
            F.lit(name).alias("table_name"),
            "rows",
            (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
            F.inline(F.array(*[
                F.struct(
                    F.lit(e[0]).alias("column_name"),
                    F.lit(e[1]).alias("present"),
                    F.col(f"n{i}").alias("null_count"),
                    F.col(f"i{i}").alias("infinite_count"),
                )
                for i, e in enumerate(entries)
            ])),
        )
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    table_ok = (
        (F.col("rows") > 0)
        & F.col("present")
        & (F.coalesce(F.col("null_count"), F.lit(1)) == 0)
        & (F.coalesce(F.col("infinite_count"), F.lit(1)) == 0)
        & (F.col("duplicate_rows") == 0)
    )
    w = Window.partitionBy("table_name")
    return out.select(
        "table_name", "column_name", "rows", "present", "null_count", "infinite_count", "duplicate_rows",
        F.min(table_ok).over(w).alias("is_valid"),
    )


def quality_findings(df: DataFrame, expected: Sequence[str], name: str = "table") -> list[str]:
    """Human-readable data-quality findings of one table, for warnings before a write."""
    row = table_quality({name: df}, {name: list(expected)}).collect()
    findings = []
    if row and row[0]["rows"] == 0:
        findings.append(f"{name} is empty")
    for r in row:
        if not r["present"]:
            findings.append(f"{name}: missing column {r['column_name']}")
        elif r["null_count"]:
            findings.append(f"{name}.{r['column_name']}: {r['null_count']} null values")
        if r["infinite_count"]:
            findings.append(f"{name}.{r['column_name']}: {r['infinite_count']} infinite values")
    if row and row[0]["duplicate_rows"]:
        findings.append(f"{name}: {row[0]['duplicate_rows']} duplicate rows")
    return findings


def zscore_flags(df: DataFrame, columns: Sequence[str], key: str = "transaction_hash",
                 threshold: float = 3.0, suffix: str = "_anomaly") -> DataFrame:
    """``<col><suffix>`` is ``|x - mean| / sample std > threshold``; false for null x or zero spread.

    Means and deviations come from one global aggregate that is broadcast as a single row.
    """
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_samp(c).alias(f"s_{c}") for c in columns])
    joined = df.select(key, *columns).crossJoin(F.broadcast(stats))
    flags = []
    for c in columns:
        s = F.col(f"s_{c}")
        ok = F.col(c).isNotNull() & s.isNotNull() & (s > 0)
        z = F.abs(F.col(c) - F.col(f"m_{c}")) / F.when(ok, s)
        flags.append(F.when(ok, z > threshold).otherwise(F.lit(False)).alias(c + suffix))
    return joined.select(key, *flags)


def iqr_flags(df: DataFrame, columns: Sequence[str], key: str = "transaction_hash",
              approximate: bool = False, accuracy: int = 10000, suffix: str = "_outlier") -> DataFrame:
    """Outside ``[Q1 - 1.5 IQR, Q3 + 1.5 IQR]``, strictly; null values are never flagged.

    Exact quartiles are interpolated order statistics found by distributed range refinement;
    the approximate mode uses ``percentile_approx`` (rank error at most ``n / accuracy``) in one
    pass, for very large tables.
    """
    if approximate:
        stats = df.agg(*[F.percentile_approx(c, [0.25, 0.75], accuracy).alias(f"q_{c}") for c in columns])
    else:
        q = exact_quantiles(df, {c: F.col(c) for c in columns}, [0.25, 0.75])
        stats = df.sparkSession.range(1).select(
            *[F.array(*[F.lit(v).cast("double") for v in q[c]]).alias(f"q_{c}") for c in columns])
    joined = df.select(key, *columns).crossJoin(F.broadcast(stats))
    flags = []
    for c in columns:
        q1 = F.col(f"q_{c}")[0].cast("double")
        q3 = F.col(f"q_{c}")[1].cast("double")
        iqr = q3 - q1
        x = F.col(c)
        flag = (x < q1 - 1.5 * iqr) | (x > q3 + 1.5 * iqr)
        flags.append(F.coalesce(flag, F.lit(False)).alias(c + suffix))
    return joined.select(key, *flags)
