"""Exact quantiles of large columns without buffering a column in one task.

Spark's exact ``percentile`` merges every distinct value of a column in one final task. This
module finds the exact order statistics instead by narrowing ranges:

1. One aggregate gives, per column, the count of values, of infinities and the finite range.
2. Each round, every wanted rank whose range still holds many values is refined: the values in
   its range are cut into ``buckets`` equal-width buckets and counted with one keyed aggregate
   (combined map-side, so the shuffle carries at most ``buckets`` groups per rank and task). The
   bucket holding the rank becomes the new range, taken as the exact min and max of its values,
   so no value is lost to rounding at bucket edges.
3. Once a range holds at most ``direct_limit`` values, those values are sorted in one task and
   the wanted element is picked there.

Only bucket counts and the picked values reach the driver. Interpolation follows the
usual definition: the p-quantile of n sorted values is read at position p * (n - 1).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainrisk.functions.units import nan_to_null

INF = float("inf")


def _interpolate(lo: float, hi: float, frac: float) -> float:
    if lo == hi or frac == 0:
        return lo
    return lo + (hi - lo) * frac


def exact_quantiles(df: DataFrame, columns: Mapping[str, Column], probs: Sequence[float],
                    buckets: int = 4096, direct_limit: int = 50_000, max_rounds: int = 64) -> dict[str, list]:
    """Exact ``probs`` quantiles of each named expression over its non-null, non-NaN values.

    Returns ``{name: [quantile per prob]}``; a column without values gives ``None``s.
    """
    if not columns:
        return {}
    names = list(columns)
    x = {n: nan_to_null(columns[n].cast("double")) for n in names}
    finite = {n: x[n].isNotNull() & (F.abs(x[n]) != F.lit(INF)) for n in names}
    stats = df.agg(*[a for n in names for a in (
        F.count(x[n]).alias(f"{n}__n"),
        F.count_if(x[n] == F.lit(-INF)).alias(f"{n}__ninf"),
        F.count_if(x[n] == F.lit(INF)).alias(f"{n}__pinf"),
        F.min(F.when(finite[n], x[n])).alias(f"{n}__lo"),
        F.max(F.when(finite[n], x[n])).alias(f"{n}__hi"),
    )]).collect()[0].asDict()

    # A probe is a (column, rank among finite values) whose value is still unknown.
    probes: dict[tuple[str, int], dict] = {}
    wanted: dict[str, list] = {}
    resolved: dict[tuple[str, int], float] = {}
    for n in names:
        count, ninf, pinf = stats[f"{n}__n"], stats[f"{n}__ninf"], stats[f"{n}__pinf"]
        wanted[n] = []
        for p in probs:
            if count == 0:
                wanted[n].append(None)
                continue
            pos = p * (count - 1)
            ranks = (math.floor(pos), math.ceil(pos))
            wanted[n].append((ranks, pos - ranks[0]))
            for r in ranks:
                if r < ninf:
                    resolved[(n, r)] = -INF
                elif r >= count - pinf:
                    resolved[(n, r)] = INF
                else:
                    key = (n, r)
                    if key not in resolved and key not in probes:
                        probes[key] = {"rank": r - ninf, "lo": stats[f"{n}__lo"], "hi": stats[f"{n}__hi"],
                                       "below": 0, "size": count - ninf - pinf}

    for _ in range(max_rounds):
        if not probes:
            break
        direct = {k: v for k, v in probes.items() if v["size"] <= direct_limit or v["lo"] == v["hi"]}
        split = {k: v for k, v in probes.items() if k not in direct}
        for k, v in list(direct.items()):
            if v["lo"] == v["hi"]:
                resolved[k] = v["lo"]
                del probes[k]
                del direct[k]
        # Probes sharing a column and range share one sorted run.
        runs: dict[tuple[str, float, float], list[tuple[str, int]]] = {}
        for k, v in direct.items():
            runs.setdefault((k[0], v["lo"], v["hi"]), []).append(k)
        aggs = []
        picks = []
        for i, (n, lo, hi) in enumerate(runs):
            inside = F.when(x[n].between(F.lit(lo), F.lit(hi)), x[n])
            ordered = F.sort_array(F.collect_list(inside))
            for k in runs[(n, lo, hi)]:
                v = probes[k]
                picks.append(k)
                aggs.append(F.element_at(ordered, F.lit(v["rank"] - v["below"] + 1)).alias(f"pick{len(picks) - 1}"))
        # Probes sharing a column and range share one count.
        targets = {r: j for j, r in enumerate(dict.fromkeys((k[0], v["lo"], v["hi"]) for k, v in split.items()))}
        bucket_cols = []
        for (n, lo, hi), j in targets.items():
            w = (hi - lo) / buckets
            c = x[n]
            b = F.least(F.floor((c - F.lit(lo)) / F.lit(w)), F.lit(buckets - 1)).cast("int")
            bucket_cols.append(F.when(c.between(F.lit(lo), F.lit(hi)),
                                      F.struct(F.lit(j).alias("t"), b.alias("b"), c.alias("v"))))
        if aggs:
            row = df.agg(*aggs).collect()[0]
            for i, k in enumerate(picks):
                probes.pop(k)
                resolved[k] = row[f"pick{i}"]
        if bucket_cols:
            hits = df.select(F.explode(F.array_compact(F.array(*bucket_cols))).alias("h")).select("h.*")
            counts = hits.groupBy("t", "b").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                                                F.max("v").alias("hi")).collect()
            per_target: dict[int, list] = {}
            for r in counts:
                per_target.setdefault(r["t"], []).append(r)
            for k, v in split.items():
                j = targets[(k[0], v["lo"], v["hi"])]
                local = v["rank"] - v["below"]
                for r in sorted(per_target.get(j, []), key=lambda r: r["b"]):
                    if local < r["n"]:
                        v.update(lo=r["lo"], hi=r["hi"], size=r["n"])
                        break
                    local -= r["n"]
                    v["below"] += r["n"]
    if probes:
        raise RuntimeError("quantile refinement did not converge")

    out: dict[str, list] = {}
    for n in names:
        vals = []
        for item in wanted[n]:
            if item is None:
                vals.append(None)
                continue
            (r0, r1), frac = item
            vals.append(_interpolate(resolved[(n, r0)], resolved[(n, r1)], frac))
        out[n] = vals
    return out


def with_rows_below(counts: DataFrame, groups: Sequence[str], value: str, rows: str, parts: int = 256) -> DataFrame:
    """Adds ``below``: the sum of ``rows`` over all smaller values of the same group.

    ``counts`` holds one row per group and value. Each group is cut at approximate quantiles of its values,
    so that no task sorts a whole group, however its values cluster: totals of the parts are summed first,
    then rows within each part.
    """
    groups = list(groups)
    shares = [i / parts for i in range(1, parts)]
    cuts = counts.groupBy(*groups).agg(F.percentile_approx(value, shares, 10_000).alias("_cuts"))
    part = F.size(F.filter("_cuts", lambda cut: cut <= F.col(value)))
    placed = counts.join(cuts, groups).withColumn("_part", part).drop("_cuts")

    def before(window, column):
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = placed.groupBy(*groups, "_part").agg(F.sum(rows).alias("_total"))
    earlier = totals.select(*groups, "_part", before(Window.partitionBy(*groups).orderBy("_part"), "_total").alias("_earlier"))
    within = before(Window.partitionBy(*groups, "_part").orderBy(value), rows)
    return placed.join(earlier, [*groups, "_part"]).withColumn("below", F.col("_earlier") + within).drop("_part", "_earlier")


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group, one column for each name in ``probs``.

    The value at a rank is the largest one with no more rows below it than that rank, so each quantile is
    a plain maximum over the distinct values. Rows without a value don't count.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*groups).agg(F.sum("_n").alias("_size"))
    ranked = with_rows_below(counts, groups, value, "_n").join(sizes, list(groups))

    def quantile(p: float) -> Column:
        position = F.lit(float(p)) * (F.col("_size") - 1)
        low, high = (F.max(F.when(F.col("below") <= rank(position), F.col(value))) for rank in (F.floor, F.ceil))
        return low + (high - low) * F.max(position - F.floor(position))

    return ranked.groupBy(*groups).agg(*[quantile(p).alias(name) for name, p in probs.items()])
