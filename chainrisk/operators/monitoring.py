"""Monitoring queries over served predictions, analyst verdicts and scored transactions.

Top-k panels use ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k merged
once, so only k rows per partition move. Daily figures are keyed aggregates; the day-over-day
change is a ``lag`` over the aggregated result, one row per day. ROC AUC is an exact rank sum
computed with a two-level prefix sum, so no single task sorts all scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainrisk.functions.text import hash_key
from chainrisk.functions.units import utc_date
from chainrisk.operators.quantiles import with_rows_below
from chainrisk.operators.scoring import is_flagged, risk_level, served_score, unique_events
from chainrisk.operators.validation import latest_per_key


def _ratio(num: Column, den: Column) -> Column:
    return num.cast("double") / F.greatest(den.cast("double"), F.lit(1.0))


def confusion_figures(tp: Column, fp: Column, tn: Column, fn: Column) -> list[Column]:
    """Accuracy, precision = TP/max(TP+FP,1), recall = TP/max(TP+FN,1), F1 = 2PR/max(P+R,1e-8)."""
    n = tp + fp + tn + fn
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = 2 * precision * recall / F.greatest(precision + recall, F.lit(1e-8))
    return [
        F.when(n > 0, (tp + tn).cast("double") / F.when(n > 0, n)).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    ]


def latest_verdicts(reports: DataFrame) -> DataFrame:
    """Truth per normalized hash (trimmed, lower-case): the label of the latest report."""
    r = reports.select(
        hash_key("transaction_hash").alias("hash_key"), "reported_at", "report_id", "label",
    )
    return latest_per_key(r, "hash_key", ["reported_at", "report_id"]).select(
        "hash_key", F.col("label").alias("truth")
    )


def matched_events(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Served predictions (one per event id) that have a verdict, with the verdict as ``truth``."""
    events = unique_events(log).withColumn("hash_key", F.lower(F.col("transaction_hash")))
    return events.join(latest_verdicts(reports), "hash_key").drop("hash_key")


def classification_metrics(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Confusion counts and quality figures of served predictions, per model version."""
    m = matched_events(log, reports)
    pred = F.col("prediction") == 1
    truth = F.col("truth") == 1
    agg = m.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & ~truth).alias("tn"),
        F.count_if(~pred & truth).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return agg.select(
        "model_version", "rows", "tp", "fp", "tn", "fn", *confusion_figures(tp, fp, tn, fn),
        ((tp + fn) / F.col("rows")).alias("true_fraud_rate"),
        ((tp + fp) / F.col("rows")).alias("predicted_fraud_rate"),
    )


def daily_metrics(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 per UTC day of the matched predictions."""
    m = matched_events(log, reports).withColumn("day", utc_date("logged_at"))
    pred = F.col("prediction") == 1
    truth = F.col("truth") == 1
    agg = m.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & ~truth).alias("tn"),
        F.count_if(~pred & truth).alias("fn"),
    )
    figs = confusion_figures(*(F.col(c) for c in ("tp", "fp", "tn", "fn")))
    return agg.select("day", "rows", *figs[:3], figs[3].alias("f1_score"))


def rank_auc(scored: DataFrame, group: str, score: str, label: str, buckets: int = 256) -> DataFrame:
    """Exact ROC AUC per group: P(positive scores higher than negative), ties counting half.

    Counts collapse to one row per (group, score) before they are ranked.
    """
    counts = scored.groupBy(group, F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
    )
    ranked = with_rows_below(counts, [group], "s", "neg", buckets)
    agg = ranked.groupBy(group).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("below") + 0.5 * F.col("neg"))).alias("u"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        group,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.when(both, F.col("u") / F.when(both, F.col("positives").cast("double") * F.col("negatives")))
        .alias("roc_auc"),
    )


def roc_auc(log: DataFrame, reports: DataFrame) -> DataFrame:
    """ROC AUC of served fraud probabilities against verdicts, per model version."""
    m = matched_events(log, reports).withColumn("score", served_score())
    return rank_auc(m, "model_version", "score", "truth")


def overview_kpis(log: DataFrame) -> DataFrame:
    """Per UTC day: predictions served, flagged, success rate, and changes from the previous day."""
    events = unique_events(log).withColumn("flag", is_flagged(served_score()))
    daily = events.groupBy(utc_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("flag").alias("frauds"),
    ).withColumn("success_rate", 1.0 - F.col("frauds") / F.col("transactions"))
    w = Window.orderBy("day")
    return daily.select(
        "day", "transactions", "frauds", "success_rate",
        (F.col("transactions") - F.lag("transactions").over(w)).alias("transactions_change"),
        (F.col("frauds") - F.lag("frauds").over(w)).alias("frauds_change"),
        (F.col("success_rate") - F.lag("success_rate").over(w)).alias("success_rate_change"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str | Column]) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``; ties must be broken by ``order``."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def value_series(scored: DataFrame, k: int = 100) -> DataFrame:
    """Value over time for the earliest ``k`` scored transactions."""
    return top_k(scored, [F.col("timestamp").asc(), F.col("transaction_hash").asc()], k,
                 ["timestamp", "transaction_hash", "value_eth"])


def fraud_alerts(log: DataFrame, k: int = 5, hash_chars: int = 20) -> DataFrame:
    """The ``k`` newest flagged predictions with a shortened hash."""
    events = unique_events(log).where(is_flagged(served_score()))
    return top_k(events, [F.col("logged_at").desc(), F.col("event_id").desc()], k, [
        "event_id", "logged_at", F.substring("transaction_hash", 1, hash_chars).alias("hash_short"),
        "confidence", F.when(F.col("confidence") > 0.7, F.lit("High")).otherwise(F.lit("Medium")).alias("risk_level"),
    ])


def with_tier(log: DataFrame) -> DataFrame:
    return unique_events(log).withColumn("score", served_score()).withColumn(
        "risk_level", risk_level("score")).withColumn("is_fraud", is_flagged("score"))


def live_feed(log: DataFrame, k: int = 20) -> DataFrame:
    """The latest ``k`` served predictions with score and tier."""
    return top_k(with_tier(log), [F.col("logged_at").desc(), F.col("event_id").desc()], k,
                 ["event_id", "logged_at", "transaction_hash", "score", "risk_level", "is_fraud"])


def audit_trail(log: DataFrame, latest: int = 50, keep: int = 20, levels: Sequence[str] | None = None,
                fraud: bool | None = None) -> DataFrame:
    """From the latest ``latest`` predictions, optionally filtered, the earliest ``keep``."""
    recent = with_tier(log).orderBy(F.col("logged_at").desc(), F.col("event_id").desc()).limit(latest)
    if levels is not None:
        recent = recent.where(F.col("risk_level").isin(list(levels)))
    if fraud is not None:
        recent = recent.where(F.col("is_fraud") == F.lit(fraud))
    return top_k(recent, [F.col("logged_at").asc(), F.col("event_id").asc()], keep,
                 ["logged_at", "transaction_hash", "model_version", "score", "risk_level", "is_fraud"])


def scoring_throughput(log: DataFrame) -> DataFrame:
    """Predictions and predictions per minute of each model version."""
    agg = unique_events(log).groupBy("model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        ((F.max("logged_at").cast("double") - F.min("logged_at").cast("double")) / 60.0).alias("elapsed_minutes"),
    )
    return agg.withColumn("per_minute", F.col("predictions") / F.greatest(F.col("elapsed_minutes"), F.lit(1.0)))


def histogram(df: DataFrame, metrics: dict[str, Column], bins: int = 20) -> DataFrame:
    """Equal-width histograms; the maximum falls in the last bin and empty bins count 0.

    One global aggregate finds the ranges, a keyed count fills the bins, and a generated table
    of ``len(metrics) * bins`` rows supplies the empty ones.
    """
    spark = df.sparkSession
    long_ = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), c.cast("double").alias("x")) for name, c in metrics.items()
    ])).alias("m")).select("m.metric", "m.x").where(F.col("x").isNotNull() & ~F.isnan("x"))
    ranges = long_.groupBy("metric").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    bin_of = F.when(w > 0, F.least(F.floor((F.col("x") - F.col("lo")) / F.when(w > 0, w)) + 1, F.lit(bins))) \
        .otherwise(F.lit(1)).cast("int")
    counts = long_.join(F.broadcast(ranges), "metric").groupBy("metric", bin_of.alias("bin")).count()
    grid = spark.createDataFrame([(m, b) for m in metrics for b in range(1, bins + 1)], "metric string, bin int")
    full = grid.join(F.broadcast(ranges), "metric").join(counts, ["metric", "bin"], "left")
    return full.select(
        "metric", "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def prediction_summary(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Per batch call: requests it held, requests scored and requests flagged."""
    per_request = unique_events(log).where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.max(F.col("prediction") == 1).alias("flag")
    )
    batch = requests.where(F.col("batch_id").isNotNull()).select("batch_id", "request_id")
    j = batch.join(per_request, "request_id", "left")
    return j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("flag").alias("scored"),
        F.count_if(F.coalesce("flag", F.lit(False))).alias("flagged"),
    )


CURRENT_THRESHOLD = 0.6


def tune_threshold(log: DataFrame, reports: DataFrame, buckets: int = 1024) -> DataFrame:
    """Per model version the flagging threshold with the highest F1 against the verdicts, and today's F1.

    A threshold flags scores strictly above it; 0 and every served score are tried, and of equally good ones
    the largest wins. Events first become one row per version and score. What lies above a score is summed in
    two levels, over buckets of scores and within a bucket, so that no task sorts all scores of a version.
    """
    score = F.coalesce(F.when(~F.isnan("confidence"), F.col("confidence")), F.lit(0.5))
    events = matched_events(log, reports).select("model_version", score.alias("score"), (F.col("truth") == 1).cast("int").alias("fraud"))
    current = F.sum(F.when(F.col("score") > CURRENT_THRESHOLD, F.col("fraud")).otherwise(0))
    totals = events.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("fraud").alias("frauds"), current.alias("current_tp"),
        F.count_if(F.col("score") > CURRENT_THRESHOLD).alias("current_flagged"))
    zero = totals.select("model_version", F.lit(0.0).alias("score"), F.lit(0).alias("fraud"), F.lit(0).alias("n"))
    counts = events.withColumn("n", F.lit(1)).unionByName(zero).groupBy("model_version", "score").agg(
        F.sum("fraud").alias("tp"), F.sum("n").alias("flagged"))
    counts = counts.withColumn("bucket", F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score"))) * buckets))

    def above(window, column: str) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    by_bucket = Window.partitionBy("model_version").orderBy(F.col("bucket").desc())
    in_bucket = Window.partitionBy("model_version", "bucket").orderBy(F.col("score").desc())
    higher = counts.groupBy("model_version", "bucket").agg(F.sum("tp").alias("tp"), F.sum("flagged").alias("flagged")).select(
        "model_version", "bucket", above(by_bucket, "tp").alias("higher_tp"), above(by_bucket, "flagged").alias("higher_flagged"))
    tried = counts.join(higher, ["model_version", "bucket"]).select(
        "model_version", F.col("score").alias("threshold"), (above(in_bucket, "tp") + F.col("higher_tp")).alias("tp"),
        (above(in_bucket, "flagged") + F.col("higher_flagged")).alias("flagged")).join(totals, "model_version")

    def f1(tp: str, flagged: str) -> Column:  # 2 tp + fp + fn is the number flagged and the number of frauds
        both = F.col(flagged) + F.col("frauds")
        return F.when(F.col(tp) > 0, 2 * F.col(tp) / F.when(both > 0, both)).otherwise(F.lit(0.0))

    best = tried.withColumn("f1", f1("tp", "flagged")).withColumn("current_f1", f1("current_tp", "current_flagged"))
    chosen = best.groupBy("model_version").agg(F.max(F.struct("f1", "threshold", "tp", "flagged", "frauds", "rows", "current_f1")).alias("b"))
    return chosen.select(
        "model_version", "b.rows", "b.threshold", "b.tp", (F.col("b.flagged") - F.col("b.tp")).alias("fp"),
        (F.col("b.frauds") - F.col("b.tp")).alias("fn"), "b.f1", "b.current_f1")
