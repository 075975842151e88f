"""The scheduled feature batch: window, secured raw copies, features, cleaning, split, run record.

The window's valid current transactions and their features are each materialized once with
``checkpoint()`` (reliable storage, so a lost executor does not lose them) and reused by every
later step. Split files are written to a staging folder and published with one rename, so a
failed run leaves no partial splits; a leased lock file refuses a second concurrent run.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainrisk.operators import cleaning
from chainrisk.operators import features as feat
from chainrisk.operators.privacy import secure_transactions
from chainrisk.operators.summary import numeric_columns, numeric_summary
from chainrisk.operators.validation import valid_current_transactions
from chainrisk.plans.lookups import recent_transactions
from chainrisk.schemas import FEATURE_COLUMNS, NETWORK_PROFILE_COLUMNS
from chainrisk.session import checkpoint_dir, materialize, storage_dir
from chainrisk.sources import files
from chainrisk.sources.locks import Lock, RunRefused, fs_path
from chainrisk.sources.tables import read_table

log = logging.getLogger(__name__)

RUN_COLUMNS = "status string, transaction_count bigint, address_count bigint, feature_rows bigint, " \
              "processed_rows bigint, train_rows bigint, test_rows bigint"


def publish(spark: SparkSession, staging: str, final: str) -> None:
    """Moves a finished folder to its final place, which must be new."""
    fs_path(spark, final)[1].mkdirs(fs_path(spark, final)[0].getParent())
    src, fs = fs_path(spark, staging)
    dst, _ = fs_path(spark, final)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staging} to {final}")


def _empty_run(spark: SparkSession, status: str) -> DataFrame:
    return spark.createDataFrame([(status, 0, 0, 0, 0, 0, 0)], RUN_COLUMNS)


def run_feature_batch(txs: DataFrame, out_dir: str, runs_path: str, head: int | None = None,
                      hours: int = 24, test_size: float = 0.2, seed: int = 42) -> tuple[DataFrame, dict]:
    """Runs the batch over ``txs`` and returns (one status row, the run record written)."""
    spark = txs.sparkSession
    checkpoint_dir(spark)
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    current = valid_current_transactions(recent_transactions(txs, head, hours)).checkpoint(eager=True)
    n = current.count()
    if n == 0:
        record = {"run_at": run_at, "total_transactions": 0, "feature_count": len(FEATURE_COLUMNS),
                  "unique_addresses": 0, "network_profile": {}, "train_rows": 0, "test_rows": 0,
                  "processed_columns": len(FEATURE_COLUMNS) - len(cleaning.FEATURE_IDENTIFIERS)}
        files.append_run(spark, record, runs_path)
        return _empty_run(spark, "no_data"), record
    files.write_raw(secure_transactions(current), f"{out_dir}/raw")
    features = feat.engineer_features(current, keep=materialize).checkpoint(eager=True)
    addresses = current.select(F.col("from_address").alias("a")).unionByName(
        current.select(F.col("to_address").alias("a"))).where(F.col("a").isNotNull()).distinct().count()
    network = feat.network_profile(current).collect()[0].asDict()
    numeric = numeric_columns(features)
    cleaned = cleaning.drop_duplicates(cleaning.impute_median(features, numeric)).checkpoint(eager=True)
    split = cleaning.train_test_split(cleaned, test_size=test_size, seed=seed)
    processed = split.drop(*cleaning.FEATURE_IDENTIFIERS)
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex[:8]}"
    for side in ("train", "test"):
        files.write_csv(processed.where(F.col("split") == side).drop("split"), f"{staging}/{side}",
                        check_quality=False)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    numeric_summary(processed.drop("split")).write.mode("overwrite").parquet(f"{staging}/summary")
    publish(spark, staging, f"{out_dir}/splits/{run_at:%Y%m%dT%H%M%S%f}")
    record = {
        "run_at": run_at, "total_transactions": n, "feature_count": len(FEATURE_COLUMNS),
        "unique_addresses": addresses,
        "network_profile": {k: (float(network[k]) if network[k] is not None else None) for k in NETWORK_PROFILE_COLUMNS},
        "train_rows": counts.get("train", 0), "test_rows": counts.get("test", 0),
        "processed_columns": len(processed.columns) - 1,
    }
    files.append_run(spark, record, runs_path)
    row = ("success", n, addresses, features.count(), cleaned.count(), counts.get("train", 0), counts.get("test", 0))
    return spark.createDataFrame([row], RUN_COLUMNS), record


def scheduled_run(spark: SparkSession, root: str, head: int | None = None, hours: int = 24,
                  out_dir: str | None = None) -> tuple[DataFrame, dict]:
    """One locked run over ``root``; a failure reports status 'error' and publishes nothing."""
    base = storage_dir(spark)
    out_dir = out_dir or f"{base}/feature_runs/run-{uuid.uuid4().hex[:12]}"
    lock = Lock(spark, f"{base}/feature_runs/_locks")
    try:
        return run_feature_batch(read_table(spark, root, "chain_txs"), out_dir, f"{base}/runs", head, hours)
    except RunRefused:
        raise
    except Exception:
        log.exception("feature batch failed")
        return _empty_run(spark, "error"), {}
    finally:
        lock.release()


def run_feature_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return scheduled_run(spark, root)[0]


def run_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs one default batch and reloads its record from the runs table."""
    _, record = scheduled_run(spark, root)
    runs = files.read_runs(spark, f"{storage_dir(spark)}/runs")
    return runs.where(F.col("run_at") == F.lit(record["run_at"]))
