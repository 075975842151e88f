"""Session settings and the shared storage folder that jobs write their tables to.

Jobs that store tables (profiles, merged transactions, models, audit events, stream state) put
them under one storage folder. It is taken from the session setting ``chainrisk.storage.dir``,
or else from a folder beside the cluster's checkpoint folder (``spark.checkpoint.dir``), which
on a cluster is shared storage every executor can reach. Only a local session without either
setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORAGE_KEY = "chainrisk.storage.dir"

# Settings that suit the jobs: adaptive execution with skew splitting, UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app_name: str = "chainrisk", **conf: str) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh temporary one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running chainrisk jobs")
    path = tempfile.mkdtemp(prefix="chainrisk-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def storage_dir(spark: SparkSession) -> str:
    """Root folder for stored tables (see the module docstring)."""
    configured = spark.conf.get(STORAGE_KEY, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        path = f"{base.rstrip('/')}/chainrisk-store"
    else:
        path = f"{checkpoint_dir(spark).rstrip('/')}/chainrisk-store"
    spark.conf.set(STORAGE_KEY, path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage folder for one run of a job."""
    return f"{storage_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Writes ``df`` once as Parquet under a new run folder and returns it read back.

    For a DataFrame that several branches of one plan read (for example the deduplicated
    transactions that feed the row features, the pair aggregate and the network profile), this
    replaces one recomputation per branch with one columnar write; each branch still reads only
    its columns, and adaptive execution plans the rest with the written table's real size. Hashes and
    addresses take up most of such a table; Zstandard stores their hex digits in half the space.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
