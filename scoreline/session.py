"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC dates, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (all session-scoped)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    The setting is read from the session; jobs keep their staging tables there
    because a machine-local folder would not survive the loss of an executor.
    Only a single-machine (``local``) session without the setting gets a fresh
    folder of its own; a cluster session without it is an error.  The folder
    is also made the context's checkpoint folder, for ``DataFrame.checkpoint``.
    """
    root = _configured_root(spark)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="scoreline-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/scoreline-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` as Parquet under the session's checkpoint folder and return a DataFrame reading it.

    Used where a result feeds both a table-wide tally and its own rows: the
    plan runs once (a single write job; ``DataFrame.checkpoint`` would compute
    it twice unless cached), and the lineage is cut, so a lost executor
    re-reads the written files rather than recomputing from the sources.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
