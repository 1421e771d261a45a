"""Session settings and the shared work folder."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries and runtime re-planning.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to a session it was handed."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put intermediate tables, stream checkpoints and outputs of the
    registered runs below it, never in a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/tallystream/{name}-{uuid.uuid4().hex[:12]}"


def job(fn):
    """Mark a function of (spark, tables_dir, ...) as a job: it first applies :data:`REQUIRED_CONF`."""
    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs):
        configure(spark)
        return fn(spark, tables_dir, *args, **kwargs)
    return run
