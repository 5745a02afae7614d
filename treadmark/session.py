"""Spark session construction and the shared folders jobs write to.

Jobs never pick machine-local paths. Tables go under the table root, which
is the ``treadmark.table.root`` setting or else Spark's warehouse folder;
lineage cuts and stream checkpoints go under ``spark.checkpoint.dir``. On a
cluster both name shared storage; a caller sets its own only where the
session leaves them unset, as the tests do.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLE_ROOT_KEY = "treadmark.table.root"
CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    # Re-plan at run time from real shuffle statistics: coalesce small
    # partitions, split skewed join partitions, switch to broadcast joins
    # when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Only the partitions a job names are replaced by an overwrite.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "treadmark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_root(spark: SparkSession) -> str:
    """Folder under which published tables live."""
    root = spark.conf.get(TABLE_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return posixpath.join(table_root(spark), name)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set under the table root if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    target = configured or posixpath.join(table_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location of one named streaming query."""
    return posixpath.join(checkpoint_dir(spark), "streams", name)


def settle(df: DataFrame) -> DataFrame:
    """Write one round's result under the shared checkpoint folder and read
    it back, so the next round plans against files, not against every
    earlier round."""
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), "rounds", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove each query's shuffle files when the query ends.

    By default they stay until the driver collects its garbage, so the files of
    a series of large writes would add up.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
