"""The sales-line stream and how a job runs to completion over it."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from treadmark import schemas
from treadmark.session import stream_checkpoint
from treadmark.sources.tables import Tables


def sales_stream(spark: SparkSession, root: str, name: str = "txn_lines",
                 files_per_batch: int | None = 1) -> DataFrame:
    """Sales lines as a stream of the feed's Parquet files.

    If the table ``<root>/<name>.parquet`` is a folder, its part files are read
    and more may arrive in it. Otherwise the feed is every file under ``root``
    whose name starts with ``<name>``. With ``files_per_batch`` None, all files that
    have arrived form one batch.
    """
    table = posixpath.join(root.rstrip("/"), f"{name}.parquet")
    folder = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    arrived = spark._jvm.org.apache.hadoop.fs.Path(folder.getParent(), f"{name}*.parquet")
    if not files.globStatus(arrived):
        raise FileNotFoundError(f"no sales feed at {table}")
    reader = spark.readStream.schema(schemas.TXN_LINES)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.exists(folder) and files.getFileStatus(folder).isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def checkpoint_for(tables: Tables, job: str) -> str:
    return stream_checkpoint(tables.spark, posixpath.join(tables.dataset_key, job))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


BatchFn = Callable[[DataFrame, int], None]
