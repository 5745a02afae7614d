"""Publishing results as Parquet tables.

Every write of a table, or of one of its partitions, makes a new version folder
inside it. A version counts once Spark has committed it, and readers take the
newest one when they start. So a failed write leaves the former rows in place,
jobs may publish the same table at the same time, and a result that someone
still holds stays readable. Earlier versions are kept; remove them by age when
no job can still read them.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


VERSION = "version-"
#: Where a table whose partitions are replaced together lists the current ones.
PARTITIONS = "_partitions"


def _list(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names in a folder, and whether each is a folder; none if it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    return [(x.getPath().getName(), x.isDirectory()) for x in files.listStatus(folder)]


def current_versions(spark: SparkSession, path: str) -> list[str]:
    """The newest committed version of the table, or of each partition."""
    names = [name for name, is_folder in _list(spark, path) if is_folder]
    if PARTITIONS in names:
        return [posixpath.join(path, name) for name in _listed_partitions(spark, path).values()]
    versions = sorted((n for n in names if n.startswith(VERSION)), reverse=True)
    for name in versions:
        if ("_SUCCESS", False) in _list(spark, posixpath.join(path, name)):
            return [posixpath.join(path, name)]
    return [found for name in sorted(names) if "=" in name
            for found in current_versions(spark, posixpath.join(path, name))]


def _listed_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """The current folder of each partition that the table's list names."""
    listed = current_versions(spark, posixpath.join(path, PARTITIONS))
    rows = spark.read.schema("folder string").parquet(*listed).collect() if listed else []
    return {folder.split("/")[0]: folder for folder, in rows}


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether a version of this table or partition has been committed."""
    return bool(current_versions(spark, path))


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published table with its declared schema, as it stands now.

    A table that is only appended to has no versions and is read as it lies.
    """
    versions = current_versions(spark, path)
    reader = spark.read.schema(schema)
    if versions:
        return reader.option("basePath", path).parquet(*versions).drop("version")
    if (PARTITIONS, True) in _list(spark, path):
        return spark.createDataFrame([], schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published table; one that does not exist yet has no rows."""
    if not _list(spark, path):
        return spark.createDataFrame([], schema)
    return read_published(spark, path, schema)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Publish ``df`` as the new version of the whole table, even when it is empty."""
    version = f"{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(posixpath.join(path, version))


def append_typed(df: DataFrame, path: str, schema: StructType) -> None:
    """Append ``df`` to the table at ``path``, cast by name to its schema."""
    df.to(schema).write.mode("append").parquet(path)


def _partition_dir(path: str, values: dict[str, object]) -> str:
    parts = []
    for key, value in values.items():
        text = value.isoformat() if isinstance(value, date) else str(value)
        parts.append(f"{key}={text}")
    return posixpath.join(path, *parts)


def replace_partition(df: DataFrame, path: str, values: dict[str, object]) -> None:
    """Replace one static partition of a table, clearing it when ``df`` is empty.

    ``df`` holds the table's columns without the partition columns named in
    ``values``; rows of other partitions are not touched.
    """
    replace_table(df.drop(*values.keys()), _partition_dir(path, values))


def replace_partitions(rows: DataFrame, path: str, column: str, touched: list) -> None:
    """Replace the ``touched`` partitions of a table by ``rows``, all at once.

    The rows are written beside the current ones, and readers see them when the
    table's list of partitions has its next version: a stop before that leaves
    the table as it was. A touched partition without rows goes from the list, which
    has one line for each value of ``column``, a date. Rows of one date are gathered
    before they are written, so that a date has few files.
    """
    spark = rows.sparkSession
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (rows.hint("rebalance", F.col(column)).withColumn("version", F.lit(run))
     .write.mode("append").partitionBy(column, "version").parquet(path))

    def name(value: date | None) -> str:
        return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value.isoformat()}"

    gone = {name(value) for value in touched}
    listed = {k: v for k, v in _listed_partitions(spark, path).items() if k not in gone}
    written = spark._jvm.org.apache.hadoop.fs.Path(path, f"{column}=*/version={run}")
    files = written.getFileSystem(spark._jsc.hadoopConfiguration())
    for folder in files.globStatus(written) or []:
        partition = folder.getPath().getParent().getName()
        listed[partition] = f"{partition}/version={run}"
    folders = spark.createDataFrame([(v,) for v in listed.values()], "folder string")
    replace_table(folders.coalesce(1), posixpath.join(path, PARTITIONS))


def replace_snapshot_slice(df: DataFrame, path: str, schema: StructType,
                           snapshot_date: date, horizon: int,
                           client_filter: Column | None = None) -> None:
    """Delete-then-insert refresh of one dated slice of a snapshot table.

    The table is partitioned by ``snapshot_date`` and ``horizon``. Existing
    rows of this date and horizon are kept unless ``client_filter`` is true
    for them (a NULL filter keeps the row); ``df`` is then added. Both become
    a new version of the partition. Reruns leave no duplicates and other
    dates and horizons are untouched.
    """
    spark = df.sparkSession
    values = {"snapshot_date": snapshot_date, "horizon": horizon}
    data_cols = [f.name for f in schema.fields if f.name not in values]
    data = StructType([f for f in schema.fields if f.name not in values])
    existing = read_or_empty(spark, _partition_dir(path, values), data)
    if client_filter is None:
        kept = existing.where(F.lit(False))
    else:
        kept = existing.where(~F.coalesce(client_filter, F.lit(False)))
    fresh = df.to(schema).select(*data_cols)
    replace_partition(kept.select(*data_cols).unionByName(fresh), path, values)
