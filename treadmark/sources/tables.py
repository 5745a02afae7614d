"""Scans of the input tables with their declared schemas.

Each input is one Parquet dataset named ``<root>/<name>.parquet``. Scans are
lazy; Catalyst prunes the columns a job does not use and pushes its filters
into the Parquet reader.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from treadmark import schemas
from treadmark.session import table_root


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    schema = schemas.INPUTS[name]
    path = posixpath.join(root.rstrip("/"), f"{name}.parquet")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazily scanned input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root
        self.namespace = namespace

    @property
    def dataset_key(self) -> str:
        """Folder name under which tables published from these inputs live.

        A ``namespace`` keeps a trial run's published tables apart from the
        regular ones built from the same inputs.
        """
        base = re.sub(r"[^A-Za-z0-9_.-]", "_", posixpath.basename(self.root.rstrip("/")))
        digest = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:8]
        key = f"{base}-{digest}"
        return f"{key}-{self.namespace}" if self.namespace else key

    def input_digest(self) -> str:
        """Changes whenever a file of the input tables does: a digest of the
        files' names, sizes and modification times."""
        spark = self.spark
        root = spark._jvm.org.apache.hadoop.fs.Path(self.root)
        store = root.getFileSystem(spark._jsc.hadoopConfiguration())
        found = []
        for name in schemas.INPUTS:
            table = spark._jvm.org.apache.hadoop.fs.Path(root, f"{name}.parquet")
            files = store.listFiles(table, True) if store.exists(table) else None
            while files is not None and files.hasNext():
                file = files.next()
                found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]

    def output_path(self, name: str) -> str:
        """Location of a table published from these inputs."""
        return posixpath.join(table_root(self.spark), self.dataset_key, name)

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def txn_lines(self) -> DataFrame:
        return self._read("txn_lines")

    @cached_property
    def org_units(self) -> DataFrame:
        return self._read("org_units")

    @cached_property
    def demo_units(self) -> DataFrame:
        return self._read("demo_units")

    @cached_property
    def market_zip_codes(self) -> DataFrame:
        return self._read("market_zip_codes")

    @cached_property
    def market_demand(self) -> DataFrame:
        return self._read("market_demand")

    @cached_property
    def zip_radius(self) -> DataFrame:
        return self._read("zip_radius")

    @cached_property
    def product_master(self) -> DataFrame:
        return self._read("product_master")

    @cached_property
    def tire_types(self) -> DataFrame:
        return self._read("tire_types")

    @cached_property
    def inventory(self) -> DataFrame:
        return self._read("inventory")

    @cached_property
    def pos_sales(self) -> DataFrame:
        return self._read("pos_sales")

    @cached_property
    def price_book(self) -> DataFrame:
        return self._read("price_book")

    @cached_property
    def backend_rewards(self) -> DataFrame:
        return self._read("backend_rewards")

    def with_overrides(self, **frames: DataFrame) -> "Tables":
        """A copy whose named tables are replaced by the given frames."""
        other = Tables(self.spark, self.root, self.namespace)
        for name, frame in frames.items():
            other.__dict__[name] = frame
        return other
