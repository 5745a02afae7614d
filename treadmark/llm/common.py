"""Reading corpus tables, writing intermediate results, and walking sorted
groups inside a task."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.session import checkpoint_dir


#: Bytes of rows that a Python worker is handed at a time, unless the session
#: sets its own bound. Rows hold whole texts, and workers hold several copies.
BATCH_BYTES = "4m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one corpus table, ``<root>/<name>.parquet``.

    Where the session has no bound on the bytes of an Arrow batch, this sets it to
    ``BATCH_BYTES`` for the whole session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(posixpath.join(root.rstrip("/"), f"{name}.parquet"))


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return posixpath.join(checkpoint_dir(spark), "corpus", f"{label}-{uuid.uuid4().hex}")


def settled(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    What follows then starts from files that every executor can read: a lost
    executor costs its running tasks, not the work before this point.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _byte_signs() -> list[str]:
    others = iter(range(256, 512))
    return [chr(b) if 33 <= b < 127 or 161 <= b < 256 and b != 173 else chr(next(others))
            for b in range(256)]


#: The sign that stands for each byte in a byte-level vocabulary file: printable
#: bytes of Latin-1 stand for themselves, the others for signs from U+0100 on.
BYTE_SIGNS = _byte_signs()

#: Rows of a few numbers up to which a table is sent to every executor, at
#: most some 30 MB.
BROADCAST_ROWS = 500_000


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcasting if a count shows it to be small enough.
    Larger tables are joined by a shuffle. ``df`` should be settled."""
    return F.broadcast(df) if df.count() <= rows else df


def sorted_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Whole groups of equal ``key`` from frames sorted by it.

    A group that spans several frames is joined before it is handed on, so
    only one group is held at a time.
    """
    pending: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = frame[key].to_numpy()
        cuts = (values[1:] != values[:-1]).nonzero()[0] + 1
        bounds = [0, *cuts.tolist(), len(frame)]
        for start, end in zip(bounds, bounds[1:]):
            part = frame.iloc[start:end]
            if pending and pending[0][key].iloc[0] != part[key].iloc[0]:
                yield pd.concat(pending) if len(pending) > 1 else pending[0]
                pending = []
            pending.append(part)
    if pending:
        yield pd.concat(pending) if len(pending) > 1 else pending[0]
