"""Key-based merge of a micro-batch into a date-partitioned Parquet table.

Without a transactional table format, a merge rewrites the partitions it
touches: rows of the batch are reduced to one winner per key, matched
against the table's current rows for the same keys, and every partition
holding an old or a new version is written anew with the winners in place.
All new partitions take effect together, so a stop at any point leaves the
table before or after the batch. The winner is the greatest (or least) row by
a fixed column order, so replaying a batch gives the same table.

What a batch changed is written down before the table changes. A replayed
batch finds its own rows in place and could no longer tell which rows they
replaced; it reads the record instead. The first rows of a table replace none,
so they are written without looking for earlier versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treadmark.session import settle
from treadmark.sources.sinks import (
    is_published, read_or_empty, read_published, replace_partitions, replace_table,
)


def pick_one(df: DataFrame, key: Sequence[str], order: Sequence[str],
             keep: str = "max") -> DataFrame:
    """One row per ``key``: the greatest (``max``) or least (``min``) by ``order``.

    Columns compare in the given order and NULL sorts lowest.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = F.struct(*[F.col(c) for c in [*order, *rest]])
    pick = F.max(ranked) if keep == "max" else F.min(ranked)
    return df.groupBy(*key).agg(pick.alias("_w")).select(*key, "_w.*").select(*df.columns)


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str],
                    how: str) -> DataFrame:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how)


def _one_of(column: Column, values: list) -> Column:
    """``column`` is one of ``values``, NULL included when listed."""
    present = [v for v in values if v is not None]
    test = column.isin(present) if present else F.lit(False)
    return test | column.isNull() if len(present) < len(values) else test


def merge_into(batch: DataFrame, path: str, schema: StructType, key: Sequence[str],
               order: Sequence[str], keep: str = "max",
               partition_col: str = "date", same_partition: bool = False,
               record: str | None = None) -> DataFrame:
    """Merge ``batch`` into the table at ``path``; return the changed rows.

    The result holds each replaced old version and each new winner, with
    ``state`` ``'old'`` or ``'new'``; callers use it to refresh what they derive
    from the table. ``record`` names a folder of this batch's own, where the
    changes are kept; without it, a replayed batch reports its winners alone.

    Earlier versions of a key may sit in any partition, so by default their
    lookup reads the key and partition columns of the whole table. A feed
    that guarantees a redelivered row keeps its partition value passes
    ``same_partition=True``, and the lookup reads only the partitions the
    batch itself writes to.
    """
    spark = batch.sparkSession
    columns = [f.name for f in schema.fields]
    incoming = pick_one(batch.select(*columns), key, order, keep)
    recorded = StructType([*schema.fields]).add("state", "string")
    if not is_published(spark, path):
        changed = incoming.withColumn("state", F.lit("new"))
        if record is not None:
            replace_table(changed, record)
            changed = read_published(spark, record, recorded)
        replace_partitions(changed.drop("state"), path, partition_col, [])
        return changed
    incoming = settle(incoming)
    table = read_or_empty(spark, path, schema).select(*columns)
    # Earlier versions are found from the key and partition columns alone;
    # whole rows are then read only from the partitions that can change:
    # those holding an earlier version and those the batch writes to. The
    # list is at most the dates one batch touches.
    batch_values = incoming.select(partition_col)
    if same_partition:
        values = [row[0] for row in batch_values.distinct().collect()]
    else:
        earlier = (table.select(*key, partition_col)
                   .join(incoming.select(*key), list(key), "left_semi")
                   .select(partition_col))
        values = [row[0] for row in earlier.unionByName(batch_values).distinct().collect()]
    existing = table.where(_one_of(F.col(partition_col), values))
    # Used twice below; without its own copy, the partitions would be read for each use.
    old = settle(existing.join(incoming.select(*key), list(key), "left_semi"))
    winners = pick_one(old.unionByName(incoming), key, order, keep)
    changed = old.withColumn("state", F.lit("old")).unionByName(
        winners.withColumn("state", F.lit("new")))
    replayed = record is not None and is_published(spark, record)
    if record is None or replayed:
        now = settle(changed)
    else:
        replace_table(changed, record)
    if record is None:
        changed = now
    else:
        changed = read_published(spark, record, recorded)
        now = now if replayed else changed
    touched = [row[0] for row in now.select(partition_col).distinct().collect()]
    kept = existing.where(_one_of(F.col(partition_col), touched)).join(
        incoming.select(*key), list(key), "left_anti")
    replace_partitions(kept.unionByName(now.where("state = 'new'").drop("state")), path,
                       partition_col, touched)
    return changed
