"""Writing token sequences in training order.

Texts are encoded and packed into sequences of equal length. A keyed Feistel
permutation gives every sequence a slot in the training order; it shuffles the
whole corpus without a sort key to store, and the key gives the same order
again. Shards hold consecutive slots as plain little-endian 16-bit token ids, so
a slot's place is a multiplication and a reader can resume anywhere.
"""

from __future__ import annotations

import base64
import posixpath
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from treadmark.llm.byte_bpe import SLICE_ROWS, read_rank_file
from treadmark.llm.common import read_corpus, scratch_folder

#: Tokens in a sequence, the end marker included.
SEQUENCE = 2048
SHARD_SEQUENCES = 8192
END = 50256
ROUNDS = 4
#: How the rank file's vocabulary splits a text before pairs are merged.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@cache
def _tokenizer(rank_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def slots(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``range(size)``.

    A Feistel network permutes the next power of four; numbers that land
    outside the range walk on along their cycle until they are inside.
    """
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for turn in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            mixed = (right ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[open_] = left << half | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def packed_sequences(docs: DataFrame, rank_file: bytes, length: int = SEQUENCE) -> DataFrame:
    """Texts as token ids, each followed by an end marker, cut into sequences.

    A sequence holds ``length - 1`` ids; what a task has left at its end is
    filled up with end markers. ``first_doc_id`` is the document that the
    sequence begins in. Null and empty texts give no tokens.
    """
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(rank_file)
        room = length - 1
        rest, rest_id = np.zeros(0, np.uint16), None
        # A few texts at a time, so that a task holds the token lists of one slice.
        for part in (frame.iloc[i:i + SLICE_ROWS] for frame in frames
                     for i in range(0, len(frame), SLICE_ROWS)):
            ids = [np.array(tokenizer.encode_ordinary(t) + [END] if t else [], np.uint16)
                   for t in part.text]
            starts = len(rest) + np.cumsum([0, *map(len, ids)])[:-1]
            stream = np.concatenate([rest, *ids])
            n = len(stream) // room
            owner = np.searchsorted(starts, np.arange(n + 1) * room, side="right") - 1
            owners = [rest_id if i < 0 else part.id.iloc[i] for i in owner]
            rest, rest_id = stream[n * room:], owners[-1]
            yield pd.DataFrame({"first_doc_id": owners[:n],
                                "tokens": [stream[i * room:(i + 1) * room].tobytes()
                                           for i in range(n)]}, dtype=object)
        if len(rest):
            full = np.concatenate([rest, np.full(room - len(rest), END, np.uint16)])
            yield pd.DataFrame({"first_doc_id": [rest_id], "tokens": [full.tobytes()]},
                               dtype=object)

    return docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(
        pack, "first_doc_id string, tokens binary").withColumn(
        "first_doc_id", F.col("first_doc_id").cast("long"))


def _numbered(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Rows of written files with numbers from 0 on, and how many there are.
    The driver sees one count for each file."""
    rows = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    counts = sorted(rows.groupBy("file").count().collect())
    before, total = [], 0
    for name, n in counts:
        before.append((name, total))
        total += n
    offsets = spark.createDataFrame(before, "file string, before long")
    return rows.join(F.broadcast(offsets), "file").withColumn(
        "index", F.col("before") + F.col("row")).drop("file", "row", "before"), total


def _raw(value: Column) -> Column:
    return value.cast("string")


def write_training_order(docs: DataFrame, path: str, rank_file: bytes, key: int = 1,
                         length: int = SEQUENCE, per_shard: int = SHARD_SEQUENCES) -> None:
    """Write ``shards`` and their ``slots`` under ``path``.

    Every shard but the last has ``per_shard`` sequences of ``2 * length``
    bytes. Spark's text writer lays the bytes down unchanged: the line
    separator is the end marker's two bytes. Without any tokens there are no
    shards, and ``slots`` is empty.
    """
    spark = docs.sparkSession
    held = posixpath.join(path, "sequences")
    packed_sequences(docs, rank_file, length).write.option("compression", "zstd").parquet(held)
    rows, total = _numbered(spark, held)

    @pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(slots(index.to_numpy(), total, key))

    placed = rows.withColumn("slot", slot("index")).withColumn(
        "shard", F.floor(F.col("slot") / per_shard))
    shards = max(1, -(-total // per_shard))
    (placed.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot")
     .select("shard", _raw(F.col("tokens")).alias("value"))
     .write.option("lineSep", END.to_bytes(2, "little").decode("latin-1"))
     .option("encoding", "ISO-8859-1").partitionBy("shard")
     .text(posixpath.join(path, "shards")))
    placed.select("slot", "shard", "first_doc_id").write.parquet(posixpath.join(path, "slots"))


def read_training_order(spark: SparkSession, path: str, first_slot: int = 0,
                        length: int = SEQUENCE, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """``slot`` and ``tokens`` from ``first_slot`` on. Shards before it are not
    opened. An order without shards has no rows."""
    stride = 2 * length

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, content in zip(frame.shard, frame.content):
                n = len(content) // stride
                start = max(0, first_slot - shard * per_shard)
                yield pd.DataFrame({
                    "slot": range(shard * per_shard + start, shard * per_shard + n),
                    "tokens": [content[i * stride:(i + 1) * stride] for i in range(start, n)]})

    files = spark.read.format("binaryFile").load(posixpath.join(path, "shards"))
    if "shard" not in files.columns:
        return spark.createDataFrame([], "slot long, tokens binary")
    return (files.where(F.col("shard") >= first_slot // per_shard)
            .select(F.col("shard").cast("long").alias("shard"), "content")
            .mapInPandas(cut, "slot long, tokens binary"))


def ordered_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents in training order, read the shards back and report
    where each sequence lies and a digest of its tokens."""
    path = scratch_folder(spark, "training-order")
    write_training_order(read_corpus(spark, root, "documents"), path, read_rank_file())
    read = read_training_order(spark, path).select(
        "slot", F.sha2("tokens", 256).alias("tokens_sha256"))
    return read.join(spark.read.parquet(posixpath.join(path, "slots")), "slot").select(
        "slot", "shard", ((F.col("slot") % SHARD_SEQUENCES) * 2 * SEQUENCE).alias("byte_offset"),
        "first_doc_id", "tokens_sha256")
