"""Near-duplicate documents by a similarity join on five-word shingles.

The join follows chosen paths. In each run every set of shingles picks a few of
its shingles by a hash, about three whatever the size of the set, and goes into
one bucket for each. Similar sets pick common shingles. Buckets that are still
large are split again by further picks; small ones are compared by brute force,
on short sketches of the sets. The number of runs follows from the recall that
is asked for. Sets that the buckets connect are at last compared exactly.

Equal sets are reduced to one before anything else, and no step emits the pairs
inside a group: tasks return each set's number of links and one edge that keeps
its class together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.llm.common import read_corpus, settled, sized, sorted_groups
from treadmark.operators.graph import connected_components

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Shingles that a set picks in each run, on average.
PICKS = 3
#: Picks when a large bucket is split again; more, so that few pairs part.
SPLIT_PICKS = 8
#: Sets that one task compares with each other.
BUCKET = 1000
SPLITS = 2
#: Buckets are split only above this size. Below it, comparing all blocks with
#: each other copies each set less often than further picks would.
SPLIT_ABOVE = BUCKET * SPLIT_PICKS
SKETCH = 128

_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    Words are lower-case runs of letters, digits and non-ASCII characters. A
    text of one to four words has one shingle, a text without words none.
    """
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    inside = _WORD[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # The hash of a word is its polynomial value, free of its place in the text.
    base = 0x100000001B3
    value = np.where(inside, raw.astype(np.uint64) + np.uint64(1), np.uint64(0))
    total = np.concatenate([np.zeros(1, np.uint64),
                            np.cumsum(value * _powers(len(raw), base), dtype=np.uint64)])
    back = _powers(len(raw), pow(base, -1, 1 << 64))
    words = _mix((total[ends] - total[starts]) * back[starts])
    n = max(1, len(words) - SHINGLE + 1)
    joined = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        joined = (joined + words[i:i + n]) * _ODD
    return np.unique(_mix(joined))


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which two sets of this similarity have met with the wanted
    probability. Common picks of one run are Poisson distributed."""
    return math.ceil(math.log(1 - recall) / (-PICKS * similarity))


def picks(hashes: np.ndarray, runs: int) -> np.ndarray:
    """The buckets of a set: its picked shingles, one hash for each run."""
    if not len(hashes):
        return hashes
    limit = min(1.0, PICKS / len(hashes)) * (2.0 ** 64 - 2048)
    found = []
    for run in range(runs):
        salted = _mix(hashes + np.uint64((run + 1) * int(_ODD) % (1 << 64)))
        found.append(salted[salted <= np.uint64(limit)])
    return np.concatenate(found)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The least hash in each of 128 equal ranges, 16 bits of it; 0 if none."""
    out = np.zeros(SKETCH, np.uint16)
    ranges = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    out[ranges[first]] = (hashes[first] & np.uint64(0xFFFF)).astype(np.uint16) | 1
    return out


def text_sets(docs: DataFrame, runs: int) -> DataFrame:
    """Each document's set key, size, sketch and buckets."""
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.pop("text"):
                own = shingle_set(text)
                rows.append((hashlib.blake2b(own.tobytes(), digest_size=16).hexdigest(),
                             len(own), sketch(own).tobytes(), picks(own, runs).view(np.int64)))
            found = pd.DataFrame(rows, columns=["set_key", "size", "sketch", "buckets"])
            yield pd.concat([frame.reset_index(drop=True), found], axis=1)

    # Ids travel as text: pandas would turn a column with nulls into floats.
    return docs.select(F.col("doc_id").cast("string").alias("id"), "text",
                       F.xxhash64("text").alias("text_key")).mapInPandas(
        describe, "id string, text_key long, set_key string, size int, sketch binary, "
                  "buckets array<long>").select(
        F.col("id").cast("long").alias("doc_id"), "text_key", "set_key", "size", "sketch",
        "buckets")


def _resembling(marks: np.ndarray, other: np.ndarray, similarity: float,
                deviations: float = 4) -> np.ndarray:
    """Which rows of ``marks`` may be as similar to ``other`` as asked, allowing
    for four standard deviations of the sketch."""
    either = np.maximum(1, ((marks != 0) | (other != 0)).sum(1))
    same = ((marks == other) & (marks != 0)).sum(1)
    least = similarity - deviations * np.sqrt(similarity * (1 - similarity) / either)
    return same >= least * either


def _bucket_edges(similarity: float):
    """Brute force inside buckets; returns a spanning forest of what it finds."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, "bucket"):
            keys = group.set_key.to_numpy()
            sizes = group["size"].to_numpy()
            marks = np.frombuffer(b"".join(group.sketch), np.uint16).reshape(-1, SKETCH)
            label = np.arange(len(group))
            edges = []
            for i in range(len(group) - 1):
                low, high = np.minimum(sizes[i + 1:], sizes[i]), np.maximum(sizes[i + 1:], sizes[i])
                alike = ((low >= similarity * high) & (label[i + 1:] != label[i])
                         & _resembling(marks[i + 1:], marks[i], similarity))
                for j in i + 1 + np.flatnonzero(alike):
                    if label[i] != label[j]:
                        edges.append((keys[i], keys[j]))
                        label[label == label[j]] = label[i]
            if edges:
                yield pd.DataFrame(edges, columns=["src", "dst"])

    return compare


def _led(rows: DataFrame, similarity: float) -> DataFrame:
    """Compare the sets of large buckets with one leader each.

    ``near`` sets, as similar to the leader as asked, need no further search:
    whatever is similar to them is at most twice as far from the leader, and
    all sets up to there are ``linked`` to it.
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own, other = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, SKETCH)
                          for x in (frame.pop("sketch"), frame.pop("leader_sketch")))
            frame["near"] = _resembling(own, other, similarity, deviations=0)
            frame["linked"] = _resembling(own, other, 2 * similarity - 1)
            yield frame

    leaders = settled(rows.groupBy("bucket").agg(
        F.min(F.struct("set_key", "sketch")).alias("l")).select(
        "bucket", F.col("l.set_key").alias("leader"), F.col("l.sketch").alias("leader_sketch")),
        "leaders")
    return rows.join(sized(leaders, 100_000), "bucket").select(
        "bucket", "set_key", "leader", "sketch", "leader_sketch").mapInPandas(
        compare, "bucket long, set_key string, leader string, near boolean, linked boolean")


def _split_again(rows: DataFrame) -> DataFrame:
    """Send the sets of large buckets on by further picks, from their sketch."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            marks = np.frombuffer(b"".join(frame.sketch), np.uint16).reshape(-1, SKETCH)
            place = (np.arange(SKETCH, dtype=np.uint64) << np.uint64(16)) + marks
            path = frame.bucket.to_numpy().view(np.uint64)[:, None]
            hashed = _mix((place * _ODD) ^ path)
            share = np.minimum(1.0, SPLIT_PICKS / np.maximum(1, (marks != 0).sum(1)))
            limit = (share * (2.0 ** 64 - 2048)).astype(np.uint64)
            row, column = np.nonzero((hashed <= limit[:, None]) & (marks != 0))
            out = frame.iloc[row].copy()
            out["bucket"] = hashed[row, column].view(np.int64)
            yield out

    return rows.mapInPandas(split, rows.schema)


def _shared(rows: DataFrame) -> DataFrame:
    """Buckets with two sets or more; of those with the same sets, one."""
    per_bucket = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("members"),
        F.bit_xor(F.xxhash64("set_key", F.lit(1))).alias("more"))
    return (per_bucket.where(F.col("n") > 1).groupBy("n", "members", "more")
            .agg(F.min("bucket").alias("bucket")).select("bucket", "n"))


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal groups of ``n`` rows out to tasks of bounded size.

    A group of more than ``BUCKET`` rows is cut into blocks, and each pair of
    blocks becomes a task, so every pair of rows still meets. ``task`` names
    the task; ``own`` is the row's block and ``cross`` is true where two blocks
    meet.
    """
    blocks = F.ceil(F.col("n") / BUCKET).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (rows.withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("set_key", F.lit(2)), F.col("blocks"))
                         .cast("int"))
             .select("*", other))
    return (dealt.withColumn("task", F.concat_ws(
        "/", group, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("cross", F.col("own") != F.col("other")))


def _sorted_by(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key)


def candidate_edges(sets: DataFrame, similarity: float) -> DataFrame:
    """Edges that connect all sets which may be similar."""
    own = sets.select("set_key", "size", "sketch")
    rows = sets.select("set_key", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = settled(rows.join(_shared(rows), "bucket"), "buckets")
    found = []
    for level in range(SPLITS + 1):
        rows = shared.join(own, "set_key")
        small = rows if level == SPLITS else rows.where(F.col("n") <= SPLIT_ABOVE)
        dealt = _in_blocks(small, "bucket").select(
            F.col("task").alias("bucket"), "set_key", "size", "sketch")
        found.append(settled(_sorted_by(dealt, "bucket").mapInPandas(
            _bucket_edges(similarity), "src string, dst string").distinct(), "bucket-edges"))
        large = shared.where(F.col("n") > SPLIT_ABOVE)
        if level == SPLITS or large.isEmpty():
            break
        led = settled(_led(large.join(own, "set_key"), similarity), "led-buckets")
        found.append(led.where("linked and set_key != leader").select(
            F.col("leader").alias("src"), F.col("set_key").alias("dst")).distinct())
        split = _split_again(led.where("not near").select("bucket", "set_key")
                             .join(own, "set_key").select("bucket", "set_key", "sketch"))
        rows = settled(split.select("bucket", "set_key").distinct(), "split-buckets")
        shared = settled(rows.join(_shared(rows), "bucket"), "buckets")
    edges = found[0]
    for more in found[1:]:
        edges = edges.unionByName(more)
    return edges


def _exact_links(similarity: float):
    """Exact comparison inside a task: per set, the documents it links to and
    one neighbour that stands for its class within the task."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(frames, "task"):
            sets = [np.frombuffer(b, np.uint64) for b in group.shingles]
            sizes = np.array([len(s) for s in sets], np.float32)
            row = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
            _, column, seen = np.unique(np.concatenate(sets), return_inverse=True,
                                        return_counts=True)
            common = seen > 1
            row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
            both = np.zeros((len(sets), len(sets)), np.float32)
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            for start in range(0, int(common.sum()), 4096):
                a, b = np.searchsorted(column, [start, start + 4096])
                part = np.zeros((len(sets), 4096), np.float32)
                part[row[a:b], column[a:b] - start] = 1
                both += part @ part.T
            linked = both >= similarity * (sizes[:, None] + sizes - both) - 1e-3
            np.fill_diagonal(linked, False)
            if group.cross.iloc[0]:
                blocks = group.own.to_numpy()
                linked &= blocks[:, None] != blocks
            label = np.arange(len(sets))
            while True:
                least = np.minimum(label, np.where(linked, label, len(sets)).min(1))
                least = least[least]
                if (least == label).all():
                    break
                label = least
            keys = group.set_key.to_numpy()
            yield pd.DataFrame({"set_key": keys, "links": linked @ group.copies.to_numpy(),
                                "neighbour": keys[label]})

    return compare


def _with_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add the shingle hashes of one document for each wanted set."""
    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["shingles"] = [shingle_set(t).tobytes() for t in frame.pop("text")]
            yield frame

    texts = docs.select(F.col("doc_id").alias("first_id"), F.xxhash64("text").alias("text_key"),
                        "text")
    rows = texts.join(wanted, texts["first_id"].eqNullSafe(wanted["from_id"])
                      & (texts["text_key"] == wanted["from_text"])).select(
        "set_key", "component", "n", "copies", "text")
    return (rows.mapInPandas(hashes, "set_key string, component string, n long, copies long, "
                                     "shingles binary")
            .dropDuplicates(["set_key"]))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """Classes of documents whose shingle sets are similar.

    Returns one row per document: ``doc_id``, ``text_key`` (a hash of the
    text), ``class_id`` (the least doc_id of its class), ``n_links`` (other
    documents at least ``similarity`` alike, copies included) and
    ``class_key``, which tells classes apart even where ids repeat. Documents
    without a word, null ones too, stay alone with no links.
    """
    texts = settled(text_sets(docs, runs_for(recall, similarity)), "text-sets")
    sets = settled(texts.where(F.col("size") > 0).groupBy("set_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("doc_id", "text_key")).alias("first"),
        F.min("doc_id").alias("least_id"),
        F.first("size").alias("size"), F.first("sketch").alias("sketch"),
        F.first("buckets").alias("buckets")), "distinct-sets")

    edges = settled(candidate_edges(sets, similarity), "candidate-edges")
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    parts = connected_components(nodes, edges).select(
        F.col("node").alias("set_key"), "component", F.col("component_size").alias("n"))
    wanted = parts.join(sets, "set_key").select(
        "set_key", "component", "n", "copies", F.col("first.doc_id").alias("from_id"),
        F.col("first.text_key").alias("from_text"))
    members = _with_shingles(docs, sized(settled(wanted, "candidates")))
    compared = settled(_sorted_by(_in_blocks(members, "component").select(
        "task", "set_key", "copies", "own", "cross", "shingles"), "task").mapInPandas(
        _exact_links(similarity), "set_key string, links long, neighbour string"), "links")

    links = compared.groupBy("set_key").agg(F.sum("links").alias("links"))
    classes = connected_components(
        links.select(F.col("set_key").alias("node")),
        compared.select(F.col("set_key").alias("src"), F.col("neighbour").alias("dst"))).select(
        F.col("node").alias("set_key"), F.col("component").alias("class_key"))
    found = (sets.select("set_key", "copies", "least_id").join(links, "set_key", "left")
             .join(classes, "set_key", "left")
             .withColumn("class_key", F.coalesce("class_key", "set_key")))
    ids = found.groupBy("class_key").agg(F.min("least_id").alias("class_id"))
    found = settled(found.join(ids, "class_key").select(
        "set_key", "class_key", "class_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return texts.select("doc_id", "text_key", "set_key").join(found, "set_key", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "class_key")


def one_of_each(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: that of the least id.

    Rows that repeat both id and text are copies too, so one of them stays.
    Documents without a word are in no class and all stay.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    rows = duplicates.where(F.col("class_key").isNotNull()).groupBy(
        "class_key", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"))
    firsts = rows.groupBy("class_key").agg(F.min(order).alias("first"))
    marked = settled(rows.join(firsts, "class_key").select(
        F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "rows",
        order.eqNullSafe(F.col("first")).alias("first"))
        .where("not first or rows > 1"), "duplicate-rows")

    def joined(rows: DataFrame, how: str) -> DataFrame:
        return docs.join(sized(rows), docs["doc_id"].eqNullSafe(rows["own_id"])
                         & (F.xxhash64(docs["text"]) == rows["own_key"]), how)

    repeated = marked.where("first")
    rest = joined(marked, "left_anti")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(joined(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(read_corpus(spark, root, "documents")).drop("text_key", "class_key")
