"""Ranking all documents for each item of a query set by the words they share.

A document scores by its terms' frequencies, damped by its length, and by how
rare each term is in the corpus; all of it is whole numbers, so equal documents
tie exactly. Each task indexes its documents in blocks: the documents that hold a
term are clustered by similarity, and every cluster keeps the highest value that
any of its documents has for each term. What an item could score at most in a
cluster follows from these summaries. Clusters that cannot reach the item's tenth
best score so far are skipped; all others are scored document by document. The
tasks' best documents are then ranked together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treadmark.llm.common import read_corpus, settled

TOP = 10
#: Items that are searched for in one pass over the corpus.
PASS_ITEMS = 5_000
#: Documents that are indexed together.
SHARD_DOCUMENTS = 8_192
#: Documents of a posting list to each cluster, on average.
CLUSTER_DOCUMENTS = 24
#: Dimensions in which documents are compared for clustering.
SKETCH = 16

# ASCII letters, digits and every code point from 128 on, in UTF-8.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; only A to Z are lower-cased."""
    return _TERM.findall((text or "").encode().lower())


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n`` of every document that has any, and
    its ``terms`` of the vocabulary by number, with their ``times``."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.id, frame.text):
                counts = Counter(terms(text))
                held = [(vocabulary[t], n) for t, n in counts.items() if t in vocabulary]
                if counts:
                    rows.append((doc_id, counts.total(), [t for t, _ in held],
                                 [n for _, n in held]))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "times"])

    return (docs.select(F.col("doc_id").cast("string").alias("id"), "text")
            .mapInPandas(count, "id string, n long, terms array<int>, times array<long>")
            .select(F.col("id").cast("long").alias("doc_id"), "n", "terms", "times"))


class Shard:
    """An index of some documents, built for the terms that searches reach."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, numbers: np.ndarray,
                 values: np.ndarray, vocabulary: int):
        self.doc_ids = doc_ids
        self.numbers, self.values, self.size = numbers, values, vocabulary
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        owner = np.repeat(np.arange(len(lengths)), lengths)
        order = np.argsort(numbers, kind="stable")
        self.holders = owner[order]
        self.bounds = np.searchsorted(numbers[order], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, numbers, values)
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (vocabulary, SKETCH))
        sketch = np.zeros((len(lengths), SKETCH))
        for d in range(SKETCH):
            sketch[:, d] = np.bincount(owner, signs[numbers, d] * values, len(lengths))
        norm = np.linalg.norm(sketch, axis=1, keepdims=True)
        self.sketch = sketch / np.where(norm == 0, 1, norm)
        self.lists: dict[int, tuple[np.ndarray, ...]] = {}

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all terms of some documents, and how many each has."""
        sizes = self.ends[rows] - self.starts[rows]
        before = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.starts[rows] - before, sizes), sizes

    def clusters(self, term: int) -> tuple[np.ndarray, ...]:
        """A term's documents by cluster, where each cluster begins, and the
        summaries: for each cluster and term, the highest value."""
        if term not in self.lists:
            rows = self.holders[self.bounds[term]:self.bounds[term + 1]]
            centres = self.sketch[rows[::CLUSTER_DOCUMENTS]]
            nearest = np.argmax(self.sketch[rows] @ centres.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            rows, nearest = rows[order], nearest[order]
            first = np.flatnonzero(np.diff(nearest, prepend=-1))
            cluster = np.cumsum(np.diff(nearest, prepend=-1) != 0) - 1
            places, sizes = self._entries(rows)
            keys = np.repeat(cluster, sizes) * self.size + self.numbers[places]
            by_key = np.argsort(keys)
            keys = keys[by_key]
            new = np.flatnonzero(np.diff(keys, prepend=-1))
            summary = np.maximum.reduceat(self.values[places][by_key], new)
            self.lists[term] = rows, np.append(first, len(rows)), keys[new], summary
        return self.lists[term]

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        places, sizes = self._entries(rows)
        # Every document here has a term, so no sum is over nothing.
        return np.add.reduceat(self.values[places] * weights[self.numbers[places]],
                               np.cumsum(sizes) - sizes)

    def search(self, query: np.ndarray, weight: np.ndarray, best: np.ndarray,
               top: int, floor: int = 1) -> np.ndarray:
        """``best`` (rows of score and document id) after this shard's
        documents, for a query's distinct terms and their weights. Scores below
        ``floor`` are of no interest."""
        reach = weight * self.highest[query]
        order = np.argsort(-reach, kind="stable")
        query, weight, reach = query[order], weight[order], reach[order]
        rest = np.cumsum(reach[::-1])[::-1]
        weights = np.zeros(self.size, np.int64)
        weights[query] = weight
        seen = np.zeros(len(self.doc_ids), bool)
        for i, term in enumerate(query.tolist()):
            # Documents with an earlier term were dealt with under that term, so
            # only the terms from here on can add to a new one's score.
            if len(best) == top:
                floor = max(floor, best[-1, 0])
            if rest[i] < floor:
                break
            rows, cuts, keys, summary = self.clusters(term)
            wanted = np.arange(len(cuts) - 1)[:, None] * self.size + query[i:]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            bound = np.where(keys[at] == wanted, summary[at], 0) @ weight[i:]
            near = rows[np.repeat(bound >= floor, np.diff(cuts))]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            found = np.column_stack([self.scores(near, weights), self.doc_ids[near]])
            best = np.concatenate([best, found[found[:, 0] >= floor]])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:top]
        return best


def _value(times: np.ndarray, n: np.ndarray, documents: int, total: int) -> np.ndarray:
    damping = 100 - 75 + 75 * n * documents // total
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def _best_of_tasks(vectors: DataFrame, items: list[tuple[int, np.ndarray, np.ndarray]],
                   floors: dict[int, int], documents: int, total: int, size: int,
                   top: int) -> DataFrame:
    """Each task's best documents for each item that score ``floors`` or more."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: np.zeros((0, 2), np.int64) for item, _, _ in items}
        for frame in (f.iloc[i:i + SHARD_DOCUMENTS] for f in frames
                      for i in range(0, len(f), SHARD_DOCUMENTS)):
            lengths = frame.terms.map(len).to_numpy()
            times = np.concatenate(frame.times.to_numpy()).astype(np.int64)
            shard = Shard(frame.doc_id.to_numpy(), lengths,
                          np.concatenate(frame.terms.to_numpy()).astype(np.int64),
                          _value(times, np.repeat(frame.n.to_numpy(), lengths), documents, total),
                          size)
            for item, query, weight in items:
                best[item] = shard.search(query, weight, best[item], top,
                                          floors.get(item, 1))
        found = [(item, *row) for item, rows in best.items() for row in rows.tolist()]
        yield pd.DataFrame(found, columns=["item_id", "score", "doc_id"])

    return vectors.mapInPandas(search, "item_id long, score long, doc_id long")


def _ranked(rows: DataFrame, top: int, *within: str) -> DataFrame:
    order = Window.partitionBy("item_id", *within).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP,
                     pass_items: int = PASS_ITEMS) -> DataFrame:
    """The ``top`` highest-scoring documents for each item, with ``rank`` from 1.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Documents without a common term are not listed; equal scores go by
    ``doc_id``. Null and empty texts have no terms. Repeated rows of ``docs``
    are documents of their own; an item's repeated rows count as one text after
    the other. Rows without an id are left out. More than ``pass_items`` items are
    searched for in several passes, so that a task holds the queries of one.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull())
    items = items.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long").alias("item_id"), "text")
    passes = max(1, -(-items.count() // pass_items))
    found = spark.createDataFrame([], "item_id long, score long, doc_id long")
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        queries: dict[int, Counter] = {}
        for item, text in part.collect():
            queries.setdefault(item, Counter()).update(terms(text))
        vocabulary = {t: n for n, t in enumerate(sorted(set().union(*queries.values())))}
        if not vocabulary:
            continue
        vectors = settled(term_vectors(docs, vocabulary), "term-vectors")
        documents, total = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for term, n in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            holders[term] = n
        weight = [int(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
        weighted = []
        for item, counts in queries.items():
            numbers = np.array([vocabulary[t] for t in counts], np.int64)
            times = np.array([*counts.values()], np.int64)
            weighted.append((item, numbers, times * np.array(weight, np.int64)[numbers]))
        size = len(vocabulary)
        held = vectors.where(F.size("terms") > 0)
        # An item's tenth best of some documents is one that the tenth best of all
        # reaches, so it lets every task skip from its first cluster on.
        first = _best_of_tasks(held.limit(SHARD_DOCUMENTS), weighted, {}, documents, total, size,
                               top)
        floors = {r.item_id: r.least for r in first.groupBy("item_id").agg(
            F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(
            F.col("n") == top).collect()}
        found = found.unionByName(_best_of_tasks(held, weighted, floors, documents, total, size,
                                                 top))
    # Ranked in two steps, since an item has some rows from every task.
    spread = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    return _ranked(_ranked(spread, top, "part").drop("rank"), top).select(
        "item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def searched_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return ranked_documents(read_corpus(spark, root, "documents"),
                            read_corpus(spark, root, "benchmark"))
