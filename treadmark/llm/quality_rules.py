"""Quality rules: fixed limits on simple text statistics, and an isolation
forest over further statistics for the junk that no single limit describes.

An isolation forest cuts the space of statistics with random splits. A
document that few splits set apart from the rest is unlike them. The forest is
grown from a bounded sample of labelled documents. It sees each statistic as its
excess over the range usual in good documents, so ordinary variety does not look
odd, and the path length below which a document counts as junk is set from the
labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from treadmark.llm.common import read_corpus

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
#: Labelled documents that the forest and its threshold are fitted on, at most.
SAMPLE_ROWS = 20_000
TREES = 100
TREE_ROWS = 64
#: The usual range of a statistic ends at this quantile of the good documents.
USUAL = 0.999
#: Share of the documents labelled good that the threshold may reject.
GOOD_REJECTED = 0.001

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, path_length double, kept boolean")
STATISTICS = "n_words long, n_repeat_words long, features array<double>"


def _repeated(ids: np.ndarray) -> int:
    """Words inside an eight-word window that the text holds more than once."""
    n = len(ids) - WINDOW + 1
    if n < 2:
        return 0
    # Windows are named by pairing the names of their halves.
    names = ids
    for half in (1, 2, 4):
        pairs = names[:-half] * np.int64(len(ids) + 1) + names[half:]
        names = np.unique(pairs, return_inverse=True)[1]
    found = np.bincount(names)[names] > 1
    if not found.any():
        return 0
    edge = np.zeros(len(ids) + 1, np.int64)
    edge[:n] += found
    edge[WINDOW:] -= found
    return int((np.cumsum(edge) > 0).sum())


def count_text(text: str | None) -> tuple[list[int], list[float]]:
    """The rule counts of one text and the statistics that the forest sees.

    Words are separated by the six ASCII white-space characters. A null text
    has no words.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    if n == 0:
        return [0, 0, 0, 0, 0], [0.0] * 5
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    word_chars = len(text) - without(WHITE_SPACE)
    n_symbols = without(SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_dup_lines = len(lines) - len(set(lines))
    names: dict[bytes, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, n)
    n_repeat = _repeated(ids)
    return [n, word_chars, n_symbols, n_dup_lines, n_repeat], [
        n_symbols / word_chars,
        without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / word_chars,
        without(b"!?=~^_{}[]") / word_chars,
        n_repeat / n,
        float((ids[1:] == ids[:-1]).mean()) if n > 1 else 0.0,
    ]


def _average_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search among ``n`` keys in a binary tree."""
    n = np.maximum(np.asarray(n, float), 1)
    deep = 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(n > 2, deep, n - 1)


@dataclass
class IsolationForest:
    """Random split trees as arrays: per tree, node ``i`` sends a row left to
    ``child[i]`` or right to ``child[i] + 1``; a leaf has child 0."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    length: np.ndarray
    usual: np.ndarray
    threshold: float = 0.0

    @staticmethod
    def _excess(rows: np.ndarray, usual: np.ndarray) -> np.ndarray:
        return np.maximum(0, np.log((rows + 0.01) / (usual + 0.01)))

    @classmethod
    def grow(cls, rows: np.ndarray, usual: np.ndarray, trees: int = TREES,
             tree_rows: int = TREE_ROWS, seed: int = 7) -> "IsolationForest":
        """Grow ``trees`` trees, each from ``tree_rows`` random rows. ``usual``
        holds the upper end of each statistic's usual range."""
        rows = cls._excess(rows, usual)
        rng = np.random.default_rng(seed)
        grown = []
        deepest = int(np.ceil(np.log2(tree_rows)))
        for _ in range(trees):
            part = rows[rng.permutation(len(rows))[:tree_rows]]
            nodes = [[0, 0.0, 0, 0.0]]
            open_nodes = [(0, part, 0)]
            while open_nodes:
                at, here, depth = open_nodes.pop()
                low, high = here.min(0), here.max(0)
                usable = np.flatnonzero(high > low)
                if depth == deepest or len(here) < 2 or not len(usable):
                    nodes[at][3] = depth + float(_average_path(len(here)))
                    continue
                f = int(rng.choice(usable))
                cut = float(rng.uniform(low[f], high[f]))
                left = here[:, f] <= cut
                nodes[at][:3] = [f, cut, len(nodes)]
                open_nodes += [(len(nodes), here[left], depth + 1),
                               (len(nodes) + 1, here[~left], depth + 1)]
                nodes += [[0, 0.0, 0, 0.0], [0, 0.0, 0, 0.0]]
            grown.append(nodes)
        size = max(map(len, grown))
        full = np.array([t + [[0, 0.0, 0, 0.0]] * (size - len(t)) for t in grown])
        return cls(full[:, :, 0].astype(np.int64), full[:, :, 1],
                   full[:, :, 2].astype(np.int64), full[:, :, 3], usual)

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        rows = self._excess(rows, self.usual)
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, split, child, length in zip(self.feature, self.split, self.child,
                                                 self.length):
            at = np.zeros(len(rows), np.int64)
            while (inner := child[at] > 0).any():
                right = rows[each, feature[at]] > split[at]
                at = np.where(inner, child[at] + right, at)
            total += length[at]
        return total / len(self.feature)


def _fails_limits(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _statistics(texts: pd.Series) -> pd.DataFrame:
    rows = [count_text(t) for t in texts]
    return pd.DataFrame({"n_words": [c[0] for c, _ in rows],
                         "n_repeat_words": [c[4] for c, _ in rows],
                         "features": [f for _, f in rows]})


def fit_forest(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
               good_rejected: float = GOOD_REJECTED) -> IsolationForest | None:
    """Grow a forest from labelled documents and set its threshold.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id. Of the thresholds that reject at most ``good_rejected`` of those labelled
    good, the one that tells the labels apart best is taken, midway between the
    path lengths around it. Documents that fail the fixed limits take no part. Without labels of
    both kinds there is no forest (None), and the fixed limits decide alone.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
              .select("quality", pandas_udf(_statistics, STATISTICS)("text").alias("s")).select("quality", "s.*")
              .toPandas())
    sample = sample[~_fails_limits(sample.n_words, sample.n_repeat_words)]
    good = sample.quality.to_numpy() == 1
    if not good.any() or good.all():
        return None
    rows = np.stack(sample.features.to_numpy())
    forest = IsolationForest.grow(rows, np.quantile(rows[good], USUAL, axis=0))
    paths = forest.path_length(rows)
    cuts = np.unique(paths)
    good_share = np.searchsorted(np.sort(paths[good]), cuts) / good.sum()
    junk_share = np.searchsorted(np.sort(paths[~good]), cuts) / (~good).sum()
    gain = np.where(good_share <= good_rejected, junk_share - good_share, -1.0)
    best = int(gain.argmax())
    forest.threshold = float(cuts[max(0, best - 1):best + 1].mean())
    return forest


def verdict(text: Column, forest: IsolationForest | None) -> Column:
    """Rule counts and decision for each text, as a struct.

    ``kept`` is false when a fixed limit fails, or when the text's path length
    is below the forest's threshold.
    """

    @pandas_udf(VERDICT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [count_text(t) for t in texts]
            out = pd.DataFrame([c for c, _ in rows], columns=COUNTS, dtype="int64")
            failed = _fails_limits(out.n_words.to_numpy(), out.n_repeat_words.to_numpy())
            out["base_failed"] = failed
            features = np.array([f for _, f in rows]).reshape(len(rows), -1)
            if forest is None or not rows:
                out["path_length"], out["kept"] = np.nan, ~failed
            else:
                paths = forest.path_length(features)
                out["path_length"], out["kept"] = paths, ~failed & (paths >= forest.threshold)
            yield out

    return judge(text)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the keep-or-reject decision for every document."""
    docs = read_corpus(spark, root, "documents")
    forest = fit_forest(docs, read_corpus(spark, root, "labels"))
    return (docs.select("doc_id", verdict(F.col("text"), forest).alias("v"))
            .select("doc_id", "v.*"))
