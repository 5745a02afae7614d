"""Removing long passages that occur more than once, by suffix arrays.

A passage of ``length`` bytes repeats when the same bytes also start anywhere
else. Sorting all suffixes of a corpus would find these passages but moves every
byte many times, so texts are first cut into fragments that can only match each
other. Of all short strings inside a passage the one with the least hash is its
anchor. Equal passages have equal anchors, hence only fragments around equal
anchors are compared. Equal fragments are counted; those that differ are sorted
by their suffixes, in two stages: suffixes smaller than their successors are
sorted directly, and scans over the buckets of first bytes put the others in
place. Neighbours with a common prefix of ``length`` bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.llm.common import read_corpus, settled, sorted_groups

LENGTH = 400
#: Length of the strings that serve as anchors.
GRAM = 32
#: Different fragments with one anchor that are sorted in one task. Beyond it,
#: their passages are counted one by one instead.
SORTED_FRAGMENTS = 4000
BATCH_BYTES = 1_000_000
#: Words of 64 bits in the filter that tells which texts a join needs, at most
#: some 30 MB. A fuller filter lets more texts through and stays right.
FILTER_WORDS = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.array([int.from_bytes(hashlib.blake2b(bytes([i]), digest_size=8).digest(), "little")
                    for i in range(256)], np.uint64)


class RollingHash:
    """Hashes of all substrings of ``data``, in constant time each."""

    def __init__(self, data: np.ndarray):
        steps = np.full(len(data) + 1, _BASE, np.uint64)
        steps[0] = 1
        powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        self.back = np.cumprod(steps, dtype=np.uint64)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[:-1], dtype=np.uint64, out=self.total[1:])

    def __call__(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.total[start + length] - self.total[start]) * self.back[start]


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hash of each anchor, the first and last start of its passages, and how
    often it stands there: periodic text has one anchor again and again."""
    if len(data) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    hashes = RollingHash(data)(np.arange(len(data) - GRAM + 1), GRAM)
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low half makes the leftmost of equal hashes the least.
    least = (mixed >> np.uint64(32) << np.uint64(32)) | np.arange(len(mixed), dtype=np.uint64)
    width, size = length - GRAM + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(data) - length + 1
    least = np.minimum(least[:n], least[width - size:width - size + n])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    found = hashes[place]
    first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
    moves = np.add.reduceat(np.diff(place, prepend=-1) != 0, first, dtype=np.int64)
    return found[first], first, np.append(first[1:], n) - 1, moves


def _sort_directly(places: np.ndarray, words: np.ndarray, hashes: RollingHash,
                   length: int) -> np.ndarray:
    """Sort suffixes by their first ``length`` bytes, eight at a time. Groups
    that still tie jump at once to the first eight bytes that tell them apart."""
    places = places[np.argsort(words[places], kind="stable")]
    new = np.diff(words[places], prepend=~words[places[:1]]) != 0
    at = np.arange(len(places))
    while True:
        group = np.cumsum(new) - 1
        size = np.bincount(group)
        tied = size[group] > 1
        at, group, members = at[tied], group[tied], places[at[tied]] if len(at) else at
        if not len(at):
            return places
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        count = np.diff(starts, append=len(group))
        leader = np.repeat(members[starts], count)
        same = np.zeros(len(members), np.int64)
        step = 8
        while 2 * step <= length:
            step *= 2
        while step >= 8:
            same += step * (hashes(members + same, step) == hashes(leader + same, step))
            step //= 2
        depth = np.repeat(np.minimum.reduceat(same, starts), count)
        open_ = depth < length
        at, group, members, depth = at[open_], group[open_], members[open_], depth[open_]
        if not len(at):
            return places
        key = words[members + depth]
        order = np.lexsort((key, group))
        places[at] = members[order]
        key = key[order]
        new = (np.diff(group, prepend=-1) != 0) | (np.diff(key, prepend=~key[:1]) != 0)


def suffix_array(data: np.ndarray, length: int,
                 wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``length`` bytes, and the eight
    bytes from each place on as a number.

    Only suffixes at ``wanted`` places are sure to be there, which saves work
    where most of the data merely ends what begins before it.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(2 * length + 16, np.uint8)])
    words = np.zeros(n + 2 * length + 8, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(words)]
    # A suffix is small if it is less than its successor; the next byte that
    # differs decides. The last suffix is large.
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    rises = np.append(data[change[:-1] + 1] > data[change[:-1]], False)
    small = np.repeat(rises, np.diff(change, prepend=-1))
    order = np.flatnonzero(small)
    # A large suffix gets its place from the next small one after it.
    if len(order):
        needed = wanted[order]
        after = np.searchsorted(order, _runs(wanted)[1], side="right")
        needed[np.minimum(after, len(order) - 1)] = True
        order = _sort_directly(order[needed], words, RollingHash(padded), length)
    bounds = np.searchsorted(data[order], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    done = []
    for byte in range(256):
        front = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(front):
            bucket.append(front)
            front = front[front > 0] - 1
            front = front[(data[front] == byte) & ~small[front]]
        bucket.append(order[bounds[byte]:bounds[byte + 1]])
        whole = np.concatenate(bucket)
        done.append(whole)
        before = whole[whole > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        by_byte = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[by_byte], prepend=first[by_byte][:1])) if len(
            before) else []
        for part in np.split(before[by_byte], cuts):
            if len(part):
                waiting[data[part[0]]].append(part)
    return np.concatenate(done), words


def repeated_starts(fragments: list[bytes], length: int) -> np.ndarray:
    """For each byte of the joined fragments, whether ``length`` bytes start
    there, inside their fragment, that also start in another place."""
    data = np.frombuffer(b"".join(fragments), np.uint8)
    sizes = np.array([len(f) for f in fragments])
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    order, words = suffix_array(data, length, left >= length)
    order = order[left[order] >= length]
    same = np.ones(max(0, len(order) - 1), bool)
    for depth in range(0, length, 8):
        live = np.flatnonzero(same)
        if not len(live):
            break
        a, b = words[order[live] + depth], words[order[live + 1] + depth]
        rest = length - depth
        same[live] = a == b if rest >= 8 else (a ^ b) >> np.uint64(8 * (8 - rest)) == 0
    found = np.zeros(len(data), bool)
    found[order[:-1][same]] = True
    found[order[1:][same]] = True
    return found


def _text_id(text) -> list:
    """128 bits that stand for a text."""
    return [F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")]


def _with_flag(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` with ``wanted``: false only where ``ids`` lacks the text.

    The ids are put into a Bloom filter of bounded size, each as three bits of
    one word, so that texts no join needs are told apart without a shuffle.
    """
    bits = F.expr(" | ".join(f"shiftleft(1L, CAST(shiftright(b, {n}) & 63 AS INT))"
                             for n in (0, 6, 12)))
    word = F.pmod("a", F.lit(FILTER_WORDS)).alias("word")
    filled = ids.select(word, bits.alias("bits")).groupBy("word").agg(
        F.bit_or("bits").alias("filled"))
    return (texts.withColumn("word", word).join(F.broadcast(filled), "word", "left")
            .withColumn("wanted", F.coalesce(F.col("filled").bitwiseAND(bits) == bits,
                                             F.lit(False)))
            .drop("word", "filled"))


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2] - 1


def _fragments(docs: DataFrame, length: int) -> DataFrame:
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, digests = [], []
            for text in frame.text:
                raw = text.encode("utf-8")
                found.append(anchors(np.frombuffer(raw, np.uint8), length))
                digests += [hashlib.blake2b(raw[i:j + length], digest_size=8).digest()
                            for i, j in zip(found[-1][1].tolist(), found[-1][2].tolist())]
            counts = [len(f[0]) for f in found]
            key, low, high, places = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({
                "a": np.repeat(frame.a.to_numpy(), counts),
                "b": np.repeat(frame.b.to_numpy(), counts), "anchor": key.view(np.int64),
                "fragment": np.frombuffer(b"".join(digests), np.int64), "low": low,
                "high": high, "places": places})

    return (docs.where(F.octet_length("text") >= length).select(*_text_id(F.col("text")), "text")
            .mapInPandas(cut, "a long, b long, anchor long, fragment long, low int, high int, "
                              "places int"))


def _cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of each wanted fragment."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(a, b, p["anchor"], p["fragment"], p["low"], raw[p["low"]:p["end"]])
                    for a, b, raw, parts in zip(frame.a, frame.b,
                                                (t.encode("utf-8") for t in frame.text),
                                                frame.parts) for p in parts]
            yield pd.DataFrame(rows, columns=["a", "b", "anchor", "fragment", "low",
                                              "bytes"])

    parts = wanted.groupBy("a", "b").agg(F.collect_list(F.struct(
        "anchor", "fragment", "low", "end")).alias("parts"))
    texts = _with_flag(docs.select(*_text_id(F.col("text")), "text"), wanted)
    # Copies of a text lie side by side after the join; one of them is enough.
    return (texts.where("wanted").drop("wanted").join(parts, ["a", "b"])
            .dropDuplicates(["a", "b"])
            .mapInPandas(cut, "a long, b long, anchor long, fragment long, low int, "
                              "bytes binary"))


def _sorted_repeats(length: int):
    """Repeats among different fragments with common anchors, by suffix array."""
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def settle(groups: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(groups)
            found = repeated_starts(rows.bytes.tolist(), length)
            ends = np.cumsum([len(x) for x in rows.bytes])
            first, last = _runs(found)
            own = np.searchsorted(ends, first, side="right")
            shift = rows.low.to_numpy()[own] - np.append(0, ends)[own]
            return pd.DataFrame({"a": rows.a.to_numpy()[own], "b": rows.b.to_numpy()[own],
                                 "low": first + shift, "high": last + shift})

        held, size = [], 0
        for group in sorted_groups(frames, "anchor"):
            held.append(group)
            size += sum(map(len, group.bytes))
            if size >= BATCH_BYTES:
                yield settle(held)
                held, size = [], 0
        if held:
            yield settle(held)

    return find


def _counted_repeats(rows: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many fragments: each passage's digest is
    a row, so that no task needs all fragments of an anchor."""
    def passages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a, b, low, raw in zip(frame.a, frame.b, frame.low, frame.bytes):
                starts = range(len(raw) - length + 1)
                digests = [hashlib.blake2b(raw[i:i + length], digest_size=16).digest()
                           for i in starts]
                yield pd.DataFrame({"a": a, "b": b, "low": [low + i for i in starts],
                                    "digest": digests})

    each = rows.mapInPandas(passages, "a long, b long, low int, digest binary")
    repeated = each.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return each.join(repeated, "digest").select("a", "b", "low", F.col("low").alias("high"))


def repeated_passages(docs: DataFrame, length: int = LENGTH,
                      sorted_fragments: int = SORTED_FRAGMENTS) -> DataFrame:
    """Where repeated passages start: ``a`` and ``b`` name the text, ``low``
    and ``high`` are the first and last start of a run of them."""
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    every = settled(_fragments(docs, length), "fragments")
    anchors_shared = (every.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.sum("places").alias("places"),
        F.min("fragment").alias("least"), F.max("fragment").alias("most")).where("places > 1")
        .select("anchor", ((F.col("least") != F.col("most")) | (F.col("n") == 1))
                .alias("differ")))
    shared = settled(every.drop("places").join(anchors_shared, "anchor"), "shared-fragments")

    different = shared.where("differ").groupBy("anchor", "fragment").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("a", "b", "low", "high")).alias("first"))
    different = settled(different, "different-fragments")
    copied = different.where("n > 1").select("anchor", "fragment")
    equal = shared.where("not differ").select("a", "b", "low", "high").unionByName(
        shared.where("differ").join(copied, ["anchor", "fragment"])
        .select("a", "b", "low", "high"))

    per_anchor = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_different"))
    wanted = settled(different.join(per_anchor, "anchor").select(
        "first.a", "first.b", "anchor", "fragment", "first.low",
        (F.col("first.high") + length).alias("end"), "n_different"), "wanted-fragments")
    few = _cut_out(docs, wanted.where(F.col("n_different") <= sorted_fragments))
    found = (few.repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_sorted_repeats(length), "a long, b long, low int, high int"))
    many = wanted.where(F.col("n_different") > sorted_fragments)
    if not many.isEmpty():
        counted = _counted_repeats(settled(_cut_out(docs, many), "fragment-bytes"), length)
        found = found.unionByName(counted)
    return equal.unionByName(found)


def without_repeats(docs: DataFrame, length: int = LENGTH,
                    sorted_fragments: int = SORTED_FRAGMENTS) -> DataFrame:
    """Remove every byte of each text that a repeated passage covers.

    Returns ``doc_id``, ``kept`` (the remaining bytes joined; a cut may fall
    inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``, the number
    of removed runs. Null texts count as empty, and texts shorter than
    ``length`` stay whole.
    """
    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, parts in zip(frame.pop("text"), frame.pop("parts")):
                raw = np.frombuffer(text.encode("utf-8"), np.uint8)
                if parts is None:
                    rows.append((raw.tobytes(), len(raw), 0, 0))
                    continue
                edge = np.zeros(len(raw) + 1, np.int64)
                np.add.at(edge, [p["low"] for p in parts], 1)
                np.add.at(edge, [p["high"] + length for p in parts], -1)
                gone = np.cumsum(edge[:-1]) > 0
                rows.append((raw[~gone].tobytes(), len(raw), int(gone.sum()),
                             len(_runs(gone)[0])))
            found = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            yield pd.concat([frame.reset_index(drop=True), found], axis=1)

    runs = settled(repeated_passages(docs, length, sorted_fragments).groupBy("a", "b")
                   .agg(F.collect_set(F.struct("low", "high")).alias("parts")), "repeats")
    text = F.coalesce("text", F.lit(""))
    texts = _with_flag(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                   text.alias("text"), *_text_id(text)), runs)
    whole = texts.where("not wanted").select(
        "doc_id", F.encode("text", "UTF-8").alias("kept"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    cut = (texts.where("wanted").join(runs, ["a", "b"], "left")
           .select(F.col("doc_id").cast("string").alias("id"), "text", "parts")
           .mapInPandas(remove, "id string, kept binary, n_bytes long, n_removed long, "
                                "n_spans long")
           .select(F.col("id").cast("long").alias("doc_id"), "kept", "n_bytes", "n_removed",
                   "n_spans"))
    return whole.unionByName(cut)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more
    that occur more than once in the corpus.

    ``kept_text`` shows the remaining bytes as text; where a cut falls inside a
    character, a replacement sign stands for its rest."""
    return without_repeats(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))
