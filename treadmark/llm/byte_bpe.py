"""Byte-level byte-pair encoding and decoding of whole texts.

A text is first cut into pieces: words, numbers and runs of other signs, each
with one leading space if there is one; contraction endings such as ``'re``; and
runs of white space. The cuts are found without a regular expression. Every
code point is looked up in a table of classes, each class stands for a function
from states to states, and since composing such functions is associative, one
scan over whole batches yields the state before every code point, and with it
the cuts. Each piece is then merged by rank, once for each distinct piece while
it stays in the worker's cache.
"""

from __future__ import annotations

import base64
import hashlib
import os
import posixpath
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from treadmark.llm.common import read_corpus

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Distinct pieces a worker remembers before it starts afresh.
CACHED_PIECES = 100_000
#: Code points that are cut in one go.
BATCH_CHARS = 120_000
#: Texts that are held as Python strings and token ids at a time.
SLICE_ROWS = 64

# Classes of code points, and further symbols that depend on what follows: an
# apostrophe before a contraction of one or two letters, white space that more
# white space or the end follows, and the last white space before something else.
LETTER, NUMBER, OTHER, SPACE_INSIDE, SPACE_LAST, BLANK_LAST, SHORT, LONG, RESET = range(9)
# States: what the piece that is being read consists of.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_BLANK, IN_SPACE, TWO_LEFT, ONE_LEFT = range(8)

#: The code points that a pattern's white-space class matches.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000]


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """State after ``symbol``, and whether a new piece begins at it."""
    if symbol == RESET:
        return FRESH, True
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FRESH, False
    if symbol == SPACE_INSIDE:
        return IN_SPACE, state != IN_SPACE
    if symbol == SPACE_LAST:
        return IN_SPACE, True
    if symbol == BLANK_LAST:
        return AFTER_BLANK, True
    if symbol in (SHORT, LONG):
        if state in (IN_OTHER, AFTER_BLANK):
            return IN_OTHER, False
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER}[symbol]
    return run, state not in (run, AFTER_BLANK)


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of symbols amount to.

    Returns the number of the composition of each two functions, each
    function's state after a fresh start or any other state, and whether a
    piece begins, by state and symbol. The first functions are the symbols'.
    """
    functions = [tuple(_step(s, x)[0] for s in range(8)) for x in range(9)]
    distinct = list(dict.fromkeys(functions))
    known = {f: i for i, f in enumerate(distinct)}
    compose: dict[tuple[int, int], int] = {}
    at = 0
    while at < len(distinct):
        for a, b in [(at, i) for i in range(at + 1)] + [(i, at) for i in range(at)]:
            both = tuple(distinct[b][s] for s in distinct[a])
            if both not in known:
                known[both] = len(distinct)
                distinct.append(both)
            compose[a, b] = known[both]
        at += 1
    n = len(distinct)
    table = np.zeros((n, n), np.int32)
    for (a, b), c in compose.items():
        table[a, b] = c
    begins = np.array([[_step(s, x)[1] for x in range(9)] for s in range(8)])
    of_symbol = np.array([known[f] for f in functions], np.int32)
    return table, np.array(distinct, np.int32), begins, of_symbol


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = SPACE_INSIDE
    return table


def _scan(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of all functions up to each place."""
    table = _automaton()[0]
    n, size = len(functions), len(table)
    flat = table.ravel()
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = table[out[i - 1], out[i]]
        return out
    rows = -(-n // width)
    # Column j holds place j of every block, so one step serves all blocks.
    blocks = np.zeros((rows, width), np.int32)
    blocks.ravel()[:n] = functions
    blocks = np.ascontiguousarray(blocks.T)
    for j in range(1, width):
        blocks[j] = flat.take(blocks[j - 1] * size + blocks[j])
    before = _scan(blocks[-1], width)[:-1]
    blocks[:, 1:] = flat.take(before * size + blocks[:, 1:])
    return np.ascontiguousarray(blocks.T).ravel()[:n]


def _symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Symbols of joined texts; each text is followed by one spare place."""
    symbols = _classes().take(points)
    symbols[ends] = RESET
    space = symbols == SPACE_INSIDE
    last = np.zeros(len(points), bool)
    last[:-1] = space[:-1] & ~space[1:] & (symbols[1:] != RESET)
    symbols[last] = SPACE_LAST
    symbols[last & (points == 32)] = BLANK_LAST
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[symbols[quotes] != RESET]
    if len(quotes):
        # The spare place after each text is 0, so no ending reaches past it.
        one = points[np.minimum(quotes + 1, len(points) - 1)]
        two = points[np.minimum(quotes + 2, len(points) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))
                | (one == ord("l")) & (two == ord("l")))
        symbols[quotes[short]] = SHORT
        symbols[quotes[long]] = LONG
    return symbols


def cut_pieces(texts: list[str]) -> Iterator[list[list[bytes]]]:
    """The pieces of each text as UTF-8 bytes, a batch of texts at a time."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= BATCH_CHARS):
            size += len(texts[end]) + 1
            end += 1
        yield list(_cut_batch(texts[at:end]))
        at = end


def _cut_batch(texts: list[str]) -> Iterator[list[bytes]]:
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = _symbols(points, ends)
    _, apply, begins, of_symbol = _automaton()
    state = np.zeros(len(points), np.int32)
    state[1:] = apply[:, FRESH].take(_scan(of_symbol.take(symbols))[:-1])
    starts = np.flatnonzero(begins[state, symbols])
    width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    offset = np.cumsum(width, dtype=np.int64) - width
    cuts = offset[starts].tolist()
    # Every text ends in its spare place, which is a cut of its own.
    last = np.searchsorted(starts, ends).tolist()
    raw = joined.encode("utf-8")
    first = 0
    for end in last:
        here = cuts[first:end + 1]
        yield [raw[a:b] for a, b in zip(here, here[1:])]
        first = end + 1


class PairRanks:
    """Ranks of joined token pairs, looked up for whole arrays at a time."""

    BITS = 20

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        self.never = len(ranks)
        self.keys = np.full(1 << self.BITS, -1, np.int64)
        self.values = np.full(1 << self.BITS, self.never, np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slot = (slot[~placed] + 1) & ((1 << self.BITS) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.values[slot], self.never)
        open_ = np.flatnonzero((there != keys) & (there != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.BITS) - 1)
            there = self.keys[slot[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return out


class BytePairEncoder(dict):
    """Encodes texts by a rank file; as a dict it is the cache of pieces."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pair_ranks = PairRanks(self.ranks)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)

    def learn(self, pieces: set[bytes]) -> None:
        """Put the token ids of ``pieces`` into the cache."""
        short = []
        for piece in pieces:
            if piece in self.ranks:
                self[piece] = (self.ranks[piece],)
            elif len(piece) > 200:
                self[piece] = self._merge_long(piece)
            elif piece:
                short.append(piece)
        if short:
            self.update(zip(short, self._merge_all(short)))

    def _merge_all(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """In every piece, join the neighbours of lowest rank, leftmost first,
        until none has a rank. Each round does one join in each piece."""
        never = self.pair_ranks.never
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rank = np.full(len(ids), never)
        rank[:-1] = np.where(owner[:-1] == owner[1:], self.pair_ranks(ids[:-1], ids[1:]), never)
        ended = []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(first, append=len(ids))
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            going = lowest < never
            if not going.all():
                ended.append((owner[~going], ids[~going]))
                ids, owner, rank, lowest = ids[going], owner[going], rank[going], lowest[going]
                if not len(ids):
                    break
            hits = np.flatnonzero(rank == lowest)
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]
            ids[hits] = rank[hits]
            stays = np.ones(len(ids), bool)
            stays[hits + 1] = False
            hits -= np.arange(len(hits))
            ids, owner, rank = ids[stays], owner[stays], rank[stays]
            for left in (hits, hits[hits > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                joined = self.pair_ranks(ids[left], ids[right])
                rank[left] = np.where((owner[left] == owner[right]) & (left < right),
                                      joined, never)
        owner, ids = (np.concatenate(x) for x in zip(*ended))
        order = np.argsort(owner, kind="stable")
        ids = ids[order].tolist()
        ends = np.cumsum(np.bincount(owner, minlength=len(pieces))).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same merges with a heap, for pieces such as one endless word."""
        import heapq

        n = len(piece)
        end = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            j = end[i]
            if j < n and (rank := self.ranks.get(piece[i:end[j]])) is not None:
                heapq.heappush(heap, (rank, i, end[j]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, to = heapq.heappop(heap)
            if end[i] < 0 or end[i] == n or end[end[i]] != to:
                continue
            gone = end[i]
            end[i], end[gone] = to, -1
            if to < n:
                before[to] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at:end[at]]])
            at = end[at]
        return tuple(ids)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text."""
        for batch in cut_pieces(texts):
            distinct = set(chain.from_iterable(batch))
            if len(self) > CACHED_PIECES:
                self.clear()
            self.learn(distinct.difference(self))
            for pieces in batch:
                yield list(chain.from_iterable([self[p] for p in pieces]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def offsets(self, ids: list[int]) -> np.ndarray:
        """Byte offset in the text at which each token begins."""
        lengths = np.fromiter((len(self.tokens[i]) for i in ids), np.int64, len(ids))
        return np.cumsum(lengths) - lengths


@cache
def encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder for each worker process and rank file."""
    return BytePairEncoder(rank_file)


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's bytes, read where the job is planned. ``folder``
    defaults to the environment variable TOKENIZER_DIR."""
    with open(posixpath.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _encoded_slices(batches: Iterator[pa.RecordBatch], rank_file: bytes
                    ) -> Iterator[tuple[pa.Array, Iterator[list[int]]]]:
    """Ids and token ids of a few documents at a time, so that a task holds
    the strings and tokens of one slice, not of a whole Arrow batch."""
    own = encoder(rank_file)
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part.column(0), own.encode([t or "" for t in part.column(1).to_pylist()])


def token_ids(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``token_ids`` of each document; a null text has none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, found in _encoded_slices(batches, rank_file):
            arrays = [np.array(ids, np.int32) for ids in found]
            ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.ListArray.from_arrays(ends, np.concatenate(arrays))],
                ["doc_id", "token_ids"])

    wanted = docs.select("doc_id", "text")
    return wanted.mapInArrow(encode, StructType(
        [wanted.schema["doc_id"], StructField("token_ids", ArrayType(IntegerType()))]))


def token_offsets(ids: Column, rank_file: bytes) -> Column:
    """Byte offset in its text at which each token begins."""

    @pandas_udf("array<long>")
    def offsets(arrays: pd.Series) -> pd.Series:
        own = encoder(rank_file)
        return pd.Series([own.offsets([] if a is None else a.tolist()) for a in arrays],
                         dtype=object)

    return offsets(ids)


def decoded_text(ids: Column, rank_file: bytes) -> Column:
    """The bytes that an array of token ids stands for."""

    @pandas_udf("binary")
    def decode(arrays: pd.Series) -> pd.Series:
        own = encoder(rank_file)
        return pd.Series([own.decode([] if a is None else a.tolist()) for a in arrays],
                         dtype=object)

    return decode(ids)


def encoded_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode every text, decode its ids again, and report the number of
    tokens, a digest of the ids and a digest of the decoded bytes.

    The ids stay inside the task that made them. A null text counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(rank_file)
        decimal = [b"%d" % i for i in range(max(own.tokens) + 1)]
        for doc_ids, found in _encoded_slices(batches, rank_file):
            rows = [(len(ids), hashlib.sha256(b" ".join([decimal[i] for i in ids])).hexdigest(),
                     hashlib.sha256(own.decode(ids)).hexdigest()) for ids in found]
            counts, encoded, decoded = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    wanted = docs.select("doc_id", "text")
    return wanted.mapInArrow(digest, StructType([wanted.schema["doc_id"]]).add(
        "n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return encoded_digests(read_corpus(spark, root, "documents"), read_rank_file())
