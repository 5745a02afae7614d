"""Finding personal data: fixed patterns, and a conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers that are written by the book. A linear-chain conditional random field
over the shapes of words adds what the patterns miss, such as phone numbers
without a plus, spelled-out addresses, or a card number that runs into another
number. It is trained from ``personal_data_examples.txt``, a small table of
made-up texts in which such data are marked by hand.

The field sees chains of words: every word with a digit, an @ sign or a
spelled-out sign of an address, and three words on either side.
"""

from __future__ import annotations

import hashlib
import pkgutil
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from treadmark.llm.common import read_corpus

KINDS = ["email", "ip", "card", "phone"]
CONTEXT = 3
#: A chain's tags: 0 outside, then for each kind its first and further words.
TAGS = 1 + 2 * len(KINDS)
MIN_SHAPE_COUNT = 3

Span = tuple[int, int, int]

# An address can only stand around an @ sign, so the search starts there.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_AT = re.compile(r"[\[({]at[\])}]", re.IGNORECASE)
_DOT = re.compile(r"[\[({](?:dot|\.)[\])}]", re.IGNORECASE)
_CLUE = re.compile(r"[0-9@]|[\[({](?:at|AT|dot|DOT)[\])}]|\b(?:dot|DOT)\b")
#: Words that tell more than their shape.
CUES = frozenset("at dot tel phone call fax mobile ring text number card visa ip host server mail "
                 "email order page year invoice version isbn item".split())
_MARK = re.compile(r"\{(" + "|".join(KINDS) + r"):([^}]*)\}")
_WORD = re.compile(r"\S+")
_SHAPE = str.maketrans({**{c: "x" for c in "abcdefghijklmnopqrstuvwxyz"},
                        **{c: "X" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"},
                        **{c: "0" for c in "123456789"}})
_RUN = re.compile(r"(.)\1+", re.DOTALL)


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        doubled = digit * 2 if i % 2 else digit
        total += doubled - 9 if doubled > 9 else doubled
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all data that the fixed patterns find."""
    if not _HINT.search(text):
        return []
    found = []
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((0, start, last))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((1, *match.span()))
    for kind, pattern, low, high in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match.group())
            if low <= len(digits) <= high and (kind == 3 or _luhn(digits)):
                found.append((kind, *match.span()))
    return found


def _shape(word: str) -> str:
    """The word with letters and digits levelled and runs shortened, how many
    digits it has, and for long numbers whether their check digit is right."""
    word = word[:200].rstrip(".,;:!?")
    if (cue := word.strip(".,;:!?()").lower()) in CUES:
        return cue
    if "at" in word.lower() or "[" in word or "(" in word:
        word = _DOT.sub("(.)", _AT.sub("(@)", word))
    level = word.translate(_SHAPE)
    n = 0 if "(.)" in level else level.count("0")
    check = "" if n < 13 else "=" if _luhn(re.sub("[^0-9]", "", word)) else "!"
    return f"{_RUN.sub(r'\1', level)}/{min(20, n)}{check}"


def chains(text: str) -> list[list[tuple[int, int]]]:
    """Positions of the words of each chain."""
    if not _CLUE.search(text):
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    out: list[list[tuple[int, int]]] = []
    end = 0
    for i, (a, b) in enumerate(words):
        if _CLUE.search(text, a, b):
            start = max(end, i - CONTEXT)
            if not out or start > end or end == 0:
                out.append([])
            end = min(len(words), i + CONTEXT + 1)
            out[-1] += words[start:end]
    return out


def _tags(chain: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    tags = []
    for a, b in chain:
        over = next(((k, s) for k, s, e in spans if s < b and a < e), None)
        tags.append(0 if over is None else 1 + 2 * over[0] + (over[1] < a))
    return tags


def _batches(lengths: np.ndarray, size: int = 4096) -> Iterator[np.ndarray]:
    """Chain numbers in batches of about equal length."""
    order = np.argsort(lengths, kind="stable")
    for start in range(0, len(order), size):
        yield order[start:start + size]


@dataclass
class ChainField:
    """Weights of a linear-chain conditional random field.

    ``own``, ``before`` and ``after`` score a tag by the shape of the word, of
    the one before and of the one after; ``step`` scores two tags in a row.
    """

    shapes: dict[str, int]
    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    step: np.ndarray

    def _padded(self, rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(r) for r in rows])
        ids = np.zeros((len(rows), lengths.max() + 2), np.int64)
        for i, row in enumerate(rows):
            ids[i, 1:len(row) + 1] = row
        return ids, lengths

    def _scores(self, ids: np.ndarray) -> np.ndarray:
        return self.own[ids[:, 1:-1]] + self.before[ids[:, :-2]] + self.after[ids[:, 2:]]

    def numbers(self, text: str, chain: list[tuple[int, int]]) -> list[int]:
        """The chain's shapes by number; 1 stands for shapes not trained."""
        return [self.shapes.get(_shape(text[a:b]), 1) for a, b in chain]

    @classmethod
    def train(cls, examples: list[tuple[str, list[Span]]], rounds: int = 150,
              rate: float = 0.1, decay: float = 1e-4) -> "ChainField":
        """Maximise the likelihood of the marked spans, by gradient ascent
        with adaptive steps over all chains at once. Examples are short;
        chains of more than 64 words are left out."""
        held = [(t, c, _tags(c, spans)) for t, spans in examples for c in chains(t)]
        seen = Counter(_shape(t[a:b]) for t, c, _ in held for a, b in c)
        shapes = {s: i + 2 for i, (s, n) in enumerate(sorted(seen.items()))
                  if n >= MIN_SHAPE_COUNT}
        shapes = {s: i + 2 for i, s in enumerate(shapes)}
        size = len(shapes) + 2
        field = cls(shapes, *(np.zeros((size, TAGS)) for _ in range(3)), np.zeros((TAGS, TAGS)))
        held = [h for h in held if len(h[1]) <= 64]
        if not held:
            return field
        ids, lengths = field._padded([field.numbers(t, c) for t, c, _ in held])
        tags, _ = field._padded([g for *_, g in held])
        tags = tags[:, 1:-1]
        inside = np.arange(tags.shape[1]) < lengths[:, None]
        truth = np.eye(TAGS)[tags] * inside[:, :, None]
        pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        weights = [field.own, field.before, field.after, field.step]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for turn in range(1, rounds + 1):
            single, double = field._expected(ids, inside)
            gap = truth - single
            slopes = []
            for shift in (ids[:, 1:-1], ids[:, :-2], ids[:, 2:]):
                slope = np.zeros((size, TAGS))
                np.add.at(slope, shift[inside], gap[inside])
                slopes.append(slope)
            slopes.append(pairs - double)
            for w, (first, second), slope in zip(weights, moments, slopes):
                slope = slope / len(held) - decay * w
                first += 0.1 * (slope - first)
                second += 0.01 * (slope ** 2 - second)
                w += rate * (first / (1 - 0.9 ** turn)) / (
                    np.sqrt(second / (1 - 0.99 ** turn)) + 1e-8)
        field.own[1, 1:] -= 5  # shapes that training hardly saw lean to no data
        return field

    def _expected(self, ids: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each tag and expected counts of tag pairs."""
        scores = np.exp(self._scores(ids))
        step = np.exp(self.step)
        n, length, _ = scores.shape
        ahead = np.zeros_like(scores)
        behind = np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            moved = (ahead[:, t - 1] @ step) * scores[:, t]
            ahead[:, t] = moved / moved.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            moved = (behind[:, t + 1] * scores[:, t + 1]) @ step.T
            moved /= moved.sum(1, keepdims=True)
            behind[:, t] = np.where(inside[:, t + 1, None], moved, 1.0)
        single = ahead * behind
        single /= single.sum(2, keepdims=True)
        double = np.zeros_like(step)
        for t in range(length - 1):
            both = ahead[:, t, :, None] * step * (scores[:, t + 1] * behind[:, t + 1])[:, None]
            both /= both.sum((1, 2), keepdims=True)
            double += both[inside[:, t + 1]].sum(0)
        return single * inside[:, :, None], double

    def decode(self, rows: list[list[int]]) -> list[np.ndarray]:
        """The best tags of each chain, by the Viterbi algorithm."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(rows)
        if not rows:
            return out
        for batch in _batches(np.array([len(r) for r in rows])):
            ids, lengths = self._padded([rows[i] for i in batch])
            scores = self._scores(ids)
            best = scores[:, 0]
            came = np.zeros(scores.shape, np.int64)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.step
                came[:, t] = ways.argmax(1)
                moved = ways.max(1) + scores[:, t]
                best = np.where((t < lengths)[:, None], moved, best)
            tags = np.zeros(scores.shape[:2], np.int64)
            at = best.argmax(1)
            each = np.arange(len(batch))
            for t in range(scores.shape[1] - 1, -1, -1):
                live = t < lengths
                tags[live, t] = at[live]
                at = np.where(live, came[each, t, at], at)
            for i, row, n in zip(batch, tags, lengths):
                out[i] = row[:n]
        return out

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Spans that the field finds in each text, end punctuation left out."""
        held = [(i, c) for i, t in enumerate(texts) for c in chains(t)]
        found: list[list[Span]] = [[] for _ in texts]
        for (i, chain), tags in zip(held, self.decode([self.numbers(texts[i], c)
                                                       for i, c in held])):
            open_kind = -1
            for (a, b), tag in zip(chain, tags.tolist()):
                kind = (tag - 1) // 2 if tag else -1
                while b > a + 1 and texts[i][b - 1] in ".,;:!?)":
                    b -= 1
                if kind >= 0 and kind == open_kind and tag % 2 == 0:
                    found[i][-1] = (kind, found[i][-1][1], b)
                elif kind >= 0:
                    found[i].append((kind, a, b))
                open_kind = kind
        return found


def marked_examples() -> list[tuple[str, list[Span]]]:
    """The table of made-up texts, with the spans marked in them."""
    lines = pkgutil.get_data(__package__, "personal_data_examples.txt").decode().splitlines()
    examples = []
    for line in lines:
        if not line or line.startswith("#"):
            continue
        text, spans, at = "", [], 0
        for match in _MARK.finditer(line):
            text += line[at:match.start()]
            spans.append((KINDS.index(match[1]), len(text), len(text) + len(match[2])))
            text += match[2]
            at = match.end()
        examples.append((text + line[at:], spans))
    return examples


def trained_field() -> ChainField:
    """The field, trained from the whole table."""
    return ChainField.train(marked_examples())


def all_spans(texts: list[str], field: ChainField) -> Iterator[tuple[list[Span], list[Span]]]:
    """Pattern spans, and these with the field's spans that touch none."""
    for text, extra in zip(texts, field.spans(texts)):
        base = sorted(pattern_spans(text))
        places = sorted((s, e) for _, s, e in base)
        starts = [s for s, _ in places]
        # How far the first n pattern spans reach, for each n.
        reach = [0, *accumulate((e for _, e in places), max)]
        more = [x for x in extra if reach[bisect_left(starts, x[2])] <= x[1]]
        yield base, sorted(base + more)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def personal_data(docs: DataFrame, field: ChainField) -> DataFrame:
    """Personal data in every text: counts by kind of what the patterns find,
    a digest of those spans, and all spans. A null text has none."""
    columns = [f"n_{k}" for k in KINDS]

    @pandas_udf(", ".join(f"{c} long" for c in columns) + ", base_sha256 string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for base, every in all_spans([t or "" for t in texts], field):
                counts = Counter(k for k, _, _ in base)
                rows.append((*(counts[k] for k in range(len(KINDS))),
                             hashlib.sha256(_written(base).encode()).hexdigest(),
                             _written(every)))
            yield pd.DataFrame(rows, columns=[*columns, "base_sha256", "spans"])

    return docs.select("doc_id", find(F.col("text")).alias("p")).select("doc_id", "p.*")


def redacted(text: Column, field: ChainField) -> Column:
    """The text with each span replaced by its kind in angle brackets."""
    @pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text, (_, every) in zip(texts, all_spans([t or "" for t in texts], field)):
                parts, at = [], 0
                for kind, start, end in sorted(every, key=lambda s: (s[1], -s[2])):
                    if end > at:
                        parts += [text[at:max(at, start)], f"<{KINDS[kind]}>" * (start >= at)]
                        at = end
                out.append(text if not every else "".join(parts) + text[at:])
            yield pd.Series(out, dtype=object)

    return redact(text)


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data(read_corpus(spark, root, "documents"), trained_field())
