"""Counting the tokens of texts without producing them.

Byte-pair merging starts from one symbol for each byte of a word and joins the
neighbours of lowest rank until no pair has a rank. Every merge leaves one
symbol less, so a word has as many tokens as bytes less merges. The symbols of a
word form a linked list and its ranked pairs a heap, which keeps even an endless
word fast. Words repeat, so each worker remembers their counts.
"""

from __future__ import annotations

import heapq
import json
import os
import posixpath
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from treadmark.llm.common import BYTE_SIGNS, read_corpus

VOCABULARY = "word_bpe_49k.json"
#: Tokens that fit into a training sequence.
LIMIT = 2048
#: Word counts a worker remembers before it starts afresh, and the longest word
#: that it remembers.
REMEMBERED = 1_000_000
REMEMBERED_CHARS = 100


class TokenCounter(dict):
    """Counts tokens by a vocabulary of words that leaves out white space; as a
    dict it holds the counts of words and, after a space, of strings that the
    file's own rules must normalise and cut first.

    Special tokens count as one token each where a text spells them out.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        rules = Tokenizer.from_str(vocabulary)
        self.normalized = rules.normalizer.normalize_str
        self.words = rules.pre_tokenizer.pre_tokenize_str
        parsed = json.loads(vocabulary)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(parsed["model"]["merges"])}
        self.ending = parsed["model"]["end_of_word_suffix"] or ""
        special = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # Below U+0300 normalising only lower-cases, and the pattern alone cuts.
        self.cut = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.plain = re.compile("[\0-\u02ff]*")

    def merged(self, word: str) -> int:
        """The number of symbols left when no pair of neighbours has a rank.
        ``word`` has one sign for each byte."""
        n = len(word)
        symbols: list[str | None] = [*word[:-1], word[-1] + self.ending]
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        left = n
        while heap:
            rank, i = heapq.heappop(heap)
            gone = after[i]
            # An earlier merge may have changed or taken away the pair.
            if gone == n or self.ranks.get((symbols[i], symbols[gone])) != rank:
                continue
            symbols[i] += symbols[gone]
            symbols[gone] = None
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            left -= 1
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (
                        rank := self.ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(heap, (rank, a))
        return left

    def __missing__(self, word: str) -> int:
        if word[0] == " ":
            found = sum(self.merged(signs) for signs, _ in self.words(self.normalized(word[1:])))
        elif word.isascii():
            found = self.merged(word)
        else:
            found = self.merged("".join([BYTE_SIGNS[b] for b in word.encode()]))
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        found = len(parts) - 1
        for part in parts:
            if self.plain.fullmatch(part):
                found += sum(map(self.__getitem__, self.cut.findall(part.lower())))
            else:
                strings = part.replace("\n", " ").split(" ")
                found += sum([self[" " + string] for string in strings])
        return found


@cache
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file's text, read where the job is planned. ``folder``
    defaults to the environment variable TOKENIZER_DIR."""
    path = posixpath.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_count(text: Column, vocabulary: str) -> Column:
    """How many tokens a text has; a null or empty one has none."""
    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row.

    ``n_bytes`` is the text's length in UTF-8; ``over_limit`` tells whether it
    has more than ``limit`` tokens. Null texts count as empty, and repeated rows
    stay.
    """
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs["text"], vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def counted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document."""
    return token_counts(read_corpus(spark, root, "documents"), read_vocabulary())
