"""Counting the BPE tokens of documents without producing their ids.

A word starts as one symbol per byte.  A heap holds the adjacent pairs that can merge, a linked list the
symbols; the pair of lowest rank merges until none is left.  The count is the number of bytes less the number
of merges.  Each distinct word is counted once per worker, as long as it is remembered.

Defined results: null and empty texts have 0 bytes and tokens; repeated rows and other columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from strata.llm.arrow_text import distinct, pieces
from strata.llm.vocabulary import NOTHING, Vocabulary, byte_symbols, special_hash, vocabulary_words

#: Words whose counts a worker remembers.
REMEMBERED_WORDS = 1_000_000


def count_merges(symbols: list[str], merges: dict[tuple[str, str], int]) -> int:
    """How many merges a word goes through; ``symbols`` is used up."""
    n = len(symbols)
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if (rank := merges.get(pair)) is not None]
    heapify(heap)
    done = 0
    while heap:
        _, left, pair = heappop(heap)
        right = following[left]
        if right >= n or (symbols[left], symbols[right]) != pair:
            continue  # one of the two has merged with another since
        done += 1
        symbols[left] += symbols[right]
        symbols[right] = ""
        after = following[left] = following[right]
        if after < n:
            previous[after] = left
            if (rank := merges.get(new := (symbols[left], symbols[after]))) is not None:
                heappush(heap, (rank, left, new))
        if (before := previous[left]) >= 0 and (rank := merges.get(new := (symbols[before], symbols[left]))) is not None:
            heappush(heap, (rank, before, new))
    return done


class WordCounter:
    """Token counts of words, remembered by the words' hashes."""

    def __init__(self, vocabulary_json: str) -> None:
        self.vocabulary = Vocabulary.parse(vocabulary_json)
        self.symbols = byte_symbols()
        self.known: dict[int, int] = {}

    def tokens(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        joined, edges, hashes, ends = vocabulary_words(texts, self.vocabulary.specials)
        codes, unique, where = distinct(hashes)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if not self.known:
            self.known = {int(NOTHING): 0} | {int(special_hash(i)): 1 for i in self.vocabulary.specials.values()}
        counts = np.empty(len(unique), np.int64)
        for k, h in enumerate(unique.tolist()):
            n = self.known.get(h)
            if n is None:
                word = joined[edges[where[k]]:edges[where[k] + 1]].encode()
                n = self.known[h] = len(word) - count_merges([self.symbols[b] for b in word], self.vocabulary.merges)
            counts[k] = n
        sums = np.concatenate([[0], np.cumsum(counts[codes])])
        return np.diff(sums[ends])


@lru_cache(maxsize=1)
def word_counter(vocabulary_json: str) -> WordCounter:
    """This worker's WordCounter."""
    return WordCounter(vocabulary_json)


def count_tokens(documents: DataFrame, vocabulary_json: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every document."""
    added = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    names = [f.name for f in added]
    kept = [f for f in documents.schema if f.name not in names]
    out = [f.name for f in kept if f.name != text]
    vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(vocabulary.value)
        for piece in pieces(batches, text):
            n = counter.tokens(piece[text])
            size = pc.fill_null(pc.binary_length(piece[text]), 0).cast(pa.int64())
            yield pa.record_batch([*piece.select(out).columns, size, pa.array(n), pa.array(n > limit)], [*out, *names])

    return documents.select([f"`{f.name}`" for f in kept]).mapInArrow(run, StructType([f for f in kept if f.name != text] + added))
