"""Byte-level BPE encoding and decoding of documents with ranked merges.

Texts are split into words, and words are encoded by a fold over the positions where a word's bytes are cut: each step removes
the cut whose merge has the lowest rank.  The words that occur most often in the corpus are folded once, by Spark higher-order
functions with the ranks as a literal, and every task has their ids, in a table of bounded size.  The others are folded where
they occur, those of many documents in one step, so documents are never shuffled.  The table saves work and changes no result.
The fold takes time with the square of a word's length; words longer than :data:`LONGEST_FOLDED` bytes are merged with a heap
instead.

Defined results: null and empty texts have no ids and decode to nothing; repeated rows and other columns are kept as they are.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from strata.llm.arrow_text import byte_pair_words, distinct, joined_text, pieces
from strata.llm.bound_columns import bind
from strata.llm.digests import sha256_hex
from strata.llm.token_counts import count_merges

#: Words whose ids every task has, and the bytes of the longest word that is folded.
FREQUENT_WORDS = 400_000
LONGEST_FOLDED = 256
#: Distinct words that a task holds before it sends them.
HELD_WORDS = 500_000

_GROUPS = 8192
_NO_MERGE = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of byte strings from a rank file: lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def rank_table(spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The ranks as one literal: maps of byte strings (a character a byte), grouped by hash."""
    keys = [k.decode("latin-1") for k in ranks]
    group = F.pmod(F.hash("k"), F.lit(_GROUPS))
    rows = spark.createDataFrame(list(zip(keys, ranks.values(), strict=True)), "k string, v int").select("k", "v", group.alias("g")).collect()
    groups: list[dict[str, int]] = [{} for _ in range(_GROUPS)]
    for k, v, g in rows:
        groups[g][k] = v
    return F.from_json(F.lit(json.dumps(groups)), "array<map<string,int>>")


def encode_words(words: Column, table: Column) -> Column:
    """Ids of each word in an array of binary words, by ranked merges; none for those too long to fold."""
    no_ids = F.expr("cast(array() as array<int>)")
    return bind(table, lambda ranks: F.transform(words, lambda w: F.when(F.length(w) > LONGEST_FOLDED, no_ids).otherwise(
        bind(F.decode(w, "ISO-8859-1"), lambda text: _encode(text, ranks)))))


def _encode(word: Column, ranks: Column) -> Column:
    def rank(start: Column, end: Column) -> Column:
        return bind(F.substring(word, start + 1, end - start), lambda part: F.coalesce(
            F.try_element_at(F.get(ranks, F.pmod(F.hash(part), F.lit(_GROUPS))), part), F.lit(_NO_MERGE)))

    def joint(cuts: Column, i: Column) -> Column:
        """The rank of what stands left and right of cut ``i``, once merged."""
        return rank(F.coalesce(F.get(cuts, i - 1).c, F.lit(0)), F.coalesce(F.get(cuts, i + 1).c, F.length(word)))

    def merge(cuts: Column, _step: Column) -> Column:
        return bind(F.array_min(cuts), lambda best: F.when(
            F.coalesce(best.r, F.lit(_NO_MERGE)) == _NO_MERGE, cuts
        ).otherwise(bind(F.struct(F.array_remove(cuts, best).alias("left"), F.array_position(cuts, best).cast("int").alias("at")), lambda s: F.transform(
            s["left"], lambda x, i: F.when((i == s["at"] - 2) | (i == s["at"] - 1), F.struct(joint(s["left"], i).alias("r"), x.c.alias("c"))).otherwise(x)))))

    steps = F.when(F.length(word) > 1, F.sequence(F.lit(1), F.length(word) - 1)).otherwise(F.expr("cast(array() as array<int>)"))
    first = F.transform(steps, lambda c: F.struct(rank(c - 1, c + 1).alias("r"), c.alias("c")))
    return bind(F.aggregate(steps, first, merge), lambda cuts: F.transform(
        F.concat(F.transform(cuts, lambda x: x.c), F.array(F.length(word))),
        lambda end, i: rank(F.coalesce(F.get(cuts, i - 1).c, F.lit(0)), end)))


class _JoinedRanks(dict):
    """Ranks of byte strings (a character a byte), looked up by the two parts that a merge joins."""

    def get(self, pair: tuple[str, str], default: int | None = None) -> int | None:
        return super().get(pair[0] + pair[1], default)

    def encode(self, word: bytes) -> list[int]:
        """Ids of a word, merged with a heap."""
        symbols = list(word.decode("latin-1"))
        count_merges(symbols, self)
        return [self[x] for x in symbols if x]


class KnownWords(NamedTuple):
    """Words by ascending hash, with where their ids begin and how many they are."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def frequent_words(texts: DataFrame, table: Column) -> KnownWords:
    """The words that occur most often in ``text``, encoded."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def repeated() -> pa.RecordBatch:
            often = [(h, *x) for h, x in held.items() if x[1] > 1]
            return pa.record_batch([pa.array(np.array([x[0] for x in often], np.uint64).view(np.int64)), pa.array([x[1] for x in often], pa.binary()), pa.array([x[2] for x in often], pa.int64())], ["h", "word", "n"])

        for piece in pieces(batches):
            joined, bounds = joined_text(piece["text"])
            edges, hashes, _ = byte_pair_words(joined, bounds)
            codes, unique, where = distinct(hashes)
            for h, i, n in zip(unique.tolist(), where.tolist(), np.bincount(codes, minlength=len(unique)).tolist(), strict=True):
                if h in held:
                    held[h][1] += n
                else:
                    held[h] = [joined[edges[i]:edges[i + 1]].encode(), n]
            if len(held) > HELD_WORDS:
                yield repeated()
                held.clear()
        yield repeated()

    found = (texts.select("text").mapInArrow(count, "h bigint, word binary, n bigint").filter(F.length("word") <= LONGEST_FOLDED)
             .groupBy("h").agg(F.sum("n").alias("n"), F.min("word").alias("word")).orderBy(F.desc("n"), "h").limit(FREQUENT_WORDS))
    # Folding takes long for its few bytes, so words are dealt by number, not by size.
    dealt = found.repartition(2 * texts.sparkSession.sparkContext.defaultParallelism, "h")
    rows = dealt.select("h", F.get(encode_words(F.array("word"), table), F.lit(0)).alias("ids")).toArrow()
    lists = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(x.cast(pa.list_(pa.int32())) for x in rows["ids"].chunks)])
    hashes = rows["h"].to_numpy().view(np.uint64)
    order, offsets = np.argsort(hashes), lists.offsets.to_numpy().astype(np.int64)
    return KnownWords(hashes[order], offsets[:-1][order], np.diff(offsets)[order], lists.values.to_numpy(zero_copy_only=False).astype(np.int32))


class Merges(NamedTuple):
    """The ids of the 256 bytes, and by ascending pair of ids, what the pair merges to."""

    of_bytes: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Merges:
        found = [(left << 32 | right, merged) for word, merged in ranks.items() for i in range(1, len(word))
                 if (left := ranks.get(word[:i])) is not None and (right := ranks.get(word[i:])) is not None]
        pairs, merged = np.array(sorted(found), np.int64).reshape(-1, 2).T
        return cls(np.array([ranks.get(bytes([b]), _NO_MERGE) for b in range(256)]), np.append(pairs, -1), np.append(merged, _NO_MERGE))

    def ranks(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of merging each symbol ``at`` with the next one of its word."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] << 32 | ids[after]
        where = np.searchsorted(self.pairs[:-1], pair)
        return np.where((self.pairs[where] == pair) & (owner[at] == owner[after]) & (after > at), self.merged[where], _NO_MERGE)


def fold_words(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and how many each has; every step does the next merge of each word."""
    ids = merges.of_bytes[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), np.array([len(w) for w in words], np.int64))
    rank = merges.ranks(ids, owner, np.arange(len(ids)))
    done = [(ids[:0], owner[:0])]
    while len(ids):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts)
        merging = best >> 32 != _NO_MERGE
        keep = np.repeat(merging, np.diff(starts, append=len(ids)))
        done.append((ids[~keep], owner[~keep]))
        at = best[merging] & 0xFFFFFFFF
        ids[at] = rank[at]  # the id of a merged symbol is its rank
        keep[at + 1] = False
        at = np.cumsum(keep)[at] - 1
        ids, owner, rank = ids[keep], owner[keep], rank[keep]
        changed = np.concatenate([at, at[at > 0] - 1])
        rank[changed] = merges.ranks(ids, owner, changed)
    ids, owner = map(np.concatenate, zip(*done, strict=True))
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def _encode_texts(texts: pa.Array, known: KnownWords, merges: Merges, long_word: Callable[[bytes], list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and where those of each begin (with the end of the last)."""
    joined, bounds = joined_text(texts)
    edges, hashes, ends = byte_pair_words(joined, bounds)
    codes, unique, where = distinct(hashes)
    place = np.searchsorted(known.hashes, unique)
    is_known = np.append(known.hashes, np.uint64(0))[place] == unique
    is_known &= place < len(known.hashes)
    others = [joined[edges[i]:edges[i + 1]].encode() for i in where[~is_known].tolist()]
    folded, sizes = fold_words([w if len(w) <= LONGEST_FOLDED else b"" for w in others], merges)
    begins, parts, total = np.cumsum(sizes) - sizes, [known.ids, folded.astype(np.int32)], len(folded)
    for k, word in enumerate(others):
        if len(word) > LONGEST_FOLDED:
            parts.append(np.array(long_word(word), np.int32))
            begins[k], sizes[k] = total, len(parts[-1])
            total += len(parts[-1])
    size, start = np.empty((2, len(unique)), np.int64)
    size[is_known], start[is_known] = known.lengths[place[is_known]], known.starts[place[is_known]]
    size[~is_known], start[~is_known] = sizes, begins + len(known.ids)
    size, start = size[codes], start[codes]
    stops = np.cumsum(size)
    ids = np.concatenate(parts)[np.repeat(start - (stops - size), size) + np.arange(size.sum())]
    return ids, np.concatenate([[0], stops])[ends]


def _strings(strings: pa.Array, picks: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The picked binary strings, those between two bounds joined to one."""
    picked = strings.take(pa.array(picks))
    offsets = np.frombuffer(picked.buffers()[1], np.int64, len(picks) + 1) if len(picks) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets[bounds]), picked.buffers()[2] or pa.py_buffer(b"")])


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int), ``decoded`` (binary, from the ids) to every document."""
    return _encoded(documents, ranks, text, [StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())],
                    lambda ids, bounds, decoded: [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), decoded.cast(pa.binary())])


def digest_documents(documents: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, and SHA-256 digests of the ids (decimal, comma-joined) and of the decoded bytes."""
    numbers = documents.sparkSession.sparkContext.broadcast(pa.array([b"%d," % i for i in range(max(ranks.values(), default=0) + 1)], pa.large_binary()))

    def digests(ids: np.ndarray, bounds: np.ndarray, decoded: pa.Array) -> list[pa.Array]:
        listed = _strings(numbers.value, ids, bounds)
        return [pa.array(np.diff(bounds)), pa.array([sha256_hex(x.as_py()[:-1]) for x in listed], pa.string()),
                pa.array([sha256_hex(x.as_py()) for x in decoded], pa.string())]

    return _encoded(documents, ranks, text, [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())], digests)


def _encoded(documents: DataFrame, ranks: dict[bytes, int], text: str, added: list[StructField], columns) -> DataFrame:
    spark = documents.sparkSession
    new = [f.name for f in added]
    kept = StructType([f for f in documents.schema if f.name not in new])
    known = spark.sparkContext.broadcast(frequent_words(documents.select(F.col(text).alias("text")), rank_table(spark, ranks)))
    merges = spark.sparkContext.broadcast(Merges.of(ranks))
    words = {i: b for b, i in ranks.items()}
    tokens = spark.sparkContext.broadcast(pa.array([words.get(i) for i in range(max(words, default=0) + 1)], pa.large_binary()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined_ranks = lru_cache(lambda: _JoinedRanks((b.decode("latin-1"), i) for i, b in enumerate(tokens.value.to_pylist()) if b is not None))
        for piece in pieces(batches, text):
            ids, bounds = _encode_texts(piece[text], known.value, merges.value, lambda word: joined_ranks().encode(word))
            yield pa.record_batch([*(piece[n] for n in kept.names), *columns(ids, bounds, _strings(tokens.value, ids, bounds))], [*kept.names, *new])

    return documents.select([f"`{n}`" for n in kept.names]).mapInArrow(encode, StructType([*kept.fields, *added]))
