"""Packing documents into as few training sequences of bounded length as possible.

The plan needs only how many items have each length, so it is made on the driver from a table that has at most one row for
each length, whatever the corpus.  It follows the linear grouping scheme:

1. Items longer than a part (:data:`SMALL_PART`) of a sequence are put into :data:`GROUPS` groups of equal number, by
   length, and count as long as the longest of their group.
2. For these few sizes the fullest configurations are sought, each with the longest size left, and repeated as often as
   items last.
3. Actual items take the places; where they are shorter than their group's size, room is left.
4. Small items go, longest first, where they leave the least room, and into new sequences when none has room.

Items of one length are interchangeable, so the plan deals with runs of them.  Tasks number the items of each length and
look their places up.

Defined results: an item as long as a sequence fills one; items without a length, of length 0 or below are placed nowhere
(null); repeated rows are items of their own; other columns stay, but for the two that are added.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from strata.llm.arrow_text import joined_text, pieces, ragged, span_hashes
from strata.llm.bound_columns import unused
from strata.llm.token_records import WordEncoder
from strata.session import new_run_dir

#: Groups of large items, and the part of a sequence up to which an item is small.
GROUPS = 256
SMALL_PART = 4

#: How vocabularies with word ends normalise texts and split them.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Latin, Greek and Cyrillic letters come before this code point; other letters are split only at white space.
LETTERS_END = 0x530
#: Words that the tokenizer gets as one text.
JOINED_WORDS = 100


class RunEncoder(WordEncoder):
    """Ids of texts by a vocabulary that drops white space, so that text between blanks is encoded alone.

    If the vocabulary splits texts by :data:`WORD_PATTERN`, runs of letters, digits and punctuation are encoded apart too, so
    that a word is the same with and without a comma after it.  A word of letters has one id that ends in the vocabulary's
    mark for word ends, its last, so many such words go to the tokenizer as one text.
    """

    def __init__(self, vocabulary_json: str) -> None:
        self.specials = {}
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        data = json.loads(vocabulary_json)
        self.unsplit = [t["content"] for t in data["added_tokens"]]
        self.kinds = np.zeros(LETTERS_END + 1, np.uint8)  # 0: not split from what is beside it
        self.last = None  # whether an id ends a word
        steps, normal = ((data.get(name) or {}).get(inner) for name, inner in (("pre_tokenizer", "pretokenizers"), ("normalizer", "normalizers")))
        mark = data["model"].get("end_of_word_suffix")
        apart = all(re.search(r"[^\w\s]", t["content"]) and not t["normalized"] for t in data["added_tokens"])  # never within letters
        if mark and apart and normal == NORMALIZERS and steps and steps[0].get("pattern") == {"Regex": WORD_PATTERN}:
            self.kinds[:LETTERS_END] = [self._kind(chr(i)) for i in range(LETTERS_END)]
            self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.last[[i for token, i in data["model"]["vocab"].items() if token.endswith(mark)]] = True
        self.forget()

    def _kind(self, character: str) -> int:
        if character.isalpha():  # some letters become a letter and an accent, which counts as punctuation
            return int(self.tokenizer.normalizer.normalize_str(character).isalpha())
        return (2 if character.isdigit() else 3) if "!" <= character <= "~" else 0

    def split(self, texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        joined, bounds = joined_text(texts)
        code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        inside = np.concatenate([[False], (code != 32) & ((code < 9) | (code > 13)), [False]])
        first = np.zeros(len(code) + 1, bool)
        kind = self.kinds[np.minimum(code, LETTERS_END)]
        # What follows an apostrophe may belong to it, as in "it's".
        first[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (code[:-1] != 39)
        for special in self.unsplit:
            if special in joined:
                for found in re.finditer(f"(?={re.escape(special)})", joined):
                    first[found.start():found.start() + len(special) + 1] = False
        first[bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
        return joined, np.append(starts, len(code)), span_hashes(code, starts, ends), np.searchsorted(starts, bounds)

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.last is None:
            return super().word_ids(words)
        words = [w.rstrip(" \t\n\v\f\r") for w in words]
        letters = np.fromiter(map(str.isalpha, words), bool, len(words))
        plain, alone = np.flatnonzero(letters).tolist(), np.flatnonzero(~letters).tolist()
        groups = [plain[i:i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        order, lengths, ids = [], [], []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join([words[i] for i in g]) for g in groups], add_special_tokens=False), strict=True):
            numbers = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.last[numbers]) + 1
            if len(ends) == len(group):
                order += group
                lengths.append(np.diff(ends, prepend=0))
                ids.append(numbers)
            else:  # a letter that the tokenizer takes apart
                alone += group
        rest = super().word_ids([words[i] for i in alone])
        lengths, ids = np.concatenate([*lengths, rest[0]]), np.concatenate([*ids, rest[1]])
        back = np.argsort(np.array(order + alone, np.int64))
        return lengths[back], ids[ragged(lengths, back)]


@lru_cache(maxsize=1)
def run_encoder(vocabulary_json: str) -> RunEncoder:
    """This worker's RunEncoder; Spark runs a task on each core, so the tokenizer starts no threads."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return RunEncoder(vocabulary_json)


def token_pieces(documents: DataFrame, vocabulary_json: str, capacity: int, end: int, text: str = "text") -> DataFrame:
    """Every document's ids, with ``end`` after them, cut into pieces of ``capacity``: ``doc_id, piece, start, length, ids``.

    ``ids`` are 32-bit numbers as little-endian bytes.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_encoder(vocabulary.value)
        for part in pieces(batches, "text"):
            lengths, ids = encoder.encode(part["text"], end)
            count = -(-lengths // capacity)
            owner = np.repeat(np.arange(len(lengths)), count)
            piece = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
            start = piece * capacity
            size = np.minimum(lengths[owner] - start, capacity)
            data = pa.py_buffer(ids.astype("<u4", copy=False))
            packed = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(size * 4)]).astype(np.int32)), data])
            yield pa.record_batch([part["doc_id"].take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), packed], ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary")


def digest_ids(parts: DataFrame) -> DataFrame:
    """Replace ``ids`` by their CRC-32, ``ids_crc32``."""
    names = [n for n in parts.columns if n not in ("ids", "ids_crc32")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([*(b[n] for n in names), pa.array([zlib.crc32(x.as_buffer()) for x in b["ids"]], pa.int64())], [*names, "ids_crc32"])

    return parts.mapInArrow(run, StructType([*(parts.schema[n] for n in names), StructField("ids_crc32", LongType())]))


class PackingPlan:
    """Places for all items, given how many have each length below ``capacity``.

    :attr:`runs` has rows ``length, rank, sequence, offset``: from the item with that rank among those of its length on,
    items take one sequence after another, at that offset, up to the next row.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> runs of sequences
        self.rooms: list[int] = []  # the keys of ``room``, in order
        lengths = sorted((n for n, c in counts.items() if c), reverse=True)
        large = [n for n in lengths if n * SMALL_PART > capacity]
        self._place_large(np.array(large, np.int64), np.array([counts[n] for n in large], np.int64))
        for n in lengths[len(large):]:
            self._place_small(n, counts[n])

    def _leave(self, room: int, first: int, count: int) -> None:
        if room not in self.room:
            insort(self.rooms, room)
        self.room[room].append((first, count))

    def _place_large(self, lengths: np.ndarray, counts: np.ndarray) -> None:
        if not len(lengths):
            return
        ends = np.cumsum(counts)  # items in order of length, longest first
        edges = np.unique(np.linspace(0, ends[-1], GROUPS + 1).astype(np.int64))
        sizes = lengths[np.searchsorted(ends, edges[:-1], side="right")]
        at, left = edges[:-1].copy(), np.diff(edges)
        while left.any():
            use = fullest(sizes, left, self.capacity)
            times = int((left[use > 0] // use[use > 0]).min())
            firsts = np.concatenate([at[g] + times * np.arange(use[g]) for g in np.flatnonzero(use)])
            self._substitute(lengths, ends, firsts, times)
            at += use * times
            left -= use * times

    def _substitute(self, lengths: np.ndarray, ends: np.ndarray, firsts: np.ndarray, times: int) -> None:
        """``times`` new sequences; each place takes that many items in order of length, from its first on."""
        inside = [ends[(ends > a) & (ends < a + times)] - a for a in firsts]
        cuts = np.unique(np.concatenate([[0, times], *inside]))  # between them all sequences are alike
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            offset = 0
            for first in (firsts + low).tolist():
                k = int(np.searchsorted(ends, first, side="right"))
                self.runs.append((int(lengths[k]), first - int(ends[k - 1] if k else 0), self.sequences + low, offset))
                offset += int(lengths[k])
            self._leave(self.capacity - offset, self.sequences + low, high - low)
        self.sequences += times

    def _place_small(self, length: int, count: int) -> None:
        rank = 0
        while rank < count:
            k = bisect_left(self.rooms, length)
            if k == len(self.rooms):
                new = -(-(count - rank) // (self.capacity // length))
                self._leave(self.capacity, self.sequences, new)
                self.sequences += new
                continue
            room = self.rooms[k]
            first, free = self.room[room].pop()
            if not self.room[room]:
                del self.room[room], self.rooms[k]
            taken = min(free, count - rank)
            if taken < free:
                self._leave(room, first + taken, free - taken)
            self.runs.append((length, rank, first, self.capacity - room))
            self._leave(room - length, first, taken)
            rank += taken


def fullest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each size, of those left, fill a sequence best together with one of the longest left."""
    use = np.zeros(len(sizes), np.int64)
    longest = int(np.flatnonzero(left)[0])
    use[longest] = 1
    room = capacity - int(sizes[longest])
    reached = np.zeros(room + 1, bool)  # sums of sizes
    reached[0] = True
    steps = []
    for g in np.flatnonzero(left).tolist():
        size, before = int(sizes[g]), reached.copy()
        copies = np.zeros(room + 1, np.int64)
        for k in range(1, min(int(left[g] - use[g]), room // size) + 1):
            new = np.zeros(room + 1, bool)
            new[k * size:] = before[:room + 1 - k * size]
            new &= ~reached
            copies[new] = k
            reached |= new
        steps.append((g, copies))
    total = int(np.flatnonzero(reached)[-1])
    for g, copies in reversed(steps):
        use[g] += copies[total]
        total -= int(copies[total] * sizes[g])
    return use


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of every item, to items of at most ``capacity``."""
    spark = items.sparkSession
    kept = StructType([f for f in items.schema if f.name not in ("sequence_id", "offset")])
    shard, rank, earlier = (unused(name, kept.names) for name in ("shard", "rank", "earlier"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The place of each item among those of its length in the task."""
        seen, here = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch[length].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            if len(lengths) and lengths.max() > capacity:
                raise ValueError(f"an item is longer than {capacity}")
            lengths = np.maximum(lengths, 0)
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            yield pa.record_batch([*(batch[n] for n in kept.names), pa.array(np.full(len(lengths), here, np.int32)), pa.array(ranks)], [*kept.names, shard, rank])

    at = new_run_dir(spark, "packing")
    items.select([f"`{n}`" for n in kept.names]).mapInArrow(number, StructType([*kept.fields, StructField(shard, IntegerType()), StructField(rank, LongType())])).write.parquet(at)
    numbered = spark.read.parquet(at)
    by_shard = numbered.filter(F.col(length) > 0).groupBy(F.col(shard).alias("in_shard"), F.col(length).cast("bigint").alias("of_length")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("of_length").orderBy("in_shard")) - F.col("n")
    counts = {r["of_length"]: r["n"] for r in by_shard.groupBy("of_length").agg(F.sum("n").alias("n")).collect()}  # a row for each length
    full = counts.pop(capacity, 0)
    plan = PackingPlan(counts, capacity)
    runs = np.array(sorted([*plan.runs, *([(capacity, 0, plan.sequences, 0)] if full else [])]), np.int64).reshape(-1, 4)
    places = spark.sparkContext.broadcast(runs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = places.value.T
        bounds = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            mine = np.maximum(batch[length].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), 0)
            number = batch[rank].to_numpy() + batch[earlier].fill_null(0).to_numpy(zero_copy_only=False)
            run = np.zeros(len(mine), np.int64)
            for n in np.unique(mine[mine > 0]).tolist():
                at = np.flatnonzero(mine == n)
                run[at] = bounds[n] + np.searchsorted(ranks[bounds[n]:bounds[n + 1]], number[at], side="right") - 1
            nowhere = mine == 0
            if len(lengths):
                found = sequences[run] + number - ranks[run], offsets[run]
            else:
                found = mine, mine
            yield pa.record_batch([*(batch[n] for n in kept.names), *(pa.array(x, pa.int64(), mask=nowhere) for x in found)], [*kept.names, "sequence_id", "offset"])

    offsets = by_shard.select("in_shard", "of_length", before.alias(earlier))
    joined = numbered.join(offsets, (numbered[shard] == offsets["in_shard"]) & (numbered[length] == offsets["of_length"]), "left")
    return joined.select(*[numbered[f"`{n}`"] for n in kept.names], numbered[rank], offsets[earlier]).mapInArrow(
        place, StructType([*kept.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]))
