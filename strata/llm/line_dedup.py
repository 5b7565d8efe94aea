"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared by their lower-cased words.  Equal lines count as one.  Each distinct line has a SimHash fingerprint over its
words, and is cut into blocks of consecutive words, each with a SimHash of its own.  A changed word changes one block,
so lines of as many words that differ in fewer words than they have blocks share one (pigeonhole).  Halves serve lines
with a word more or less, which moves the words behind it.  Lines that share a block are candidates if their fingerprints are as near
as those of lines with two changed words mostly are.  Candidates are verified by the edit similarity of their texts, among
the lines that share a block only: chains of candidates would join most short lines of a large corpus.  Of each
group of linked lines only the first occurrence stays, by document id and line number.

Defined results: null texts stay null; lines without letters and numbers stay; a document may be left with an empty
text; documents equal in id and text count as one and keep the same lines; null ids come first; other columns stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.arrow_text import mixed, pieces, plain_words, ragged, span_hashes
from strata.llm.bound_columns import unused
from strata.llm.edit_distance import edit_distance, replaced_length
from strata.llm.linking import sorted_groups, spanning_links, tiled
from strata.operators.graph import linked_components
from strata.session import ensure_checkpoint_dir, new_run_dir

#: Blocks of a line: as many as it has parts of :data:`BLOCK_WORDS` words, within these bounds.
BLOCKS, BLOCK_WORDS = (3, 4), 8
#: The edit similarity that similar lines must reach, in percent.
LEAST_PERCENT = 80

_BITS, _LENGTH_BITS = 128, 8  # of a fingerprint; the last bits of the second number hold how many words a line has
_LENGTH = np.uint64((1 << _LENGTH_BITS) - 1)


def _most_bits() -> np.ndarray:
    """In how many bits the fingerprints of lines may differ, by the number of their words.

    Two changed words turn a vote with a chance that falls with the number of voters; two standard deviations are added.
    At least the bits for 30 words are allowed, as more words may change in a long line, and a third of all at most, since
    lines of few words that share just one would all be linked otherwise.
    """
    bits, words = _BITS - _LENGTH_BITS, np.clip(np.arange(1 << _LENGTH_BITS), 2, 30)
    chance = np.arccos(1 - 2 / words) / np.pi
    return np.minimum(np.ceil(bits * chance + 2 * np.sqrt(bits * chance * (1 - chance))), bits // 3).astype(np.int64)


MOST_BITS = _most_bits()

_WORD = re.compile(r"[^\W_]+")


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines that have words: the text and the place of each in it, a hash of its words; word hashes, and where lines begin in them."""
    lists = [(t or "").split("\n") for t in texts.to_pylist()]
    sizes = np.array(list(map(len, lists)))
    words, owner = plain_words(pa.array([x for lines in lists for x in lines], pa.string()))
    starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else owner
    line = owner[starts]
    text = np.repeat(np.arange(len(lists)), sizes)[line]
    place = line - (np.cumsum(sizes) - sizes)[text]
    edges = np.append(starts, len(words))
    return text, place, span_hashes(words, edges[:-1], edges[1:]).view(np.int64), words, edges


@lru_cache
def _spread(width: int) -> np.ndarray:
    """For each number of as many bits as a 64-bit number has counters of ``width`` bits: its bits, each in a counter."""
    lanes = 64 // width
    return np.array([sum((v >> k & 1) << k * width for k in range(lanes)) for v in range(1 << lanes)], np.uint64)


def _bit_counts(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many hashes of each group have each bit, with several counters added at once in a 64-bit number."""
    width = next(w for w in (8, 16, 32) if np.diff(edges).max() < 1 << w)  # bits of a counter
    lanes, spread = 64 // width, _spread(width)
    parts = [np.add.reduceat(spread[(hashes >> np.uint64(bit) & np.uint64((1 << lanes) - 1)).astype(np.intp)], edges[:-1]) for bit in range(0, 64, lanes)]
    return np.concatenate([p.view(f"u{width // 8}").reshape(-1, lanes) for p in parts], axis=1).astype(np.int64)


def fingerprints(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """SimHash of each line as two 64-bit numbers, in which every word votes on every bit; the last bits tell how many voted.

    Also returns a key for each block, from the votes of its words, its place and the length of its line, and the line it is of.
    """
    sizes = np.diff(edges)
    count = np.minimum(np.clip(sizes // BLOCK_WORDS, *BLOCKS), sizes)
    line, firsts = np.repeat(np.arange(len(sizes)), count), np.cumsum(count) - count
    place = np.arange(len(line)) - firsts[line]
    cuts = np.append(edges[:-1][line] + place * sizes[line] // count[line], edges[-1])
    out = []
    for salt in (1, 2):
        votes = _bit_counts(mixed(words * np.uint64(2) + np.uint64(salt)), cuts)
        if salt == 1:
            blocks = np.packbits(2 * votes > np.diff(cuts)[:, None], axis=1).view(np.uint64).ravel()
        out.append(np.packbits(2 * np.add.reduceat(votes, firsts) > sizes[:, None], axis=1).view(np.uint64).ravel())
    out[1] = out[1] & ~_LENGTH | np.minimum(sizes, int(_LENGTH)).astype(np.uint64)
    return np.stack(out, axis=1), mixed(blocks + (sizes[line] * 8 + place + 8).astype(np.uint64)).view(np.int64), line


def near_prints(prints: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Which fingerprints are as near to one as those of similar lines."""
    apart = prints ^ one
    words = np.minimum(prints[:, 1] & _LENGTH, one[1] & _LENGTH).astype(np.int64)
    return np.bitwise_count(apart[:, 0]).astype(np.int64) + np.bitwise_count(apart[:, 1] & ~_LENGTH) <= MOST_BITS[words]


def _halves(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys for the first and the last half of the words of each line of four or more, and the line that each is of.

    Lines with an even number of words also get the halves of a line with one word less, so that a word more or less
    leaves a shared key too.
    """
    sizes = np.diff(edges)
    every, even = np.flatnonzero(sizes >= 4), np.flatnonzero((sizes > 4) & (sizes % 2 == 0))
    line = np.concatenate([every, even])
    half = np.concatenate([sizes[every] // 2, sizes[even] // 2 - 1])
    first, last = edges[:-1][line], edges[1:][line]
    keys = [mixed(span_hashes(words, first, first + half) + np.uint64(1)), mixed(span_hashes(words, last - half, last) + np.uint64(2))]
    return np.concatenate(keys).view(np.int64), np.tile(line, 2)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of candidates among the lines that share a key, from rows in the order of key and line."""
    rest = np.zeros((0, 4), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([batch[c].to_numpy() for c in ("key", "line", "a", "b")], axis=1)])
        rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])[:len(rows)]]
        last = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
        yield _near_prints(rows[:last])
        rest = rows[last:]
    yield _near_prints(rest)


def _near_prints(rows: np.ndarray) -> pa.RecordBatch:
    """Lines and their fingerprints with the group that each is in; groups of the same lines get the same number, whatever key they share."""
    prints, group = np.ascontiguousarray(rows[:, 2:]).view(np.uint64), np.arange(len(rows))
    starts = np.flatnonzero(np.concatenate([[True], rows[1:, 0] != rows[:-1, 0], [True]])[:len(rows) + 1]) if len(rows) else group
    for k in np.flatnonzero(np.diff(starts) > 1):
        a, b = int(starts[k]), int(starts[k + 1])
        mine = prints[a:b]
        for i, j in spanning_links(b - a, lambda i, others, mine=mine: near_prints(mine[others], mine[i])):
            group[a + j] = group[a + i]
    sums = np.zeros(len(rows), np.uint64)
    np.add.at(sums, group, mixed(rows[:, 1].astype(np.uint64)))
    kept = np.bincount(group, minlength=len(rows))[group] > 1
    return pa.record_batch([pa.array(mixed(sums)[group][kept].view(np.int64)), *map(pa.array, rows[kept, 1:].T)], ["near", "line", "a", "b"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between lines of a tile whose edit similarity suffices."""
    for tile in sorted_groups(batches, "tile"):
        names, first = np.unique(tile["line"].to_numpy(), return_index=True)
        prints = np.stack([tile[c].to_numpy()[first] for c in ("a", "b")], axis=1).view(np.uint64)
        values = [" ".join(_WORD.findall(t.lower())) for t in tile["text"].take(pa.array(first)).to_pylist()]
        sizes, lists = np.array(list(map(len, values))), [v.split(" ") for v in values]

        def near(i: int, others: np.ndarray, prints: np.ndarray = prints, values: list[str] = values, sizes: np.ndarray = sizes, lists: list[list[str]] = lists) -> np.ndarray:
            longer = np.maximum(sizes[others], sizes[i])
            linked = near_prints(prints[others], prints[i]) & (100 * np.minimum(sizes[others], sizes[i]) >= LEAST_PERCENT * longer)
            for k in np.flatnonzero(linked):
                most, other = (100 - LEAST_PERCENT) * int(longer[k]), int(others[k])
                linked[k] = 100 * replaced_length(lists[i], lists[other]) <= most or 100 * edit_distance(values[i], values[other]) <= most
            return linked

        links = list(spanning_links(len(names), near))
        yield pa.record_batch([pa.array([names[x[i]] for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])


def deduplicate_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Remove repeated lines from ``text``; add ``n_lines`` (that have words) and ``n_removed``."""
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    source = documents.select("doc_id", F.col(text).alias("text"), F.xxhash64(text).alias("copy"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            owner, place, line, _, _ = line_words(piece["text"])
            rows = pa.array(owner)
            yield pa.record_batch([pa.array(line), piece["doc_id"].take(rows), piece["copy"].take(rows), pa.array(place.astype(np.int32))], ["line", "doc_id", "copy", "place"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task sends equal lines once
        for piece in pieces(batches):
            _, _, line, words, edges = line_words(piece["text"])
            new = np.flatnonzero([n not in seen and not seen.add(n) for n in line.tolist()])
            if not len(new):
                continue
            sizes, line = np.diff(edges), line[new]
            words, edges = words[ragged(sizes, new)], np.concatenate([[0], np.cumsum(sizes[new])])
            prints, blocks, block_of = fingerprints(words, edges)
            halves, half_of = _halves(words, edges)
            of = np.concatenate([block_of, half_of])
            yield pa.record_batch([pa.array(np.concatenate([blocks, halves])), pa.array(line[of]), *(pa.array(p[of].view(np.int64)) for p in prints.T)], ["key", "line", "a", "b"])

    at = new_run_dir(spark, "line-dedup")
    (source.mapInArrow(occurrences, f"line bigint, doc_id {id_type}, copy bigint, place int")
     .groupBy("line").agg(F.min(F.struct("doc_id", "copy", "place")).alias("first")).write.parquet(at))
    first = spark.read.parquet(at)
    keyed = source.select("text").mapInArrow(keys, "key bigint, line bigint, a bigint, b bigint").repartition("key").sortWithinPartitions("key", "line")
    ensure_checkpoint_dir(spark)
    candidates = keyed.mapInArrow(_candidates, "near bigint, line bigint, a bigint, b bigint").distinct().checkpoint()
    placed = tiled(candidates, "near", "line").join(first, "line").select("tile", "line", "a", "b", F.col("first.doc_id").alias("id"), F.col("first.copy").alias("of"), F.col("first.place").alias("place"))
    texts = source.join(placed, source["doc_id"].eqNullSafe(placed["id"]) & source["copy"].eqNullSafe(placed["of"]))
    # Comparing takes long for the few bytes of a tile, so partitions are not merged by size.
    links = (texts.select("tile", "line", "a", "b", F.get(F.split("text", "\n"), F.col("place")).alias("text"))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "tile").sortWithinPartitions("tile").mapInArrow(_similar, "u bigint, v bigint"))
    groups = linked_components(links).withColumnRenamed("u", "line")
    of_id, of_copy, places, copy = (unused(n, documents.columns) for n in ("of_id", "of_copy", "places", "copy"))
    kept = (first.join(groups, "line", "left").groupBy(F.coalesce("component", "line")).agg(F.min("first").alias("first"))
            .groupBy(F.col("first.doc_id").alias(of_id), F.col("first.copy").alias(of_copy)).agg(F.collect_list("first.place").alias(places)))
    names = documents.columns
    added = [StructField("n_lines", LongType()), StructField("n_removed", LongType())]
    out = StructType([f for f in documents.schema if f.name not in ("n_lines", "n_removed")] + added)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            owner, place, _, _, _ = line_words(piece[text])
            lists, kept_places = piece[text].to_pylist(), [set(x or ()) for x in piece[places].to_pylist()]
            gone: list[set[int]] = [set() for _ in lists]
            for i, k in zip(owner.tolist(), place.tolist(), strict=True):
                if k not in kept_places[i]:
                    gone[i].add(k)
            texts = [t if not g else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in g) for t, g in zip(lists, gone, strict=True)]
            new = {text: pa.array(texts, pa.string()), "n_lines": pa.array(np.bincount(owner, minlength=len(lists))), "n_removed": pa.array(list(map(len, gone)), pa.int64())}
            yield pa.record_batch([new[n] if n in new else piece[n] for n in out.names], out.names)

    marked = documents.withColumn(copy, F.xxhash64(text))
    joined = marked.join(kept, marked["doc_id"].eqNullSafe(kept[of_id]) & (marked[copy] == kept[of_copy]), "left")
    return joined.select([f"`{n}`" for n in names if n in out.names] + [places]).mapInArrow(clean, out)
