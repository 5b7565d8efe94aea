"""Documents whose sets of word n-grams have a high Jaccard similarity.

A document's set holds hashes of its distinct runs of :data:`WORDS` words.  Documents with equal sets count as one
from the start.  Two similar sets differ in few members only.  Their size decides how many: sets are placed in bands of
size, and in each band the hash space is cut into more slices than two sets can differ in, so at least one slice is equal.
Many unlike sets share a slice too, for instance by a common phrase, and would join most of a large corpus in one cluster.
So sets with an equal slice are first compared by short sketches, whose bits tell how much two sets differ at least.  Only
what may be similar after that forms clusters, which are compared in tiles: hashed bitmaps bound the overlap from
above by bit counts, and what passes is intersected exactly.

Defined results: null texts and those without words have an empty set and are linked with nothing; null document ids
take part, and the smallest id of a group leaves them out; repeated rows stay; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.arrow_text import mixed, pieces, span_hashes
from strata.llm.linking import sorted_groups, spanning_links, tiled
from strata.operators.graph import linked_components
from strata.session import ensure_checkpoint_dir, new_run_dir

_BITS = 2048
#: Largest set of the smallest band, at most, and growth of the bands.
_SMALL, _GROWTH = 12, 1.25
#: Sets with an equal slice that a task gathers before it passes them on.
_GATHERED = 200_000
_FOLDED = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if 9 <= b <= 13 else b for b in range(256))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted set of word n-grams of each text, as hashes."""
    lists = [(t or b"").translate(_FOLDED) for t in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b" ".join(lists) + b" ", np.uint8)
    inside = np.concatenate([[False], data != 0x20])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    hashes = span_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(x) + 1 for x in lists])]))
    first = np.arange(max(len(hashes) - words + 1, 0))
    runs = span_hashes(hashes, first, first + words)
    for a, b in pairwise(bounds.tolist()):
        yield np.unique(runs[a:b - words + 1]) if b - a >= words else span_hashes(hashes[a:b], np.array([0]), np.array([b - a])) if b > a else runs[:0]


def set_hash(members: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mixed(np.array([mixed(members).sum() + np.uint64(len(members))], np.uint64)).view(np.int64)[0])


def slice_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if their similarity reaches ``percent``."""
    n, keys = len(members), []
    spread = mixed(members)
    small = min(_SMALL, 199 // max(100 - percent, 1))  # a similar set of this size or less has no two members more
    if n <= small:  # one member more or less: the whole set, and the set without each member
        total = spread.sum()
        keys.append(mixed(np.append(total - spread, total)))
    top = float(small)
    band = 0
    while top * _GROWTH < n:
        top, band = top * _GROWTH, band + 1
    while top < n * 100 / percent:  # all bands in which the larger of two similar sets can lie
        top, band = top * _GROWTH, band + 1
        differ = int(2 * top * (100 - percent) / (100 + percent))
        spare = 2 + differ // 2
        slices = differ + 1 + spare
        at = ((members >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)  # ascending, as the members are
        edges = np.searchsorted(at, np.arange(slices + 1, dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread)])
        found = sums[edges[1:]] - sums[edges[:-1]]
        found = mixed(found + mixed(np.arange(slices, dtype=np.uint64) + np.uint64(1000 * 1000 * (band + 1))))
        # More than ``spare`` slices are equal.  The fullest of them is not among the ``spare`` emptiest of either set,
        # so those, which unlike sets share most often, need no key.
        keys.append(found[np.lexsort((found, np.diff(edges)))[spare:]])
    return np.concatenate(keys)


def sketch_words(size: int) -> int:
    """How many 64-bit numbers the sketch of a set has: a power of two, with at least a bit for each member."""
    return 1 << (max(size - 1, 0) // 64).bit_length()


def sketch(members: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of members falls on each; two sets differ in at least as many members as bits."""
    bits = 64 * sketch_words(len(members))
    return np.packbits(np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1 == 1).tobytes()


def _link_sketches(sketches: list[bytes], sizes: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets that may be similar, by their sketches."""
    words = sketch_words(int(sizes.min()))  # longer sketches are folded
    prints = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, words), axis=0) for x in sketches])

    def near(i: int, others: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(prints[others] ^ prints[i]).sum(axis=1, dtype=np.int64)
        apart = np.maximum(apart, np.abs(sizes[others] - sizes[i]))
        return (100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])

    return spanning_links(len(sizes), near)


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a key, from rows in the order of key and set; keys that the same sets share get the same ``shared``."""
    rows, long = np.zeros((2, 0), np.int64), np.zeros(0, np.int64)

    def named(rows: np.ndarray) -> pa.RecordBatch:
        keys, sets = rows
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes, in_parts = np.diff(np.append(starts, len(keys))), np.isin(keys[starts], long)
        names = mixed(np.add.reduceat(mixed(sets.view(np.uint64)), starts)).view(np.int64) if len(keys) else keys
        kept = np.repeat((sizes > 1) | in_parts, sizes)
        return pa.record_batch([pa.array(np.repeat(np.where(in_parts, keys[starts], names), sizes)[kept]), pa.array(sets[kept])], ["shared", "set"])

    for batch in batches:
        rows = np.concatenate([rows, np.stack([batch["key"].to_numpy(), batch["set"].to_numpy()])], axis=1)
        rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[:rows.shape[1]]]
        last = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
        yield named(rows[:, :last])
        rows = rows[:, last:]
        if rows.shape[1] > _GATHERED:  # too many to wait for the last: the key is their name
            long = rows[0, :1]
            yield named(rows)
            rows = rows[:, :0]
    yield named(rows)


def _link_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of one tile."""
    sizes = np.array([len(s) for s in sets])
    bits = np.zeros((len(sets), _BITS), bool)
    for row, members in zip(bits, sets, strict=True):
        row[(members % np.uint64(_BITS)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1).view(np.uint64)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        n, least = sizes[others], percent * (sizes[others] + sizes[i])
        most = np.minimum(n, sizes[i])
        linked = (100 + percent) * most >= least  # the overlap o must reach 100 o >= percent (a + b - o)
        at = np.flatnonzero(linked)
        alone = np.bitwise_count(packed[i] & ~packed[others[at]]).sum(axis=1)
        linked[at] = (100 + percent) * np.minimum(most[at], sizes[i] - alone) >= least[at]
        for k in np.flatnonzero(linked):
            both = np.concatenate([sets[i], sets[others[k]]])
            both.sort()
            linked[k] = (100 + percent) * int((both[1:] == both[:-1]).sum()) >= least[k]
        return linked

    return spanning_links(len(sets), near)


def group_similar(documents: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of similar documents reach."""
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    source = documents.select("doc_id", F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = zip(*((set_hash(s) if len(s) else None, len(s), sketch(s)) for s in shingle_sets(piece["text"], words)), strict=True)
            yield pa.record_batch([piece["doc_id"], *map(pa.array, found, (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "set", "n_shingles", "sketch"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task sends copies once
        for piece in pieces(batches):
            for members in shingle_sets(piece["text"], words):
                if len(members) and (name := set_hash(members)) not in seen:
                    seen.add(name)
                    found = slice_keys(members, percent).view(np.int64)
                    yield pa.record_batch([pa.array(found), pa.array(np.full(len(found), name))], ["key", "set"])

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, "tile"):
            names = tile["set"].to_numpy()
            links = np.array(list(_link_sketches(tile["sketch"].to_pylist(), tile["n_shingles"].to_numpy(), percent)), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(names[x]) for x in links.T], ["u", "v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, "tile"):
            sets = {n: s for piece in pieces(iter(tile.to_batches())) for n, s in zip(piece["set"].to_pylist(), shingle_sets(piece["text"], words), strict=True)}
            names = [n for n, s in sets.items() if set_hash(s) == n]
            links = list(_link_sets([sets[n] for n in names], percent))
            yield pa.record_batch([pa.array([names[x[i]] for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])

    described_at = new_run_dir(spark, "similar-documents")
    source.mapInArrow(describe, f"doc_id {id_type}, set bigint, n_shingles bigint, sketch binary").write.parquet(described_at)
    described = spark.read.parquet(described_at)
    sliced = source.mapInArrow(keys, "key bigint, set bigint").repartition("key").sortWithinPartitions("key", "set")
    ensure_checkpoint_dir(spark)
    sharing = tiled(sliced.mapInArrow(_sharing, "shared bigint, set bigint").distinct().checkpoint(), "shared", "set").select("tile", "set")
    sketches = described.filter("set is not null").groupBy("set").agg(F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch"))
    clusters = linked_components(sharing.join(sketches, "set").repartition("tile").sortWithinPartitions("tile").mapInArrow(sift, "u bigint, v bigint"))
    members = clusters.unionByName(clusters.select(F.col("component").alias("u"), "component").distinct()).withColumnRenamed("u", "set")
    first = described.filter("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    texts = tiled(members.join(first, "set"), "component", "set").join(source, "doc_id").select("tile", "set", "text")
    links = texts.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "u bigint, v bigint")
    groups = linked_components(links).withColumnRenamed("u", "set")
    smallest = first.join(groups, "set", "left").select("set", "doc_id", F.coalesce("component", "set").alias("component"))
    smallest = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id")).join(
        groups.unionByName(groups.select(F.col("component").alias("set"), "component").distinct()), "component").select("set", "component_id")
    # Copies and groups only; every other document is a group of its own.
    copies = described.filter("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    named = copies.join(smallest, "set", "full").select("set", F.coalesce("component_id", "first").alias("component_id"))
    return described.join(named, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
