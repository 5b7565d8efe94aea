"""Finding passages of a benchmark in documents.

Texts are compared as sequences of lower-cased words.  A window is ten consecutive words of a benchmark item, or
the whole item when it is shorter.  An Aho-Corasick automaton holds the items cut into blocks of five words: every
window contains one whole block, and blocks do not overlap, so the automaton grows with the benchmark's text only.
A document is scanned once; around each block found, the match is followed to both sides, and words in runs
of at least a window are hit.  Hits are mapped back to the text as it was.

The benchmark is the query set and goes to every worker, in parts of about :data:`PART_BYTES`.  A larger benchmark takes a scan
for each part; the documents are stored between scans, with what was found so far.

Defined results: null and empty texts have no words and no hits; items without words are never found; texts of items
with equal ids count as one item; items without an id are found but not listed; repeated rows and other columns stay.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from strata.llm.arrow_text import pieces
from strata.llm.bound_columns import unused
from strata.session import new_run_dir

WINDOW = 10
PART_BYTES = 32_000_000

_BLOCK = WINDOW // 2
#: Bytes of words as they are compared; all others, ASCII without letters and digits, become blanks.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).translate(
    bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)))


class BenchmarkIndex:
    """The automaton over all items, and the search in one text."""

    def __init__(self, items: tuple[tuple[str | None, str], ...]) -> None:
        self.ids = [i for i, _ in items]
        self.words: list[bytes] = []  # of all items
        self.owner: list[int] = []
        self.bounds: list[tuple[int, int]] = []
        places: dict[bytes, list[int]] = defaultdict(list)
        for number, (_, text) in enumerate(items):
            words, start = text.encode().translate(_FOLDED).split(), len(self.words)
            self.words += words
            self.owner += [number] * len(words)
            self.bounds.append((start, start + len(words)))
            size = _BLOCK if len(words) >= WINDOW else len(words)
            for i in range(0, len(words) - size + 1, size) if size else ():
                places[b" %b " % b" ".join(words[i:i + size])].append(start + i)
        self.automaton = ahocorasick.Automaton()
        for pattern, at in places.items():
            self.automaton.add_word(pattern.decode("latin-1"), (pattern.count(b" ") - 1, at))
        if places:
            self.automaton.make_automaton()

    def find(self, data: bytes) -> tuple[int, list[tuple[int, int]], set[int]]:
        """The number of words, runs of hit words (first, end) and the numbers of the items they come from."""
        words = data.translate(_FOLDED).split()
        runs, found = [], set()
        if not words or not self.words:
            return len(words), runs, found
        text = b" %b " % b" ".join(words)
        done: dict[int, int] = {}  # how far each alignment of an item with the text has been followed
        ends = None
        for end, (size, places) in self.automaton.iter(text.decode("latin-1")):
            if ends is None:
                ends = np.cumsum([len(w) + 1 for w in words])
            here = int(np.searchsorted(ends, end)) + 1 - size
            for at in places:
                if done.get(at - here, -1) > here:
                    continue
                low, high = self.bounds[self.owner[at]]
                left = right = 0
                while at - left > low and here - left > 0 and self.words[at - left - 1] == words[here - left - 1]:
                    left += 1
                while at + right < high and here + right < len(words) and self.words[at + right] == words[here + right]:
                    right += 1
                done[at - here] = here + right
                if left + right >= min(WINDOW, high - low):
                    runs.append((here - left, here + right))
                    found.add(self.owner[at])
        return len(words), runs, found


@lru_cache(maxsize=1)
def benchmark_index(items: tuple[tuple[str | None, str], ...]) -> BenchmarkIndex:
    """This worker's index."""
    return BenchmarkIndex(items)


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching runs as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _spans(data: bytes, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Runs of words as character positions in the text as it was."""
    folded = np.frombuffer(data.translate(_FOLDED), np.uint8) != 0x20
    edges = np.diff(np.concatenate([[False], folded, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in runs]


def find_benchmark(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` (ids as text, sorted) and ``spans`` (hit characters) to every document."""
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    kept = [f.name for f in documents.schema if f.name not in ("n_words", "n_hit", "items", "spans")]
    runs = unused("runs", kept)
    found = documents.select([f"`{n}`" for n in kept])
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        found = _search(found, tuple(sorted(map(tuple, rows), key=str)), text, runs)
        if part < parts - 1:
            at = new_run_dir(spark, "benchmark")
            found.write.parquet(at)
            found = spark.read.parquet(at)
    return found.drop(runs)


def _search(documents: DataFrame, rows: tuple[tuple[str | None, str], ...], text: str, so_far: str) -> DataFrame:
    """Search one part of the benchmark; hits of earlier parts are in the column ``so_far`` and in ``items``."""
    items = documents.sparkSession.sparkContext.broadcast(rows)
    pairs = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
    added = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())), StructField("spans", pairs), StructField(so_far, pairs)]
    names = [f.name for f in added]
    has_earlier = so_far in documents.columns
    kept = [f for f in documents.schema if f.name not in names]
    arrow_pairs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = benchmark_index(items.value)
        for piece in pieces(batches, text):
            n_words, n_hit, ids, spans, all_runs = [], [], [], [], []
            earlier = zip(piece[so_far].to_pylist(), piece["items"].to_pylist(), strict=True) if has_earlier else [((), ())] * piece.num_rows
            for value, (old_runs, old_ids) in zip(piece[text].cast(pa.binary()).to_pylist(), earlier, strict=True):
                n, runs, found = index.find(value or b"")
                runs = _joined(runs + [(r["start"], r["end"]) for r in old_runs])
                n_words.append(n)
                n_hit.append(sum(b - a for a, b in runs))
                ids.append(sorted({index.ids[i] for i in found} - {None} | set(old_ids)))
                spans.append(_spans(value, runs) if runs else [])
                all_runs.append([{"start": a, "end": b} for a, b in runs])
            yield pa.record_batch([*(piece[f.name] for f in kept), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(ids, pa.list_(pa.string())),
                                   pa.array(spans, arrow_pairs), pa.array(all_runs, arrow_pairs)], [*(f.name for f in kept), *names])

    return documents.mapInArrow(run, StructType(kept + added))
