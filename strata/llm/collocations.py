"""Phrases whose words occur together much more often than apart, for each language.

Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and pieces into words at blanks.  Phrases of two
to four words are mined by partitioning (SON).  Documents are dealt to :data:`SHARDS` shards.  Each shard is mined
completely at its share of the support, growing phrases from the frequent ones that are a word shorter: a phrase that
reaches the support in the corpus reaches the lowered one in some shard.  The phrases frequent in any shard are united, and
all of them are counted in the whole corpus, by their text.

Between the steps the united phrases travel as a table of :data:`TABLE_BITS` bits, whatever the corpus: a bit that is set by
another phrase makes some more phrases be counted and changes no result.

A phrase is scored by its weakest cut: how often it occurs, as parts of two million, against how often its parts do.

Defined results: null and empty texts have no words; a null language is ``und``; repeated rows count each; equal scores are
ordered by count and phrase; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.arrow_text import distinct, mixed, pieces, span_hashes
from strata.session import new_run_dir

#: Shards, a power of two, and the bits of the table of phrases, of which there are 64 to a number.
SHARDS = 4
TABLE_BITS = 1 << 27
#: Text cut into words at once, phrases combined before they are sent, at least, and rows sent together.
TEXT_BYTES = 2_000_000
COMBINED = 2_000_000
SENT_ROWS = 100_000

_SCALE = 2_000_000
_END, _BLANK = 0x0A, 0x20
_FOLDED = bytes(_END if b in b".,;:!?\n\v\f\r" else _BLANK if b == 9 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


class Phrases:
    """The words of some texts, and the hashes of their phrases."""

    def __init__(self, texts: pa.Array, languages: pa.Array) -> None:
        lists = [(t or b"").translate(_FOLDED) for t in texts.cast(pa.binary()).to_pylist()]
        self.data = b"\n".join(lists) + b"\n"
        values = np.frombuffer(self.data, np.uint8)
        inside = np.concatenate([[False], (values != _END) & (values != _BLANK)])
        self.starts, self.ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        self.words = span_hashes(values, self.starts, self.ends)
        self.piece = np.searchsorted(np.flatnonzero(values == _END), self.starts)
        self.owner = np.searchsorted(np.cumsum([len(x) + 1 for x in lists]), self.starts, side="right")
        codes = languages.dictionary_encode()
        self.languages = codes.dictionary
        names = [x.encode() for x in codes.dictionary.to_pylist()]
        ends = np.cumsum([0, *map(len, names)])
        salts = mixed(span_hashes(np.frombuffer(b"".join(names) or b" ", np.uint8), ends[:-1], ends[1:]))
        self.language = codes.indices.to_numpy()[self.owner]
        self.salt = salts[self.language] if len(self.words) else self.words

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the phrase of ``size`` words that begins at each word, with its language, and whether a piece holds it."""
        n = max(len(self.words) - size + 1, 0)
        first = np.arange(n)
        hashes = np.zeros(len(self.words), np.uint64)
        hashes[:n] = mixed(span_hashes(self.words, first, first + size) + self.salt[:n])
        whole = np.zeros(len(self.words), bool)
        whole[:n] = self.piece[:n] == self.piece[size - 1:]
        return hashes, whole

    def text(self, first: int, size: int) -> str:
        """The phrase of ``size`` words that begins at word ``first``."""
        return b" ".join(self.data[self.starts[first]:self.ends[first + size - 1]].split()).decode()


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table has the bit of each hash: its highest bits name the number, the next six the bit."""
    at = hashes >> np.uint64(64 - TABLE_BITS.bit_length() + 1)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _table(frequent: DataFrame) -> np.ndarray:
    """The table of all hashes ``h``; at most ``TABLE_BITS / 64`` rows reach the driver."""
    bits = TABLE_BITS.bit_length() - 1
    at = F.shiftrightunsigned("h", 64 - bits)
    rows = (frequent.select(F.shiftright(at, 6).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h, {64 - bits}) & 63 as int))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(TABLE_BITS // 64, np.uint64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _mine(texts: DataFrame, size: int, support: int, shorter: np.ndarray | None) -> np.ndarray:
    """The table of the phrases of ``size`` words that reach the lowered support in any shard."""
    known = texts.sparkSession.sparkContext.broadcast(shorter)
    low = np.uint64(SHARDS - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        held = 0

        def combined() -> Iterator[pa.RecordBatch]:
            found, counts = np.unique(np.concatenate([*waiting, np.zeros(0, np.uint64)]), return_counts=True)
            for i in range(0, len(found), SENT_ROWS):
                yield pa.record_batch([pa.array(found[i:i + SENT_ROWS].view(np.int64)), pa.array(counts[i:i + SENT_ROWS])], ["h", "n"])

        for piece in pieces(batches, "text", TEXT_BYTES):
            phrases = Phrases(piece["text"], piece["lang"])
            hashes, whole = phrases.of(size)
            if known.value is not None:
                is_known = _has(known.value, phrases.of(size - 1)[0])
                whole[:-1] &= is_known[:-1] & is_known[1:]
            shard = piece["shard"].to_numpy().astype(np.uint64)[phrases.owner[whole]]
            waiting.append(hashes[whole] & ~low | shard)  # the lowest bits name the shard
            held += len(shard)
            if held >= COMBINED:
                yield from combined()
                waiting, held = [], 0
        yield from combined()

    lowered = -(-support // SHARDS)
    return _table(texts.mapInArrow(run, "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n")).filter(F.col("n") >= lowered))


def _count(texts: DataFrame, tables: dict[int, np.ndarray]) -> DataFrame:
    """How often each word and each phrase of the tables occurs: ``lang``, ``phrase``, ``size``, ``a``."""
    known = texts.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", TEXT_BYTES):
            phrases = Phrases(piece["text"], piece["lang"])
            for size in (1, *known.value):
                hashes, whole = phrases.of(size)
                at = np.flatnonzero(whole & _has(known.value[size], hashes) if size > 1 else whole)
                codes, _, where = distinct(hashes[at])
                first = at[where]
                yield pa.record_batch([phrases.languages.take(pa.array(phrases.language[first])), pa.array([phrases.text(i, size) for i in first.tolist()], pa.string()),
                                       pa.array(np.full(len(first), size, np.int32)), pa.array(np.bincount(codes, minlength=len(first)))], ["lang", "phrase", "size", "n"])

    return texts.mapInArrow(run, "lang string, phrase string, size int, n bigint").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("a"))


def _parts(first: str, length: str) -> str:
    """SQL for some consecutive words of a phrase, as text."""
    return f"array_join(slice(words, {first}, {length}), ' ')"


def mine_collocations(documents: DataFrame, support: int = 30, longest: int = 4, keep_percent: int = 80, top: int = 2000, text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the parts of its weakest cut do, and ``n`` the number
    of words of the language.  Phrases that mostly (``keep_percent``) occur inside a longer one are left out.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(text), F.lit(SHARDS)).alias("shard"))
    tables: dict[int, np.ndarray] = {}
    for size in range(2, longest + 1):
        tables[size] = _mine(texts, size, support, tables.get(size - 1))
    at = new_run_dir(spark, "collocations")
    _count(texts, tables).write.parquet(at)
    counts = spark.read.parquet(at)
    words = counts.filter("size = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = counts.filter(F.col("a") >= support)  # so are the parts of a frequent phrase
    found = frequent.filter("size > 1").withColumn("words", F.split("phrase", " "))

    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(_parts("1", "k")).alias("first"), F.expr(_parts("k + 1", "size(words) - k")).alias("rest"))
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    score = F.expr(f"cast({_SCALE} * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as bigint)")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    # The most frequent longer phrase around each phrase.
    inner = "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    around = found.filter("size > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | F.expr(f"100 * cast(longer as decimal(20,0)) < {keep_percent} * cast(a as decimal(20,0))"))

    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each language is ranked in many parts first, so no task gets more than the best of each part.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(words), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
