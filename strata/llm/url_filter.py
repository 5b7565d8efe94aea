"""Filtering URLs by host rules and, where none fits, by a character language-model ratio.

URLs that a rule accepts or rejects are the training data.  For each of the two groups a variable-order Markov
model gives the probability of every byte after up to :data:`ORDER` preceding ones; longer contexts are smoothed with
shorter ones.  The score is the difference of the log-likelihoods a byte.  The threshold is the one that separates
URLs best which the counts leave out.  Counts come from all URLs and are summed by
Spark; every context keeps its own, so the model grows with the distinct contexts of the input.

Defined results: null URLs and those without ``://`` have an empty host and path; without training data for both groups
the score is compared with 0, and a score of 0 is accepted; repeated rows and other columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.arrow_text import pieces

#: Longest context in bytes, and weight of the next shorter context.
ORDER = 4
SHORTER_WEIGHT = 2.0

#: One URL in so many is left out of the counts and calibrates the threshold, at steps of this score.
HELD_OUT = 5
STEP = 0.01

#: URLs counted at once, in bytes: each byte has two contexts of every length.
COUNTED_BYTES = 250_000


@dataclass(frozen=True)
class HostRule:
    """Accepts or rejects a host, its subdomains, and the paths that begin with ``path``."""

    accepted: bool
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """A struct of the text and verdict of the longest rule that fits, or null."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.accepted).alias("accepted")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def _contexts(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each length of context and byte: a number for the context and one for context and byte; the URL of each byte.

    The numbers spell out the bytes and the length, so different contexts never share one.
    """
    data = pc.fill_null(urls, "").cast(pa.binary())
    lengths = pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(urls)), lengths)
    code = np.frombuffer(b"".join(data.to_pylist()), np.uint8).astype(np.uint64) + np.uint64(1)
    position = np.arange(len(code)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    context, before, pair = np.zeros(len(code), np.uint64), [], []
    for n in range(ORDER + 1):
        if n:
            earlier = np.concatenate([np.zeros(n, np.uint64), code[:-n]])[: len(code)]
            context = context * np.uint64(257) + np.where(position >= n, earlier, np.uint64(0))
        before.append(context * np.uint64(16) + np.uint64(2 * n))
        pair.append((context * np.uint64(257) + code) * np.uint64(16) + np.uint64(2 * n + 1))
    return np.array(before, np.int64), np.array(pair, np.int64), owner


@dataclass(frozen=True)
class UrlModel:
    """The numbers of all contexts in order, their counts by group (rejected, accepted), and the threshold."""

    contexts: np.ndarray
    counts: np.ndarray
    threshold: float = 0.0

    def _find(self, contexts: np.ndarray) -> np.ndarray:
        """Where the counts of contexts are; those of unknown ones are the zeros at the end."""
        at = np.searchsorted(self.contexts, contexts)
        known = np.append(self.contexts, -1)[at] == contexts
        return np.where(known, at, len(self.contexts))

    def scores(self, urls: pa.Array) -> np.ndarray:
        """Log-likelihood a byte under the accepted URLs, less that under the rejected ones."""
        before, pair, owner = _contexts(urls)
        total = np.zeros(before.shape[1])
        before_at, pair_at = self._find(before), self._find(pair)
        for sign, counts in zip((-1, 1), self.counts, strict=True):
            context, follows = counts[before_at], counts[pair_at]
            p = np.full(before.shape[1], 1 / 256)
            for n in range(ORDER + 1):
                p = (follows[n] + SHORTER_WEIGHT * p) / (context[n] + SHORTER_WEIGHT)
            total += sign * np.log(p)
        return np.bincount(owner, total, len(urls)) / np.maximum(np.bincount(owner, minlength=len(urls)), 1)


def add_scores(urls: DataFrame, model: UrlModel, url: str = "url") -> DataFrame:
    """Add ``score`` to every row."""
    shared = urls.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in urls.schema if f.name != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, url):
            yield piece.append_column("score", pa.array(shared.value.scores(piece[url])))

    return urls.select([f"`{f.name}`" for f in kept]).mapInArrow(run, StructType([*kept, StructField("score", DoubleType())]))


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Fit on all rows of ``labelled`` (url, accepted boolean)."""
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "url", COUNTED_BYTES):
            accepted = piece["accepted"].to_numpy(zero_copy_only=False).astype(bool)
            before, pair, owner = _contexts(piece["url"])
            found, number = np.unique(np.concatenate([before, pair]), return_inverse=True)
            good = np.bincount(number.ravel(), np.tile(accepted[owner], 2 * (ORDER + 1)), len(found)).astype(np.int64)
            yield pa.record_batch([pa.array(found), pa.array(np.bincount(number.ravel(), minlength=len(found)) - good), pa.array(good)], ["context", "rejected", "accepted"])

    summed = (labelled.filter(~held).select("url", "accepted").mapInArrow(count, "context bigint, rejected bigint, accepted bigint")
              .groupBy("context").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")).toArrow().sort_by("context"))
    contexts = summed["context"].to_numpy()
    counts = np.stack([np.append(summed[group].to_numpy(), 0).astype(np.float32) for group in ("rejected", "accepted")])
    model = UrlModel(contexts, counts)
    # A row for each step of the score: few, whatever the number of URLs.
    steps = add_scores(labelled.filter(held).select("url", "accepted"), model).groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")).orderBy("step").collect()
    good, bad = sum(r.accepted for r in steps), sum(r.rejected for r in steps)
    if not good or not bad:
        return model
    best, right, left_good, left_bad = 0.0, -1.0, good, 0
    for r in steps:
        if (now := left_good / good + left_bad / bad) > right:
            best, right = r.step * STEP, now
        left_good, left_bad = left_good - r.accepted, left_bad + r.rejected
    return UrlModel(contexts, counts, best)


def judge_urls(pages: DataFrame, rules: list[HostRule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (text or null), ``score`` and ``verdict`` (allow or block) to every row."""
    placed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    model = fit_url_model(placed.filter("_fit is not null").select(F.coalesce(url, F.lit("")).alias("url"), "_fit.accepted"))
    accepted = F.coalesce(F.col("_fit.accepted"), F.col("score") >= model.threshold)
    return add_scores(placed, model, url).withColumns({"rule": F.col("_fit.rule"), "verdict": F.when(accepted, "allow").otherwise("block")}).drop("_fit")
