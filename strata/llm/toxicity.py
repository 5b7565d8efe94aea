"""Toxicity categories from a classifier chain.

Each category has a linear model over the distinct words of a text, their beginnings, and the probabilities of the
categories before it.  Beginnings catch words that occur with many endings, each of them rare.
For training, those earlier probabilities are predicted out of fold, by models that have not seen the text, so a
later model learns from probabilities as good as it will get.  The models are fitted on a bounded sample of labelled
rows, reduced to hashes of words; all documents are scored.

Defined results: null and empty texts have no words and get the probabilities of such texts; labels without an id or a
value are left out; without labels every probability is 0; repeated rows and other columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from strata.llm.arrow_text import pieces, plain_words

#: Most labelled documents to fit on, folds for earlier probabilities, lengths of the beginnings of words, and the
#: number of texts that a word or beginning must be in.
SAMPLE_ROWS = 20_000
FOLDS = 3
BEGINNINGS = (4, 5, 6)
LEAST_TEXTS = 5

#: Steps of the fit, their size, the deviations from chance by which a word's labels must differ for it to get a
#: weight, and those below which a weight stays 0: words that say little are left out, so the models don't learn
#: single texts by heart.  Deviations follow the number of texts with a word, so rare words can get a weight too.
STEPS = 120
STEP_SIZE = 0.1
LEAST_DEVIATIONS = 4
SLOPE_DEVIATIONS = 0.5

#: Probability from which a document counts as toxic.
THRESHOLD = 0.4

#: Terms that place a text labelled toxic in a category; a text can be toxic without any of them.
CATEGORY_TERMS = {
    "insult": ("clown", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "pathetic", "scum", "trash", "worthless"),
}


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text and their beginnings as hashes, and the text that each is in, in order."""
    hashes, owner = plain_words(texts, BEGINNINGS)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


@dataclass
class LinearModel:
    """Log-odds: a constant, a weight for each word, and one for each earlier category."""

    constant: float
    words: np.ndarray
    earlier: np.ndarray

    def predict(self, word: np.ndarray, owner: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Probabilities of texts from their words' numbers and earlier probabilities (a row for each text)."""
        odds = self.constant + np.bincount(owner, self.words[word], len(before)) + before @ self.earlier
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(word: np.ndarray, owner: np.ndarray, before: np.ndarray, label: np.ndarray, n_words: int) -> LinearModel:
    """Logistic regression by full gradients with adaptive steps (Adam)."""
    share = np.clip(label.mean() if len(label) else 0, 1e-6, 1 - 1e-6)
    weights = np.zeros(1 + before.shape[1] + n_words)
    weights[0] = np.log(share / (1 - share))
    if not 0 < label.sum() < len(label):
        weights[0] = 30.0 if label.any() else -30.0
        return LinearModel(weights[0], weights[1 + before.shape[1]:], weights[1:1 + before.shape[1]])
    split = 1 + before.shape[1]
    deviation = np.sqrt(share * (1 - share) * np.bincount(word, minlength=n_words))
    telling = np.abs(np.bincount(word, (label - share)[owner], n_words)) > LEAST_DEVIATIONS * deviation
    mine = telling[word]
    word, owner, least = (np.cumsum(telling) - 1)[word[mine]], owner[mine], SLOPE_DEVIATIONS * deviation[telling] / len(label)
    weights = weights[: split + len(least)]
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        error = (LinearModel(weights[0], weights[split:], weights[1:split]).predict(word, owner, before) - label) / len(label)
        slope = np.concatenate([[error.sum()], error @ before, np.bincount(word, error[owner], len(least))])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        size = STEP_SIZE / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights -= size * mean / (1 - 0.9**step)
        weights[split:] = np.sign(weights[split:]) * np.maximum(np.abs(weights[split:]) - size[split:] * least, 0)
    words = np.zeros(n_words)
    words[telling] = weights[split:]
    return LinearModel(weights[0], words, weights[1:split])


@dataclass
class ClassifierChain:
    """Models by category in order, and the sorted hashes of the words and beginnings that have a weight in them."""

    known: np.ndarray
    models: dict[str, LinearModel]

    def predict(self, hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Probabilities of ``n`` texts, a column for each category; repeated words count once."""
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        is_known = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        owner, at = np.divmod(np.unique(owner[is_known] * len(self.known) + at[is_known]), max(len(self.known), 1))
        out = np.zeros((n, 0))
        for model in self.models.values():
            out = np.column_stack([out, model.predict(at, owner, out)])
        return out


def fit_chain(hashes: np.ndarray, owner: np.ndarray, labels: dict[str, np.ndarray]) -> ClassifierChain:
    """Fit on the word sets of texts and 0/1 labels by category, in the order of the chain."""
    n = len(next(iter(labels.values())))
    known, number, texts = np.unique(hashes, return_inverse=True, return_counts=True)
    often = texts >= LEAST_TEXTS
    keep = often[number]
    word, owner = (np.cumsum(often) - 1)[number[keep]], owner[keep]
    known, before, models = known[often], np.zeros((n, 0)), {}
    fold = np.arange(n) % FOLDS
    for name, label in labels.items():
        models[name] = fit_linear(word, owner, before, label, len(known))
        unseen = np.zeros(n)
        for k in range(FOLDS if len(models) < len(labels) else 0):
            rows, mine = np.flatnonzero(fold != k), fold[owner] != k
            model = fit_linear(word[mine], np.searchsorted(rows, owner[mine]), before[rows], label[rows], len(known))
            unseen[fold == k] = model.predict(word, owner, before)[fold == k]
        before = np.column_stack([before, unseen])
    used = np.any([m.words != 0 for m in models.values()], axis=0)
    return ClassifierChain(known[used], {name: LinearModel(m.constant, m.words[used], m.earlier) for name, m in models.items()})


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit the categories and ``toxic`` on at most :data:`SAMPLE_ROWS` labelled documents, chosen by hash."""
    terms = {name: plain_words(pa.array(words))[0] for name, words in CATEGORY_TERMS.items()}
    sample = labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_ROWS)

    # The sample is bounded.
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample.withColumn("toxic", F.col("toxic").cast("int"))), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, owner = word_sets(piece["text"])
            found, number = np.unique(hashes, return_inverse=True)
            toxic = np.bincount(number, piece["toxic"].to_numpy()[owner], len(found)).astype(np.int64)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.bincount(number, minlength=len(found))), pa.array(toxic)], ["word", "n", "n_toxic"])

    # Only words that can get a weight go to the driver: by a looser bound, as each fold has its own deviations.
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    telling = (labelled.select("text", "toxic").mapInArrow(count, "word bigint, n bigint, n_toxic bigint").groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
               .filter((F.col("n") >= LEAST_TEXTS) & (F.abs(F.col("n_toxic") - share * F.col("n")) > LEAST_DEVIATIONS / 2 * F.sqrt(share * (1 - share) * F.col("n")))).select("word").toArrow())
    useful = np.unique(np.concatenate([telling["word"].to_numpy().view(np.uint64), *terms.values()]))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, owner = word_sets(piece["text"])
            mine = useful[np.minimum(np.searchsorted(useful, hashes), len(useful) - 1)] == hashes
            hashes, owner = hashes[mine], owner[mine]
            ends = np.searchsorted(owner, np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([piece["doc_id"], piece["toxic"], pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))], ["doc_id", "toxic", "words"])

    rows = labelled.mapInArrow(reduce, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, toxic int, words array<bigint>").toArrow().sort_by("doc_id")
    words = pa.concat_arrays(rows["words"].chunks) if rows.num_rows else pa.array([], pa.list_(pa.int64()))
    hashes = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    toxic = rows["toxic"].to_numpy().astype(float)
    of = {name: toxic * (np.bincount(owner, np.isin(hashes, found), len(words)) > 0) for name, found in terms.items()}
    return fit_chain(hashes, owner, of | {"toxic": toxic})


def classify_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Add a probability ``p_<category>`` for each category, and ``toxic`` (its probability reaches :data:`THRESHOLD`)."""
    chain = fit_toxicity(documents, labels)
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.models]
    kept = [f for f in documents.schema if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            scores = shared.value.predict(*plain_words(piece[text], BEGINNINGS), piece.num_rows)
            yield pa.record_batch([*piece.columns, *map(pa.array, scores.T)], [*piece.schema.names, *names])

    scored = documents.select([f"`{f.name}`" for f in kept]).mapInArrow(run, StructType([*kept, *(StructField(n, DoubleType()) for n in names)]))
    return scored.withColumn("toxic", F.col("p_toxic") >= THRESHOLD)
