"""Hard negatives: for pairs of an anchor and a positive, the best-scoring rows of other labels within a window below it.

A score is the inner product of two vectors.  Rows are dealt to blocks of bounded size, and every block builds a cover tree.
One more component (what a vector's norm lacks to the largest of the block) makes all vectors equally long, so that a high
inner product with an anchor means a small distance.  Each level of the tree halves the radius that a node covers; a node
knows how far its rows really reach, which bounds their scores from both sides.  A search goes down best first: it passes over
nodes that lie outside the window or below the rows found already, and takes the exact score of every row it reaches.

Anchors visit all blocks, many of them in one row, and the best of the blocks are merged.

Components are whole numbers held as doubles; scores are exact below 2^53.

Defined results: rows without a vector or a label take no part; a shorter vector counts as if it ended in zeros; of rows
with equal ids the one with the smallest label and vector counts; ties go to the smaller id; an anchor without a positive or a
positive without a negative in its window gives no row; other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from strata.session import new_run_dir

#: Rows of a block at most, on average, and anchors sent together.
BLOCK_ROWS = 50_000
PACK_ANCHORS = 500
#: Rows that a search checks without a tree below them.
LEAF_ROWS = 64

_TRIED = 256  # rows tried as centres at once


class CoverTree:
    """Rows of a block, with nested nodes that cover them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        norms = (vectors**2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(norms.max(initial=0) - norms)])
        order: list[np.ndarray] = []  # rows in the order of the tree
        self.first, self.last, self.reach, self.children = [], [], [], []
        size = 0
        # A node is (its rows with the centre in front, their distances from it, the radius its children cover).
        stack = [(np.arange(len(ids)), np.sqrt(((points - points[:1])**2).sum(axis=1)), -1)] if len(ids) else []
        while stack:
            rows, far, parent = stack.pop()
            node = len(self.first)
            if parent >= 0:
                self.children[parent].append(node)
            self.reach.append(float(far.max()))
            self.children.append([])
            self.first.append(size)
            if len(rows) <= LEAF_ROWS or not self.reach[-1]:
                order.append(rows)
                size += len(rows)
            else:
                order.append(rows[:1])
                size += 1
                cover = self._cover(points, rows[1:], self.reach[-1] / 2)
                single = [c for c, _ in cover if len(c) == 1]
                if single:  # rows that no other is near to are checked with the centre
                    order += single
                    size += len(single)
                stack += [(c, d, node) for c, d in cover if len(c) > 1]
            self.last.append(size)
        rows = np.concatenate([*order, np.zeros(0, np.int64)])
        self.ids, self.labels, self.vectors = ids[rows], labels[rows], vectors[rows]

    @staticmethod
    def _cover(points: np.ndarray, rows: np.ndarray, radius: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """Centres farther than ``radius`` apart, each with the rows that it covers and their distances."""
        out = []
        squares = (points[rows]**2).sum(axis=1)
        while len(rows):
            some = points[rows[:_TRIED]]
            apart = squares[:_TRIED, None] + squares[None] - 2 * (some @ points[rows].T)
            near = apart <= radius * radius
            chosen, free = [], np.ones(len(some), bool)
            for i in range(len(some)):
                if free[i]:
                    chosen.append(i)
                    free &= ~near[i, :len(some)]
                    free[i] = False
            owner = np.where(near[chosen].any(axis=0), near[chosen].argmax(axis=0), -1)
            owner[chosen] = np.arange(len(chosen))
            by_owner = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[by_owner], np.arange(len(chosen) + 1))
            for k, i in enumerate(chosen):
                mine = by_owner[bounds[k]:bounds[k + 1]]
                mine = np.concatenate([[i], mine[mine != i]])
                out.append((rows[mine], np.sqrt(((points[rows[mine]] - points[rows[i]])**2).sum(axis=1))))
            rest = owner < 0
            rows, squares = rows[rest], squares[rest]
        return out


class Search:
    """Scores of one anchor with the rows of a tree, taken node by node and remembered from window to window."""

    def __init__(self, tree: CoverTree, vector: np.ndarray) -> None:
        self.tree, self.vector = tree, vector
        self.length = float(np.sqrt((vector**2).sum()))
        self.scores: dict[int, np.ndarray] = {}

    def _node(self, node: int) -> np.ndarray:
        """Exact scores of the rows held by a node itself, its centre first."""
        if node not in self.scores:
            self.scores[node] = self.tree.vectors[self.tree.first[node]:self.tree.last[node]] @ self.vector
        return self.scores[node]

    def best(self, count: int, wanted: np.ndarray, low: float = -np.inf, high: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the first ``count`` wanted rows with scores from ``low`` to ``high``."""
        tree = self.tree
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        if not len(tree.ids):
            return ids, scores
        open_nodes = [(-np.inf, 0)]
        while open_nodes:
            most, node = heappop(open_nodes)
            if len(ids) == count and -most < scores[-1]:
                break
            a, b = tree.first[node], tree.last[node]
            mine = self._node(node)
            at = np.flatnonzero(wanted[a:b] & (mine >= max(low, scores[-1] if len(ids) == count else low)) & (mine <= high))
            if len(at):
                ids, scores = np.concatenate([ids, tree.ids[a:b][at]]), np.concatenate([scores, mine[at]])
                first = np.lexsort((ids, -scores))[:count]
                ids, scores = ids[first], scores[first]
            for child in tree.children[node]:
                centre = float(self._node(child)[0])
                spread = self.length * tree.reach[child] * (1 + 1e-9) + 1e-6 * (1 + abs(centre))  # distances are rounded
                if centre + spread >= low and centre - spread <= high:
                    heappush(open_nodes, (-min(centre + spread, high), child))
        return ids, scores


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows of a matrix, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(int(lengths.max(initial=0)), width)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _fitted(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, max(width - matrix.shape[1], 0))))


def _blocks(rows: DataFrame, asked: DataFrame, blocks: int, answer, schema: str) -> DataFrame:
    """Put the packs of ``asked`` to the tree of every block; ``answer(tree, pack)`` yields record batches.

    ``rows`` holds ``block, id, label, vector``; a pack is a row with lists of ``ids``, ``labels``, ``vectors`` and ``windows``.
    """
    everywhere = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    mixed = rows.withColumn("asks", F.lit(False)).unionByName(everywhere.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree = None, [], None
        for batch in batches:
            numbers, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.concatenate([[True], (numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1]), [True]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if numbers[a] != block:
                    block, held, tree = numbers[a], [], None
                if not asks[a]:
                    held.append(batch.select(["id", "label", "vector"]).slice(a, b - a))
                    continue
                if tree is None:
                    if not held:
                        continue
                    table = pa.Table.from_batches(held).combine_chunks()
                    tree = CoverTree(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(pa.concat_arrays(table["vector"].chunks)))
                    held = [batch.slice(0, 0).select(["id", "label", "vector"])]
                for k in range(a, b):
                    yield from answer(tree, batch.slice(k, 1))

    return mixed.repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)


def _pack(batch: pa.RecordBatch, tree: CoverTree) -> Iterator[tuple[int, int, Search, list]]:
    """Each anchor of a pack: id, label, its search and its windows."""
    vectors = _matrix(batch["vectors"].flatten())
    width = max(vectors.shape[1], tree.vectors.shape[1])
    tree.vectors = _fitted(tree.vectors, width)
    windows = batch["windows"].flatten().to_pylist() or [None] * len(vectors)
    for i, label, vector, window in zip(batch["ids"].flatten().to_pylist(), batch["labels"].flatten().to_pylist(), _fitted(vectors, width), windows, strict=True):
        yield i, label, Search(tree, vector), window


def _best(found: DataFrame, keys: list[str], name: str, score: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key over all blocks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _packs(anchors: DataFrame, windows: str) -> DataFrame:
    """Anchors gathered in packs of about :data:`PACK_ANCHORS`."""
    packs = -(-anchors.count() // PACK_ANCHORS)
    return (anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(packs, 1))).alias("pack"))
            .agg(F.collect_list(F.struct("id", "label", "vector", F.expr(windows).alias("window"))).alias("all"))
            .select(F.col("all.id").alias("ids"), F.col("all.label").alias("labels"), F.col("all.vector").alias("vectors"), F.col("all.window").alias("windows")))


def mine_hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Mine ``rows`` (``id``, ``label``, ``vector`` of doubles) for the anchors that the SQL condition ``is_anchor`` picks.

    An anchor's positives are its best-scoring other rows of its label.  For each, the first ``negatives`` rows of another
    label are returned whose score is from ``low_percent`` to ``high_percent`` of the positive's: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = rows.sparkSession
    at = new_run_dir(spark, "hard-negatives")
    (rows.filter("id is not null and label is not null and vector is not null").select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<double>"))
     .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector").write.parquet(at))
    stored = spark.read.parquet(at)
    blocks = max(-(-stored.count() // BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    dealt = stored.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    anchors = stored.filter(is_anchor)

    def nearest(tree: CoverTree, pack: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for i, label, search, _ in _pack(pack, tree):
            ids, scores = search.best(positives, (tree.labels == label) & (tree.ids != i))
            found += [(i, *x) for x in zip(ids.tolist(), scores.tolist(), strict=True)]
        yield pa.RecordBatch.from_pylist([{"id": a, "positive_id": b, "positive_score": int(s)} for a, b, s in found], schema=pa.schema([(n, pa.int64()) for n in ("id", "positive_id", "positive_score")]))

    def within(tree: CoverTree, pack: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for i, label, search, window in _pack(pack, tree):
            others = tree.labels != label
            for positive in window:
                score = positive["positive_score"]
                low, high = -(-low_percent * score // 100), high_percent * score // 100
                if low <= high:
                    ids, scores = search.best(negatives, others, low, high)
                    found += [(i, positive["positive_id"], n, score, int(s)) for n, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in found], schema=pa.schema([(n, pa.int64()) for n in names]))

    near = _best(_blocks(dealt, _packs(anchors, "cast(null as int)"), blocks, nearest, "id bigint, positive_id bigint, positive_score bigint"), ["id"], "positive_id", "positive_score", positives)
    pairs_at = new_run_dir(spark, "hard-negatives")
    (near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("window")).join(anchors, "id").write.parquet(pairs_at))
    asked = _packs(spark.read.parquet(pairs_at), "window")
    found = _blocks(dealt, asked, blocks, within, "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return _best(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
