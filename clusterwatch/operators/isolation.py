"""Isolation forests: records that random cuts soon part from all others are unusual.

A tree cuts its records at a random value of a random feature, again and again, until all records of a node
are equal or the tree has its full height.  The fewer cuts a record takes on average, the more it stands out.

Every training record helps to grow at least one tree.  All trees grow together, one level in each pass over the
table: the tasks send their records down the trees grown so far and return only the number of records and the
extremes of each feature by node, from which the next cuts are drawn.  That is a bounded number of
rows, however large the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 100
SAMPLE = 256  # records a tree is grown from at least, if there are so many
HEIGHT = 8
_EULER = 0.5772156649015329


def expected_cuts(n: np.ndarray | float) -> np.ndarray:
    """The mean number of random cuts that part one of ``n`` records from the others."""
    n = np.asarray(n, np.float64)
    many = np.maximum(n, 3)
    return np.where(n > 2, 2 * (np.log(many - 1) + _EULER) - 2 * (many - 1) / many, np.where(n == 2, 1.0, 0.0))


@dataclass(frozen=True)
class Forest:
    """Nodes by tree and place, the children of node i at 2i + 1 and 2i + 2.

    ``feature`` is -1 at a leaf, where ``cuts`` is the number of cuts that a record took or would take to be alone.
    ``sample`` is the mean number of records of a tree.
    """
    feature: np.ndarray
    cut: np.ndarray
    cuts: np.ndarray
    sample: float

    def leaves(self, tree: int | np.ndarray, points: np.ndarray) -> np.ndarray:
        """The leaf that each of ``points`` reaches in its ``tree``."""
        rows, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(HEIGHT):
            at = self.feature[tree, node]
            node = np.where(at < 0, node, 2 * node + 1 + (points[rows, at] >= self.cut[tree, node]))
        return node

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each row of ``points``: about 0.5 for a usual record, more for one that is soon alone."""
        total = np.zeros(len(points))
        for tree in range(len(self.feature)):
            total += self.cuts[tree, self.leaves(tree, points)]
        return 2.0 ** (-total / len(self.feature) / max(float(expected_cuts(self.sample)), 1.0))

    def score(self, vector: Column) -> Column:
        """:meth:`scores` of an array of doubles; null for one that is null or holds null or NaN."""
        @F.arrow_udf("double")
        def search(vectors: pa.Array) -> pa.Array:
            present = vectors.is_valid().to_numpy(zero_copy_only=False)
            flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
            points = flat.reshape(int(present.sum()), -1) if present.any() else np.zeros((0, 1))
            found = np.full(len(vectors), np.nan)
            found[present] = np.where(np.isnan(points).any(1), np.nan, self.scores(points)) if len(points) else 0
            return pa.array(found, mask=np.isnan(found))

        return search(vector)


def _nodes(training: DataFrame, id_col: str, forest: Forest, shares: int, seed: int, width: int) -> np.ndarray:
    """``tree``, ``node``, number of records, lowest and highest values of each node that training records are in."""
    trees = len(forest.feature)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, points = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, width)
            for share in range(shares):
                tree = (first + share) % trees
                place = tree * forest.feature.shape[1] + forest.leaves(tree, points)
                order = np.argsort(place, kind="stable")
                found, start, n = np.unique(place[order], return_index=True, return_counts=True)
                if len(found):
                    extremes = [np.minimum.reduceat(points[order], start), np.maximum.reduceat(points[order], start)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(n), *(pa.array(list(values)) for values in extremes)], ["place", "n", "low", "high"])

    dealt = training.select(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(trees)).alias("first"), "features")
    found = dealt.mapInArrow(collect, "place long, n long, low array<double>, high array<double>").groupBy("place").agg(
        F.sum("n").cast("double"), *[F.min(F.col("low")[i]) for i in range(width)], *[F.max(F.col("high")[i]) for i in range(width)])
    return np.array(sorted(map(tuple, found.collect())), np.float64)  # at most one row a node


def grow_forest(training: DataFrame, id_col: str, trees: int = TREES, seed: int = 42) -> Forest:
    """A forest grown from the finite ``features`` of all rows of ``training``; the same rows give the same forest again."""
    size = training.agg(F.count("*"), F.max(F.size("features"))).first()
    if not size[0]:
        raise ValueError("a forest needs training rows")
    shares = min(trees, max(1, -(-trees * SAMPLE // size[0])))  # trees that each record helps to grow
    shape = trees, 2 ** (HEIGHT + 1) - 1
    forest = Forest(np.full(shape, -1), np.zeros(shape), np.zeros(shape), size[0] * shares / trees)
    for depth in range(HEIGHT + 1):
        found = _nodes(training, id_col, forest, shares, seed, size[1])
        tree, node = np.divmod(found[:, 0].astype(np.int64), shape[1])
        here = node >= 2 ** depth - 1  # the others are leaves already
        tree, node, n, low, high = tree[here], node[here], found[here, 1], *np.split(found[here, 2:], 2, axis=1)
        forest.cuts[tree, node] = depth + expected_cuts(n)
        varied = low < high
        cut = varied.any(axis=1) & (depth < HEIGHT)
        if not cut.any():
            break
        rng = np.random.default_rng([seed, depth])
        chosen = np.where(varied, rng.random(varied.shape), -1).argmax(axis=1)
        rows = np.arange(len(chosen))
        least, most = low[rows, chosen], high[rows, chosen]
        # A cut lies above the lowest value, so that neither side is empty.
        value = np.maximum(least + rng.random(len(chosen)) * (most - least), np.nextafter(least, np.inf))
        forest.feature[tree[cut], node[cut]] = chosen[cut]
        forest.cut[tree[cut], node[cut]] = np.minimum(value, most)[cut]
    return forest
