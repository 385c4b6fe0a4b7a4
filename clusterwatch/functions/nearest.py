"""Nearest-centre search as one vectorised function.

The centres travel to the tasks as a small array; the function takes Arrow
batches of vectors, so neither the plan nor the generated code grows with the
number of centres, and the search needs no join or shuffle.  Squared
differences are added in coordinate order, and the first centre (lowest cluster
id) with the smallest distance wins ties.

A vector holding null or NaN has no nearest centre (null cluster and distance).  A
vector holding an infinity is infinitely far from every centre, so the tie
goes to the lowest cluster id with distance +infinity.

Calibration and scoring both use :func:`nearest`, so a threshold that equals
a member's distance compares equal to the bit when the row is scored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 1 << 15  # numbers held at once: they stay in the processor's cache
_ROUNDING = 8 * np.finfo(np.float64).eps  # times width and squared lengths: more than the rounding errors of two distances


def nearest(vector: Column, cluster_ids: Sequence[int], centres: Sequence[Sequence[float]]) -> Column:
    """``cluster`` and ``sq``, the squared distance, of the centre nearest to an array of doubles."""
    if not centres:
        raise ValueError("a model needs at least one centre")
    if len({len(centre) for centre in centres}) > 1:
        raise ValueError("centres differ in width")
    ids, points = np.array(cluster_ids, np.int32), np.array(centres, np.float64)
    if not np.isfinite(points).all():
        raise ValueError("centre coordinates must be finite")

    @F.arrow_udf("cluster int, sq double")
    def search(vectors: pa.Array) -> pa.Array:
        return _closest(vectors, points, ids)

    return search(vector)


def nearest_mixed(vector: Column, categories: Column, cluster_ids: Sequence[int], centres: Sequence[Sequence[float]],
                  centre_categories: Sequence[Sequence[str]], weight: float) -> Column:
    """Like :func:`nearest`, with ``weight`` more of squared distance for each category that differs from the centre's.

    ``categories`` is an array of strings without nulls.
    """
    ids, points, wanted = np.array(cluster_ids, np.int32), np.array(centres, np.float64), list(zip(*centre_categories, strict=True))

    @F.arrow_udf("cluster int, sq double")
    def search(vectors: pa.Array, values: pa.Array) -> pa.Array:
        columns = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(wanted)).T
        apart = np.zeros((len(vectors), len(points)))
        for column, of_centres in zip(columns, wanted, strict=True):
            found, numbers = np.unique(column.astype(str), return_inverse=True)
            apart += (weight * (found[:, None] != np.array(of_centres)))[numbers]
        return _closest(vectors, points, ids, apart)

    return search(vector, categories)


def _closest(vectors: pa.Array, points: np.ndarray, ids: np.ndarray, more: np.ndarray | None = None) -> pa.Array:
    """``cluster`` and ``sq`` of the point nearest to each vector; ``more`` is added to the squared distances.

    A matrix product tells which point is nearest.  Where another one is as near but for rounding errors, all
    distances are added up.
    """
    k, width = points.shape
    across, squares, block = -2 * points, (points * points).sum(1)[:, None], max(1, _BLOCK // max(k, width))
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(vectors), width)
    more = np.zeros((1, len(x))) if more is None else more.T
    best, low = np.zeros(len(x), np.int64), np.zeros(len(x))
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(x), block):
            part, extra = x[start:start + block], more[:, start:start + block]
            apart = across @ part.T
            apart += squares + extra if len(extra) > 1 else squares
            error = _ROUNDING * (width + 8) * (np.einsum("ij,ij->i", part, part) + squares.max() + extra.max(0))
            near = apart <= apart.min(0) + error
            found = near.argmax(0)
            # NaN is never near, so vectors that hold one or an infinity are unsure, too.
            unsure = np.flatnonzero(np.count_nonzero(near, axis=0) != 1)
            least = _added(part - points[found], extra[found % len(extra), np.arange(len(part))])
            if len(unsure):
                total = np.array([_added(part[unsure] - point, extra[i % len(extra), unsure]) for i, point in enumerate(points)])
                found[unsure], least[unsure] = total.argmin(0), total.min(0)
            best[start:start + block], low[start:start + block] = found, least
    none = np.isnan(low)
    return pa.StructArray.from_arrays([pa.array(ids[best], mask=none), pa.array(low, mask=none)], ["cluster", "sq"])


def _added(apart: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The squares of each row, added to ``more`` in coordinate order."""
    total = more.copy()
    for values in np.square(apart).T.copy():
        total += values
    return total


def threshold_of(cluster: Column, thresholds: dict[int, float | None]) -> Column:
    """The threshold of a row's cluster as a literal lookup; null when it has none."""
    if not thresholds:
        return F.lit(None).cast("double")
    # Two constant arrays: a branch per cluster would make the code of a sweep too long to be compiled.
    ids, values = zip(*sorted(thresholds.items()))
    place = F.array_position(F.array(*[F.lit(int(i)) for i in ids]), cluster) - 1
    return F.get(F.array(*[F.lit(None if t is None else float(t)).cast("double") for t in values]), place.cast("int"))


def beyond(distance: Column, threshold: Column) -> Column:
    """Strictly greater than the threshold; false when either side is null or NaN."""
    return F.coalesce((distance > threshold) & ~F.isnan(distance), F.lit(False))
