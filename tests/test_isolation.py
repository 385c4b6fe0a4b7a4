"""Isolation forests: planted outliers, and a plain walk down every tree."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterwatch import jobs
from clusterwatch.operators import isolation


def walk(forest, tree, point):
    node = 0
    while forest.feature[tree][node] >= 0:
        node = 2 * node + (2 if point[forest.feature[tree][node]] >= forest.cut[tree][node] else 1)
    return forest.cuts[tree][node]


def test_planted_outliers_rank_first(spark):
    rng = np.random.default_rng(5)
    usual, odd = rng.normal(size=(2000, 4)), rng.normal(size=(10, 4)) + 9  # made-up points
    frame = lambda rows: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "conn_id long, features array<double>")
    forest = isolation.grow_forest(frame(usual), "conn_id", trees=40)
    again = isolation.grow_forest(frame(usual).repartition(7), "conn_id", trees=40)
    assert (forest.cut == again.cut).all() and (forest.feature == again.feature).all()
    points = np.concatenate([usual, odd])
    got = dict(frame(points).select("conn_id", forest.score(F.col("features"))).collect())
    assert set(sorted(got, key=got.get)[-10:]) == set(range(2000, 2010))
    for i in (0, 7, 2003):
        mean = np.mean([walk(forest, tree, points[i]) for tree in range(40)])
        assert got[i] == pytest.approx(2 ** (-mean / isolation.expected_cuts(forest.sample)))


def test_leaves_hold_all_records(spark):
    points = np.random.default_rng(1).integers(0, 3, (300, 3)).astype(float)  # many are equal
    rows = spark.createDataFrame([(i, point.tolist()) for i, point in enumerate(points)], "conn_id long, features array<double>")
    forest = isolation.grow_forest(rows, "conn_id", trees=1)
    at = np.array([forest.leaves(0, point[None])[0] for point in points])
    assert forest.sample == 300 and (forest.feature[0, at] == -1).all()
    for leaf in set(at.tolist()):
        depth = (leaf + 1).bit_length() - 1
        assert forest.cuts[0, leaf] == depth + isolation.expected_cuts((at == leaf).sum())
        assert depth == isolation.HEIGHT or len(np.unique(points[at == leaf], axis=0)) == 1


def test_odd_vectors(spark):
    forest = isolation.grow_forest(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0])], "conn_id long, features array<double>"), "conn_id", 3)
    rows = [(0, None), (1, [float("nan"), 0.0]), (2, [None, 0.0]), (3, [float("inf"), 0.0]), (4, [0.0, 1.0])]
    got = dict(spark.createDataFrame(rows, "id int, features array<double>").select("id", forest.score(F.col("features"))).collect())
    assert [got[i] is None for i in range(5)] == [True, True, True, False, False]


def test_scores_of_held_out_records(spark, sf001):
    got = jobs.isolation_scores(spark, sf001).collect()
    held_out = jobs.prepare_training_set(spark, sf001).where("split <> 'train'").count()
    assert len(got) == len({r.conn_id for r in got}) == held_out
    odd, usual = (np.array([r.score for r in got if r.is_normal == normal and r.score is not None]) for normal in (False, True))
    assert 0 < min(odd.min(), usual.min()) and max(odd.max(), usual.max()) < 1
    assert (odd[:, None] > usual).mean() > 0.85
