"""The nearest-centre search against a plain loop, for few and for many centres."""

import math
import random

import pytest
from pyspark.sql import functions as F

from clusterwatch.functions.nearest import nearest, threshold_of


def _brute(vector, centres):
    best = (None, None)
    for cluster, centre in enumerate(centres):
        sq = 0.0
        for x, c in zip(vector, centre, strict=True):
            sq += (x - c) * (x - c)
        if not math.isnan(sq) and (best[0] is None or sq < best[1]):
            best = (cluster, sq)
    return best


@pytest.mark.parametrize("k", [1, 4, 100])
def test_equals_a_plain_loop(spark, k):
    draw = random.Random(k)
    centres = [[draw.random() for _ in range(38)] for _ in range(k)]
    centres[-1] = centres[0]  # a tie goes to the lower id
    vectors = [[draw.random() * 2 for _ in range(38)] for _ in range(300)] + [list(centres[0])]
    vectors += [[math.inf] + [0.5] * 37, [-math.inf, math.inf] + [0.5] * 36, [math.nan] * 38, [1e200] * 38]
    df = spark.createDataFrame(list(enumerate(vectors)), "id int, vector array<double>")
    found = df.select("id", nearest(F.col("vector"), range(k), centres).alias("n")).select("id", "n.*").collect()
    assert {i: (cluster, sq) for i, cluster, sq in found} == {i: _brute(v, centres) for i, v in enumerate(vectors)}


def test_plan_does_not_grow_with_the_centres(spark):
    df = spark.createDataFrame([([0.0] * 38,)], "vector array<double>")
    sizes = {len(df.select(nearest(F.col("vector"), range(k), [[0.0] * 38] * k))._jdf.queryExecution().executedPlan().toString()
                 .split("#")) for k in (2, 100)}
    assert len(sizes) == 1


def test_centres_that_differ_by_less_than_rounding_errors(spark):
    draw = random.Random(3)
    first = [1000 + draw.random() for _ in range(38)]
    centres = [[x + i * 1e-12 for x in first] for i in (3, 1, 2, 0)]
    vectors = [[x + draw.random() for x in first] for _ in range(50)]
    df = spark.createDataFrame(list(enumerate(vectors)), "id int, vector array<double>")
    found = df.select("id", nearest(F.col("vector"), range(4), centres).alias("n")).select("id", "n.*").collect()
    assert {i: (cluster, sq) for i, cluster, sq in found} == {i: _brute(v, centres) for i, v in enumerate(vectors)}


def test_thresholds_are_looked_up_without_a_branch_per_cluster(spark):
    df = spark.createDataFrame([(0,), (7,), (5,), (9,), (None,)], "cluster int")
    found = df.select("cluster", threshold_of(F.col("cluster"), {7: 1.5, 0: 0.25, 5: None}).alias("threshold"))
    assert dict(found.collect()) == {0: 0.25, 7: 1.5, 5: None, 9: None, None: None}
    assert "CASE" not in found._jdf.queryExecution().optimizedPlan().toString()
