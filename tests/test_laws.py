"""Laws the jobs promise, checked on the smallest tables."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clusterwatch import jobs
from clusterwatch.operators import features, splits
from clusterwatch.operators.clustering import lloyd_refine, persist, with_nearest, with_scaled


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return sf0001


def test_kmeans_centres_sit_at_member_means(spark, small):
    fit = {r["cluster"]: r for r in jobs.kmeans_fit(spark, small).collect()}
    n_train = features.training_rows(jobs._records(spark, small)).count()
    assert sum(r["n_members"] for r in fit.values()) == n_train
    assert len(fit) == 4
    for r in fit.values():
        assert all(-1e-12 <= v <= 1 + 1e-12 for v in r["center"])
    # Members' mean, with members assigned to their nearest returned centre.
    train = features.training_rows(jobs._records(spark, small), keep=["conn_id"])
    ranges, _ = features.fit_ranges(train)
    ids = sorted(fit)
    assigned = with_nearest(with_scaled(train, ranges), ids, [fit[c]["center"] for c in ids], keep_scaled=True)
    means = assigned.groupBy("cluster").agg(*[F.avg(f"s_{i}").alias(f"m{i}") for i in range(38)]).collect()
    for m in means:
        centre = fit[m["cluster"]]["center"]
        assert max(abs(m[f"m{i}"] - centre[i]) for i in range(38)) < 1e-3


def test_detector_thresholds_follow_from_centres(spark, small):
    rows = jobs.train_detector(spark, small).collect()
    for r in rows:
        if r["n_members"] == 0:
            assert r["threshold"] is None and r["max_distance"] == 0.0
        else:
            assert r["threshold"] <= r["max_distance"] + 1e-12
            if r["n_members"] <= 32:
                assert r["threshold"] == r["max_distance"]


def test_thresholds_never_fall_as_p_rises(spark, small):
    rows = jobs.threshold_sweep(spark, small).collect()
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r["cluster"], []).append((r["p"], r["threshold"], r["normal_flagged"]))
    for series in by_cluster.values():
        series.sort()
        ts = [t for _, t, _ in series if t is not None]
        flags = [f for _, t, f in series if t is not None]
        assert ts == sorted(ts)
        assert flags == sorted(flags, reverse=True)


def test_lloyd_cost_never_rises(spark, small):
    det = jobs._detector(spark, small, with_thresholds=False)
    train = persist(with_scaled(features.training_rows(jobs._records(spark, small), keep=["conn_id"]), det.ranges))
    try:
        _, counts, costs = lloyd_refine(train, det.clusters, det.centres, rounds=4)
    finally:
        train.unpersist()
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))
    assert sum(counts.values()) == features.training_rows(jobs._records(spark, small)).count()


def test_wssse_is_the_sum_of_squared_distances(spark, small):
    wssse = jobs.wssse(spark, small).collect()[0]
    dist = jobs.distances_by_cluster(spark, small).collect()
    assert wssse["n_train"] == len(dist)
    assert math.isclose(wssse["wssse"], sum(r["distance"] ** 2 for r in dist), rel_tol=1e-9)
    sizes = {r["cluster"]: r["n"] for r in jobs.cluster_sizes(spark, small).collect()}
    assert sum(sizes.values()) == len(dist)


def test_approximate_thresholds_meet_the_rank_bound(spark, small):
    approx = {r["cluster"]: r for r in jobs.approx_cluster_thresholds(spark, small).collect()}
    dist = jobs.distances_by_cluster(spark, small).collect()
    for c, r in approx.items():
        ds = sorted(x["distance"] for x in dist if x["cluster"] == c)
        if not ds:
            assert r["threshold"] is None
            continue
        t, n = r["threshold"], len(ds)
        assert sum(1 for d in ds if d < t) <= math.ceil(0.98 * n)
        assert sum(1 for d in ds if d <= t) >= math.floor(0.96 * n)
        assert ds[0] <= t <= ds[-1]


def test_report_laws(spark, small):
    rows = jobs.evaluation_report(spark, small).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["correct"] + r["incorrect"] == r["total"]
    flagged = sum(r["flagged"] for r in jobs.verdict_counts(spark, small).collect())
    assert flagged == sum(r["flagged"] for r in jobs.detection_by_label(spark, small).collect())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**62), min_size=1, max_size=200, unique=True),
       st.integers(min_value=1, max_value=9))
def test_split_ignores_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "conn_id long")
    a = sorted(map(tuple, splits.weighted_split(df).collect()))
    b = sorted(map(tuple, splits.weighted_split(df.repartition(parts)).collect()))
    assert a == b and len(a) == len(ids)
    assert all(0 <= r[1] < 100 and r[2] in ("train", "eval", "test") for r in a)


def test_prepared_training_values_lie_in_unit_range(spark, small):
    prepared = jobs.prepare_training_set(spark, small)
    train = prepared.where(F.col("split") == "train").select(F.explode("features").alias("v"))
    lo, hi = train.agg(F.min("v"), F.max("v")).collect()[0]
    assert 0.0 <= lo and hi <= 1.0
    assert prepared.where((F.col("split") == "train") & ~F.col("is_normal")).count() == 0


def test_select_k_marks_the_best_eval_detector(spark, small, tmp_path):
    from clusterwatch.plans import experiment
    report = experiment.detect_anomalies(jobs._records(spark, small), str(tmp_path / "run"), ks=(2, 3, 5))
    chosen = experiment.select_k(report).collect()
    assert [r["k"] for r in chosen] == [2, 3, 5]
    picked = [r for r in chosen if r["selected"]]
    assert len(picked) == 1
    assert picked[0]["eval_balanced_accuracy"] == max(r["eval_balanced_accuracy"] for r in chosen)
    totals = {(r["split"], r["is_normal"]): r["total"] for r in report.where("k = 2").collect()}
    for k in (3, 5):
        assert {(r["split"], r["is_normal"]): r["total"] for r in report.where(f"k = {k}").collect()} == totals
