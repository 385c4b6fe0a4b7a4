"""A hand-computed end-to-end case: fit, calibrate, score and report with k = 2.

Training rows x = 0, 1, 2, 12, 14, 16 scale to x / 16, so every value is
exact in binary; held-out rows exercise boundary, tie, clamp and bad-cell cases.
"""

import pytest
from pyspark.sql import functions as F

from clusterwatch.operators.clustering import fit_kmeans, persist, score_parsed, with_scaled
from clusterwatch.operators.features import fit_ranges, with_parsed
from clusterwatch.operators.scoring import held_out_aggs, report_rows, with_verdict
from clusterwatch.plans.experiment import calibrate
from clusterwatch.sources.detector import Detector

FEATURES = ["x", "z", "c"]
ROWS = [
    (1, "train", "normal.", "0", "0", "7"), (2, "train", "normal.", "1", "0", "7"),
    (3, "train", "normal.", "2", "0", "7"), (4, "train", "normal.", "12", "0", "7"),
    (5, "train", "normal.", "14", "0", "7"), (6, "train", "normal.", "16", "0", "7"),
    (7, "eval", "normal.", "1", "0", "7"), (8, "eval", "normal.", "2", "0", "7"),
    (9, "eval", "normal.", "3", "0", "7"), (10, "eval", "attack.", "7.5", "0", "7"),
    (11, "eval", "attack.", "32", "0", "7"), (12, "eval", "attack.", "14", "0", "7"),
    (13, "test", "normal.", "13", "9", "1"), (14, "test", "normal.", "oops", "0", "7"),
    (15, "test", "attack.", "-4", "0", "7"),
]
# id -> (centre name, distance, flagged)
EXPECTED = {7: ("A", 0.0, False), 8: ("A", 0.0625, False), 9: ("A", 0.125, True),
            10: ("tie", 0.40625, True), 11: ("B", 1.125, True), 12: ("B", 0.0, False),
            13: ("B", 0.0625, False), 14: ("A", 0.0625, False), 15: ("A", 0.3125, True)}


@pytest.fixture(scope="module")
def fitted(spark):
    df = spark.createDataFrame(ROWS, "conn_id long, split string, label string, x string, z string, c string")
    df = df.withColumn("is_normal", F.col("label") == "normal.")
    parsed = with_parsed(df, FEATURES, keep=["conn_id", "split", "is_normal"])
    train = parsed.where(F.col("split") == "train")
    ranges, n = fit_ranges(train, FEATURES)
    scaled = persist(with_scaled(train, ranges, FEATURES))
    centres = fit_kmeans(scaled, 2, seed=42)
    det = Detector(None, ranges, (0, 1), tuple(centres), 2)
    fit = calibrate(scaled, det)
    return df, parsed, ranges, n, fit


def test_ranges_and_centres(fitted):
    _, _, ranges, n, fit = fitted
    assert n == 6 and ranges.lo == (0.0, 0.0, 7.0) and ranges.hi == (16.0, 0.0, 7.0)
    assert sorted(fit.detector.centres) == [(0.0625, 0.0, 0.5), (0.875, 0.0, 0.5)]


def test_sizes_cost_and_thresholds(fitted):
    _, _, _, _, fit = fitted
    by_centre = {c: cid for cid, c in zip(fit.detector.clusters, fit.detector.centres)}
    a, b = by_centre[(0.0625, 0.0, 0.5)], by_centre[(0.875, 0.0, 0.5)]
    assert fit.profile.n == {a: 3, b: 3}
    assert fit.wssse == 0.0390625
    assert fit.detector.thresholds[a] == 0.0625 and fit.detector.thresholds[b] == 0.125


def test_every_verdict(fitted):
    _, parsed, _, _, fit = fitted
    det = fit.detector
    by_centre = {c: cid for cid, c in zip(det.clusters, det.centres)}
    names = {"A": by_centre[(0.0625, 0.0, 0.5)], "B": by_centre[(0.875, 0.0, 0.5)], "tie": min(det.clusters)}
    scored = with_verdict(score_parsed(parsed.where(F.col("split") != "train"), det, FEATURES), det)
    got = {r["conn_id"]: r for r in scored.collect()}
    assert set(got) == set(EXPECTED)
    for cid, (centre, dist, flag) in EXPECTED.items():
        assert got[cid]["cluster"] == names[centre], cid
        assert got[cid]["distance"] == dist, cid
        assert got[cid]["flagged"] is flag, cid


def test_report(fitted):
    _, parsed, _, _, fit = fitted
    det = fit.detector
    scored = with_verdict(score_parsed(parsed.where(F.col("split") != "train"), det, FEATURES), det)
    totals = scored.agg(*held_out_aggs()).withColumn("wssse", F.lit(fit.wssse))
    rows = {(r["split"], r["is_normal"]): r for r in report_rows(totals, 2).collect()}
    assert [(rows[k]["total"], rows[k]["correct"], rows[k]["incorrect"], rows[k]["correct_pct"],
             rows[k]["incorrect_pct"]) for k in [("eval", True), ("eval", False), ("test", True), ("test", False)]] == [
        (3, 2, 1, 66, 33), (3, 2, 1, 66, 33), (2, 2, 0, 100, 0), (1, 1, 0, 100, 0)]
    assert all(r["k"] == 2 and r["wssse"] == 0.0390625 for r in rows.values())
