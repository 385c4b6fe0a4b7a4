"""Sweeps, back-tests and explanations, each against what must follow from its input."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clusterwatch import jobs
from clusterwatch.operators import features, scoring
from clusterwatch.operators.scoring import score_frame
from clusterwatch.plans import experiment, results
from clusterwatch.schema import LABEL, NUMERIC_FEATURES
from clusterwatch.sources.detector import load_detector
from clusterwatch.sources.tables import read_table
from clusterwatch.streaming.accuracy import accuracy, track_accuracy


@pytest.fixture(scope="module")
def records(spark, sf0001):
    return read_table(spark, sf0001, "conn_records")


def test_sweep_reports_every_k(spark, records, tmp_path):
    rows = experiment.k_sweep(records, str(tmp_path), ks=(2, 5)).collect()
    n = features.training_rows(records).count()
    assert [(r.k, r.n_train) for r in rows] == [(2, n), (5, n)]
    assert all(1 <= r.n_centers <= r.k for r in rows) and rows[0].wssse > rows[1].wssse > 0


def test_sweep_label_counts_cover_every_matching_record(spark, records, sf0001, tmp_path):
    vocab = read_table(spark, sf0001, "label_vocab")
    found = experiment.sweep_label_counts(records, vocab, str(tmp_path), ks=(2, 3))
    sums = {(r.k, r.pos): r.n for r in found.groupBy("k", "pos").agg(F.sum("n").alias("n")).collect()}
    all_cells_numbers = ~F.exists(F.array(*[F.col(f) for f in NUMERIC_FEATURES]), lambda c: F.lower(F.trim(c)) == "nan")
    usable = records.where(F.coalesce(all_cells_numbers, F.lit(True)))
    want = {r["pos"]: r["n"] for r in jobs.profiles.label_counts(usable, vocab).collect()}
    assert sums == {(k, pos): n for k in (2, 3) for pos, n in want.items()}


def test_explanations_name_the_largest_parts(spark, records, sf0001):
    det = load_detector(spark, sf0001, 101)
    found = {}
    for r in scoring.explain_anomalies(records, det).collect():
        found.setdefault(r.conn_id, []).append(r)
    flagged = {r.conn_id: r for r in scoring.score_connections(records, det).where("flagged").collect()}
    scaled = {r.conn_id: r.features for r in features.minmax_scale(records, det.ranges).collect() if r.conn_id in flagged}
    assert set(found) == set(flagged)
    for conn_id, rows in found.items():
        rows.sort(key=lambda r: r["rank"])
        centre = det.centres[det.clusters.index(flagged[conn_id].cluster)]
        parts = [(-(x - c) * (x - c), i) for i, (x, c) in enumerate(zip(scaled[conn_id], centre, strict=True))]
        assert [r.feature for r in rows] == [NUMERIC_FEATURES[i] for _, i in sorted(parts)[:3]]
        assert sum(r.share or 0 for r in rows) <= 1 + 1e-9


def test_seen_and_unseen_records_add_up(spark, records, sf0001, tmp_path):
    det = load_detector(spark, sf0001, 101, with_thresholds=False)
    apart = experiment.unseen_accuracy(records, det, str(tmp_path / "a")).collect()
    whole = experiment.refit_and_evaluate(records, det, str(tmp_path / "b")).collect()
    assert len(apart) == 8
    for r in whole:
        cells = [a for a in apart if (a.split, a.is_normal) == (r.split, r.is_normal)]
        assert (sum(a.total for a in cells), sum(a.correct for a in cells)) == (r.total, r.correct)
    values = lambda row: tuple(x + 0.0 for x in row.features)
    parsed = {r.conn_id: values(r) for r in features.coerce_lenient(records).collect()}
    known = {parsed[r.conn_id] for r in features.training_rows(records).select("conn_id").collect()}
    held = [r.conn_id for r in scoring.held_out(records).select("conn_id").collect()]
    assert sum(a.total for a in apart if a.seen) == sum(parsed[i] in known for i in held)


def test_features_are_compared_without_a_join(spark, records, sf0001, tmp_path):
    det = load_detector(spark, sf0001, 101, with_thresholds=False)
    plan = experiment.unseen_accuracy(records, det, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "values" in line]


def test_backtest_trains_on_earlier_weeks_only(spark, records, tmp_path):
    rows = experiment.weekly_backtest(records, str(tmp_path), k=2).orderBy("week_start").collect()
    assert rows and len(rows) % 2 == 0
    for r in rows:
        assert r.week_start.weekday() == 0 and r.correct + r.incorrect == r.total
        before = records.where((F.col("captured_at") < F.lit(str(r.week_start))) & (F.col(LABEL) == "normal."))
        valid = features.with_parsed(before, keep=["conn_id"]).where(features.is_valid())
        assert r.n_train == valid.count()


def test_vectors_hold_the_lenient_values(records):
    vectors = {r.conn_id: r.vector.toArray().tolist() for r in features.assemble_vectors(records).limit(500).collect()}
    values = {r.conn_id: r.features for r in features.coerce_lenient(records).collect()}
    assert all(str(vectors[i]) == str([float(x) for x in values[i]]) for i in vectors)


def test_results_are_stored_and_replaced(spark, records, sf0001, tmp_path):
    det, vocab = load_detector(spark, sf0001, 101), read_table(spark, sf0001, "label_vocab")
    for part in (records.limit(300), records):
        results.write_results(part, det, vocab, str(tmp_path))
    for name in results.RESULT_TABLES:
        stored = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        rounded = lambda df: sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())
        assert rounded(stored) == rounded(getattr(jobs, name)(spark, sf0001)), name


def test_live_accuracy_follows_late_and_changed_labels(spark, sf0001, tmp_path):
    det = load_detector(spark, sf0001, 101)
    tables = {name: read_table(spark, sf0001, name) for name in ("live_traffic", "live_labels")}
    for name, table in tables.items():
        os.makedirs(tmp_path / name)
        for step, i in enumerate((2, 0, 1)):  # files land out of order; the stream is restarted after the first
            part = str(tmp_path / f"{name}{i}")
            order = "arrival_time" if name == "live_traffic" else "labelled_at"
            table.withColumn("q", F.ntile(3).over(Window.orderBy(order))).where(F.col("q") == i + 1).drop("q").coalesce(1).write.parquet(part)
            file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
            os.rename(os.path.join(part, file), tmp_path / f"{name}-{step}.parquet")
    for steps in ((0,), (1, 2)):
        for name in tables:
            for step in steps:
                os.rename(tmp_path / f"{name}-{step}.parquet", tmp_path / name / f"{step}.parquet")
        track_accuracy(spark, *[str(tmp_path / name) for name in tables], det, str(tmp_path / "moves"),
                       str(tmp_path / "checkpoint"), max_files_per_trigger=1).awaitTermination()
    latest = tables["live_labels"].groupBy("event_id").agg(F.max(F.struct("labelled_at", LABEL))[LABEL].alias(LABEL))
    verdicts = score_frame(tables["live_traffic"].dropDuplicates(["event_id"]), det, ["event_id"])
    want = {True: [0, 0], False: [0, 0]}
    for r in verdicts.join(latest.where("label is not null"), "event_id").collect():
        want[r.label == "normal."][0] += 1
        want[r.label == "normal."][1] += r.flagged != (r.label == "normal.")
    assert {r.is_normal: [r.total, r.correct] for r in accuracy(spark, str(tmp_path / "moves")).collect()} == want
