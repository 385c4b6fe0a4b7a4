"""Rolling thresholds, drift and bursts against plain versions of them."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterwatch import jobs
from clusterwatch.operators import drift, rolling
from clusterwatch.operators.clustering import score_parsed
from clusterwatch.operators.features import PREFIX, training_rows
from clusterwatch.operators.scoring import score_frame
from clusterwatch.sources.detector import load_detector
from clusterwatch.sources.tables import read_table
from clusterwatch.streaming import bursts


def assert_in_bounds(threshold, members):
    n = len(members)
    assert sum(x < threshold for x in members) <= math.ceil(0.98 * n)
    assert sum(x <= threshold for x in members) >= math.floor(0.96 * n) and min(members) <= threshold <= max(members)


def test_rolling_thresholds_stay_within_their_ranks(spark, sf0001):
    det = load_detector(spark, sf0001, 101)
    rows = score_parsed(training_rows(read_table(spark, sf0001, "conn_records"), keep=["captured_at"]), det).select(
        F.to_date("captured_at"), "cluster", "distance").collect()
    got = jobs.rolling_thresholds(spark, sf0001).collect()
    assert {(r.day, r.cluster) for r in got} == {(day, c) for day, *_ in rows for c in det.clusters} and len(got) == len({r[0] for r in rows}) * 4
    for r in got:
        members = [x for day, c, x in rows if c == r.cluster and r.day - timedelta(days=6) <= day <= r.day]
        assert r.n == len(members) and (r.threshold is None) == (not members)
        if members:
            assert_in_bounds(r.threshold, members)


def test_thresholds_of_any_range_with_late_records(spark):
    rng = np.random.default_rng(4)
    rows = [(date(2026, 3, 1 + i % 9), int(c), float(x)) for i, (c, x) in enumerate(zip(rng.integers(0, 2, 60_000), rng.lognormal(size=60_000), strict=True))]
    table = spark.createDataFrame(rows, "day date, cluster int, distance double")
    late = F.xxhash64("distance") % 5 == 0  # summarised apart from the other records of its day
    summaries = rolling.day_summaries(table.where(~late)).unionByName(rolling.day_summaries(table.where(late))).cache()
    ranges = [(date(2026, 3, 1), date(2026, 3, 9)), (date(2026, 3, 4), date(2026, 3, 4)), (date(2026, 2, 1), date(2026, 3, 2)), (date(2025, 1, 1), date(2025, 1, 2))]
    got = rolling.range_thresholds(summaries, spark.createDataFrame(ranges, "first_day date, last_day date"), (0, 1, 2)).collect()
    assert len(got) == 12
    for r in got:
        members = [x for day, c, x in rows if c == r.cluster and r.first_day <= day <= r.last_day]
        assert r.n == len(members) and (r.threshold is None) == (not members)
        if members:
            assert_in_bounds(r.threshold, members)


def plain_distance(live, train):
    points = np.concatenate([live, train])
    share = lambda values: np.searchsorted(np.sort(values), points, "right") / len(values)
    return np.abs(share(live) - share(train)).max()


def test_drift_equals_a_plain_distance(spark, tmp_path):
    rng = np.random.default_rng(6)
    day = lambda i: date(2026, 3, 1 + i % 4)
    train = [(float(a), float(round(b, 1))) for a, b in rng.normal(size=(500, 2))]
    live = [(day(i), float(a), float(round(b + i % 4 / 2, 1))) for i, (a, b) in enumerate(rng.normal(size=(300, 2)))]
    live += [(day(0), None, math.nan), (day(1), math.inf, 0.0), (date(2026, 3, 9), None, 1.0)]
    columns = f"{PREFIX}a double, {PREFIX}b double"
    tables = spark.createDataFrame(train, columns), spark.createDataFrame(live, f"day date, {columns}")
    got = drift.daily_distances(*tables, str(tmp_path / "run"), ("a", "b")).collect()
    assert len(got) == 10
    for r in got:
        i = "ab".index(r.feature)
        values = [row[i + 1] for row in live if row[0] == r.day and row[i + 1] is not None and math.isfinite(row[i + 1])]
        assert (r.n_live, r.n_train) == (len(values), 500)
        assert r.distance == (pytest.approx(plain_distance(values, [row[i] for row in train])) if values else None)
    nothing = drift.daily_distances(tables[0].limit(0), tables[1], str(tmp_path / "empty"), ("a",)).collect()
    assert {(r.n_train, r.distance) for r in nothing} == {(0, None)} and len(nothing) == 5


def test_drift_of_live_traffic(spark, sf0001):
    got = jobs.drift_test(spark, sf0001).collect()
    assert len(got) == 38 * len({r.day for r in got}) and all(r.distance is None or 0 <= r.distance <= 1 for r in got)


def plain_bursts(events):
    found = []
    for service, at in sorted(events, key=lambda e: (e[0] is not None, e[0] or "", e[1])):
        if found and found[-1][0] == service and at - found[-1][2] < timedelta(minutes=30):
            found[-1] = (service, found[-1][1], at, found[-1][3] + 1)
        else:
            found.append((service, at, at, 1))
    return set(found)


def test_bursts_do_not_depend_on_arrival(spark, sf001, tmp_path):
    det, traffic = load_detector(spark, sf001, 101), read_table(spark, sf001, "live_traffic")
    flagged = score_frame(traffic.dropDuplicates(["event_id"]), det, ["service", "event_time"]).where("flagged").collect()
    want = plain_bursts([(r.service and r.service.strip(" ").lower(), r.event_time) for r in flagged])
    assert {tuple(r) for r in jobs.attack_bursts(spark, sf001).collect()} == want and any(n > 1 for *_, n in want)
    source, run = str(tmp_path / "source"), lambda: bursts.track_bursts(
        spark, str(tmp_path / "source"), det, str(tmp_path / "slots"), str(tmp_path / "checkpoint")).awaitTermination()
    for part in (1, 0, 2):  # out of order, with a restart after each
        traffic.where(F.pmod(F.xxhash64("event_id"), F.lit(3)) == part).write.mode("append").parquet(source)
        run()
    assert {tuple(r) for r in bursts.bursts(spark, str(tmp_path / "slots")).collect()} == want


def test_exactly_thirty_minutes_end_a_burst(spark, tmp_path):
    start = datetime(2026, 3, 2, 0, 10)
    micros = lambda minutes: int((start - datetime(1970, 1, 1) + timedelta(minutes=minutes)).total_seconds() * 10**6)
    times = [0, 29, 59, 88.9, 200]
    rows = [("a", micros(t) // (1800 * 10**6), micros(t), micros(t), 1) for t in times]
    spark.createDataFrame(rows, "service string, slot long, first long, last long, n long").write.parquet(str(tmp_path / "slots" / "batch=0"))
    assert sorted(r.n_events for r in bursts.bursts(spark, str(tmp_path / "slots")).collect()) == [1, 2, 2]
