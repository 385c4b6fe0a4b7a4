"""Centres that follow live traffic against a plain loop over days and events."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterwatch.operators.features import is_valid, scaled_cols, with_parsed
from clusterwatch.sources.detector import load_detector
from clusterwatch.sources.tables import read_table
from clusterwatch.streaming import adapting


def plain(events, det):
    parsed = with_parsed(events.dropDuplicates(["event_id"]), keep=["arrival_time"])
    days = defaultdict(list)
    for at, valid, features in parsed.select("arrival_time", is_valid(), F.array(*scaled_cols(det.ranges))).collect():
        days[at.date()] += [np.array(features)] if valid else []
    centres, weights, out = np.array(det.centres), np.array([float(det.n_members[c]) for c in det.clusters]), {}
    for day in sorted(days):
        members = defaultdict(list)
        for x in days[day]:
            apart = np.sqrt(((centres - x) ** 2).sum(1))
            limit = det.thresholds[det.clusters[apart.argmin()]]
            if limit is None or apart.min() <= limit:
                members[int(apart.argmin())].append(x)
        for i, rows in members.items():
            centres[i] = (0.9 * weights[i] * centres[i] + np.sum(rows, 0)) / (0.9 * weights[i] + len(rows))
        weights = 0.9 * weights + [len(members[i]) for i in range(len(centres))]
        out |= {(day, c): (centres[i].copy(), weights[i], len(members[i])) for i, c in enumerate(det.clusters)}
    return out


def same(rows, want):
    assert len(rows) == len(want) and {(r.day, r.cluster) for r in rows} == want.keys()
    for r in rows:
        centre, weight, n = want[r.day, r.cluster]
        assert r.center == pytest.approx(centre.tolist()) and r.weight == pytest.approx(weight) and r.n_events == n


def test_centres_after_restarts(spark, sf0001, tmp_path):
    det, source, sink = load_detector(spark, sf0001, 101), str(tmp_path / "source"), str(tmp_path / "sink")
    day = F.col("arrival_time").cast("date")
    events = read_table(spark, sf0001, "live_traffic")
    first = [r[0] for r in events.select(day).distinct().orderBy(day).limit(4).collect()]
    events = events.where(day <= F.lit(first[-1])).persist()
    middle = F.lit(f"{first[2]} 12:00:00").cast("timestamp_ntz")  # the second run begins within a day
    for part in (events.where(F.col("arrival_time") < middle), events.where(F.col("arrival_time") >= middle)):
        part.write.mode("append").parquet(source)
        adapting.follow_traffic(spark, source, det, sink, str(tmp_path / "checkpoint")).awaitTermination()
        got = adapting.centres_by_day(spark, sink, det).collect()
        same(got, plain(spark.read.parquet(source), det))
    assert sum(r.n_events for r in got) > 0
