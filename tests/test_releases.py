"""Streaming scores while detectors are released."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from clusterwatch import jobs
from clusterwatch.operators.scoring import score_frame
from clusterwatch.sources.detector import load_detector
from clusterwatch.sources.tables import read_table
from clusterwatch.streaming import releases

MIDDLE = datetime(2026, 3, 16)


def batch_verdicts(spark, folder, model, condition):
    events = read_table(spark, folder, "live_traffic").dropDuplicates(["event_id"]).where(condition)
    scored = score_frame(events, load_detector(spark, folder, model), ["event_id"])
    return {(r.event_id, model, r.cluster, r.distance, r.flagged) for r in scored.collect()}


def test_verdicts_equal_those_of_each_model_alone(spark, sf0001):
    got = jobs.live_model_refresh(spark, sf0001).collect()
    want = (batch_verdicts(spark, sf0001, 101, "arrival_time < '2026-03-16'") | batch_verdicts(spark, sf0001, 102, "arrival_time >= '2026-03-16'"))
    assert {(r.event_id, r.model_id, r.cluster, r.distance, r.flagged) for r in got} == want and len(got) == len(want)
    assert {r.model_id for r in got} == {101, 102} and all((r.arrival_time >= MIDDLE) == (r.model_id == 102) for r in got)


def test_release_while_the_stream_runs(spark, sf0001, tmp_path):
    events, source = read_table(spark, sf0001, "live_traffic"), str(tmp_path / "source")
    table, sink, checkpoint = (str(tmp_path / name) for name in ("releases", "verdicts", "checkpoint"))
    late = F.col("arrival_time") >= F.lit(str(MIDDLE)).cast("timestamp_ntz")
    releases.release(spark, [(101, datetime.min)], table)
    events.where(~late).write.parquet(source)
    start = lambda now: releases.score_with_releases(spark, source, sf0001, table, sink, checkpoint, available_now=now)
    query = start(False)
    try:
        query.processAllAvailable()
        before = {tuple(r) for r in releases.verdicts(spark, sink).collect()}
        releases.release(spark, [(102, MIDDLE)], table)
        events.where(late).limit(100).write.mode("append").parquet(source)
        query.processAllAvailable()
    finally:
        query.stop()
    events.where(late).write.mode("append").parquet(source)  # repeats some events
    start(True).awaitTermination()
    got = releases.verdicts(spark, sink).collect()
    assert before and before < {tuple(r) for r in got} and {r.model_id for r in got} == {101, 102}
    assert sorted(map(tuple, got)) == sorted(map(tuple, jobs.live_model_refresh(spark, sf0001).collect()))


def test_order_of_releases(spark, sf0001):
    events = read_table(spark, sf0001, "live_traffic").limit(50)
    detector = lambda model: load_detector(spark, sf0001, 101)
    models = lambda *known: {r.model_id for r in releases.score_released(events, known, detector).collect()}
    assert models((7, datetime(2000, 1, 1)), (5, datetime(2000, 1, 1)), (3, datetime(1999, 1, 1)), (9, datetime(2100, 1, 1))) == {7}
    assert models((9, datetime(2100, 1, 1))) == models() == set()
