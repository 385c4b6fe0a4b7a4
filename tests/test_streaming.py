"""Streaming jobs equal their batch counterparts and survive restarts."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clusterwatch.operators.scoring import score_frame
from clusterwatch.sources.detector import load_detector
from clusterwatch.sources.tables import read_table
from clusterwatch.streaming import live


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """live_traffic split by arrival order into four parquet files in a landing folder."""
    folder = str(tmp_path_factory.mktemp("live") / "landing")
    traffic = read_table(spark, sf0001, "live_traffic")
    ordered = traffic.withColumn("_q", F.ntile(4).over(Window.orderBy("arrival_time", "event_id")))
    for q in range(1, 5):
        ordered.where(F.col("_q") == q).drop("_q").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={q}")
    files = []
    for q in range(1, 5):
        sub = f"{folder}/part={q}"
        files += [os.path.join(sub, f) for f in sorted(os.listdir(sub)) if f.endswith(".parquet")]
    flat = str(tmp_path_factory.mktemp("live") / "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat, f"{i:03d}.parquet"))
        os.utime(os.path.join(flat, f"{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return flat


def _batch(spark, sf0001, det, dedupe):
    traffic = read_table(spark, sf0001, "live_traffic")
    if dedupe:
        traffic = traffic.dropDuplicates(["event_id"])
    keep = ["event_id", "event_time", "arrival_time"]
    return score_frame(traffic, det, keep).select(*keep, "cluster", "distance", "flagged")


def test_live_stream_equals_batch_across_restart(spark, sf0001, landing, tmp_path):
    det = load_detector(spark, sf0001, 101)
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = live.score_live_stream(spark, landing, det, sink, ckpt, max_files_per_trigger=1, available_now=False)
    q.processAllAvailable()
    q.stop()
    # Restart from the same checkpoint: nothing is read twice, nothing is lost.
    q = live.score_live_stream(spark, landing, det, sink, ckpt)
    q.awaitTermination()
    got = spark.read.parquet(sink)
    want = _batch(spark, sf0001, det, dedupe=True)
    assert got.count() == got.select("event_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stateless_stream_keeps_repeats(spark, sf0001, landing, tmp_path):
    det = load_detector(spark, sf0001, 101)
    q = live.score_stream(spark, landing, det, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    want = _batch(spark, sf0001, det, dedupe=False).drop("event_time")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_totals_do_not_double_count(spark, sf0001, landing, tmp_path):
    det = load_detector(spark, sf0001, 101)
    sink, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    q = live.stream_verdict_totals(spark, landing, det, sink, ckpt, max_files_per_trigger=2, available_now=False)
    q.processAllAvailable()
    q.stop()
    q = live.stream_verdict_totals(spark, landing, det, sink, ckpt)
    q.awaitTermination()
    # A write that a crash cut off leaves files that nobody reads.
    os.makedirs(f"{sink}/batch=99/_temporary")
    with open(f"{sink}/batch=99/_temporary/part-0.parquet", "w") as file:
        file.write("unfinished")
    row, = live.current(spark, sink).collect()
    batch = _batch(spark, sf0001, det, dedupe=True)
    assert row["total"] == batch.count()
    assert row["flagged"] == batch.where("flagged").count()
    assert row["flagged"] + row["unflagged"] == row["total"]


def test_event_time_windows_survive_restart(spark, sf0001, landing, tmp_path):
    det = load_detector(spark, sf0001, 101)
    sink, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    q = live.stream_flag_rate_windows(spark, landing, det, sink, ckpt, max_files_per_trigger=1, available_now=False)
    q.processAllAvailable()
    q.stop()
    q = live.stream_flag_rate_windows(spark, landing, det, sink, ckpt)
    q.awaitTermination()
    got = {r["window_start"]: (r["events"], r["flagged"]) for r in live.current(spark, sink, "window_start").collect()}
    batch = _batch(spark, sf0001, det, dedupe=True).withColumn("h", F.date_trunc("hour", "event_time"))
    want = {r["h"]: (r["n"], r["f"]) for r in batch.groupBy("h").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("flagged").alias("f")).collect()}
    assert got == want
