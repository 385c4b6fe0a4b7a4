"""Checks that fail as a whole, splits that don't depend on partitions, and streams whose files land out of order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clusterwatch.operators import features, profiles, scoring, splits
from clusterwatch.schema import LABEL
from clusterwatch.sources.detector import load_detector
from clusterwatch.sources.tables import read_table
from clusterwatch.streaming import live


def test_one_bad_training_cell_fails_every_read(spark, sf0001):
    records = read_table(spark, sf0001, "conn_records")
    with pytest.raises(ValueError, match="feature column '.+' holds"):
        features.coerce_strict(records)
    clean = records.join(features.training_rows(records).select("conn_id"), "conn_id", "left_semi")
    assert features.coerce_strict(clean).count() == clean.count() > 0


def test_skewness_correction_of_billions(spark):
    n = 4_000_000_000
    got = spark.range(1).select(profiles.skewness_correction(F.lit(n).cast("bigint"))).first()[0]
    assert got == pytest.approx(1 + 1.5 / n, abs=1e-12)


def test_keyless_split_ignores_partitioning(spark, sf0001, tmp_path):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    parts = []
    try:
        for size in ("128m", "40k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            out = str(tmp_path / size)
            splits.keyless_split(read_table(spark, sf0001, "lineitem"), out)
            parts.append(sorted(map(str, spark.read.parquet(out).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts[0] == parts[1]


def test_an_infinite_cell_leaves_the_days_mean_finite(spark, sf0001):
    records = read_table(spark, sf0001, "conn_records").where(F.col(LABEL) == "normal.").limit(200)
    first = records.agg(F.min("conn_id")).first()[0]
    spoiled = records.withColumn("duration", F.when(F.col("conn_id") == first, "inf").otherwise(F.col("duration")))
    days = scoring.drift_by_day(spoiled, load_detector(spark, sf0001, 101)).collect()
    assert sum(r.n_not_finite for r in days) >= 1
    assert all(r.mean_distance is None or r.mean_distance < float("inf") for r in days)


def test_files_that_land_out_of_order_lose_no_event(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "live_traffic")
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    det = load_detector(spark, sf0001, 101)
    bounds = table.agg(F.percentile_approx("event_id", [0.2, 0.4, 0.6, 0.8])).first()[0]
    edges = [-1, *bounds, 1 << 62]
    for step, i in enumerate((4, 2, 3, 1, 0)):  # the oldest lands last; the stream is restarted for each file
        part = table.where((F.col("event_id") > edges[i]) & (F.col("event_id") <= edges[i + 1]))
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        name = next(f for f in os.listdir(tmp_path / f"part{i}") if f.endswith(".parquet"))
        os.rename(tmp_path / f"part{i}" / name, os.path.join(landing, f"{step}.parquet"))
        live.score_live_stream(spark, landing, det, sink, checkpoint).awaitTermination()
    got = [r[0] for r in spark.read.parquet(sink).select("event_id").collect()]
    assert sorted(got) == sorted(r[0] for r in table.select("event_id").distinct().collect())
