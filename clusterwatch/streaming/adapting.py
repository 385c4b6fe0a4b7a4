"""Centres that follow live traffic from day to day, so that slow change raises no alarms.

Each micro-batch stores its events by day.  A day is over when an event of a later day has arrived; its normal
traffic then moves the centres, which are stored with their weights.  A restart
goes on from the newest stored day.  Events are expected in the order of their arrival: one that comes after
its day was closed no longer moves a centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.functions.nearest import beyond, nearest
from clusterwatch.operators.features import is_valid, scaled_cols, with_parsed
from clusterwatch.sources.detector import Detector
from clusterwatch.streaming.live import read_stream

FADING = 0.9  # share of a centre's weight that is left after a day
CENTRES = "cluster int, center array<double>, weight double, n_events bigint, day date"
_START = date(1900, 1, 1)  # before any traffic: the detector as it was trained


def _store(spark: SparkSession, rows: list[tuple], day: date, sink: str) -> None:
    """Write a day's centres as one file, so that a day is there as a whole or not at all."""
    frame = spark.createDataFrame(rows, CENTRES.removesuffix(", day date"))
    frame.coalesce(1).write.mode("overwrite").parquet(f"{sink}/centres/day={day.isoformat()}")


def moved(events: DataFrame, centres: list[tuple], det: Detector, fading: float = FADING) -> list[tuple]:
    """``centres`` (cluster, center, weight, events) after a day's ``events`` (``features``, null if a cell was bad).

    Events farther from their nearest centre than its cluster's threshold are left out.
    """
    found = nearest(F.col("features"), [c[0] for c in centres], [c[1] for c in centres])
    placed = events.where("features is not null").withColumn("found", found).select("features", "found.*")
    usual = F.when(~beyond(F.sqrt("sq"), det.threshold(F.col("cluster"))), F.col("cluster"))
    sums = [F.sum(F.col("features")[i]) for i in range(len(centres[0][1]))]
    days = {row[0]: row[1:] for row in placed.groupBy(usual.alias("usual")).agg(F.count("*"), *sums).collect()}
    after = []
    for cluster, centre, weight, _ in centres:
        n, *total = days.get(cluster, (0, *[0.0] * len(centre)))
        old = fading * weight
        after.append((cluster, [(old * x + more) / (old + n) for x, more in zip(centre, total, strict=True)] if n else list(centre),
                      old + n, n))
    return after


def _open_days(spark: SparkSession, sink: str, det: Detector, fading: float, last: bool) -> Iterator[tuple[date, list[tuple]]]:
    """The centres after each day that isn't stored yet, in order; the ``last`` day only if asked for."""
    stored = spark.read.schema(CENTRES).parquet(f"{sink}/centres")
    closed = stored.agg(F.max("day")).first()[0]
    centres = sorted(tuple(row)[:4] for row in stored.where(F.col("day") == F.lit(closed)).collect())
    events = spark.read.schema("features array<double>, day date").parquet(f"{sink}/events").where(F.col("day") > F.lit(closed))
    days = sorted(row.day for row in events.select("day").distinct().collect())
    for day in days if last else days[:-1]:
        centres = moved(events.where(F.col("day") == F.lit(day)), centres, det, fading)
        yield day, centres


def follow_traffic(spark: SparkSession, source: str, det: Detector, sink: str, checkpoint: str, fading: float = FADING,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Move the centres of ``det`` with the distinct events of a stream; read them by :func:`centres_by_day`."""
    members = [(c, list(centre), float(det.n_members.get(c, 0)), 0) for c, centre in zip(det.clusters, det.centres, strict=True)]
    _store(spark, members, _START, sink)

    def store(batch: DataFrame, number: int) -> None:
        parsed = with_parsed(batch.withColumn("day", F.col("arrival_time").cast("timestamp_ntz").cast("date")), keep=["day"])
        rows = parsed.select("day", F.when(is_valid(), F.array(*scaled_cols(det.ranges))).alias("features"))
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{sink}/events/batch={number}")
        for day, centres in _open_days(spark, sink, det, fading, last=False):
            _store(spark, centres, day, sink)

    events = read_stream(spark, source, max_files_per_trigger).dropDuplicates(["event_id"])
    writer = events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def centres_by_day(spark: SparkSession, sink: str, det: Detector, fading: float = FADING) -> DataFrame:
    """Each cluster's centre, weight and events after each day with events, the last day as far as it has come."""
    now = [(*row, day) for day, centres in _open_days(spark, sink, det, fading, last=True) for row in centres]
    stored = spark.read.schema(CENTRES).parquet(f"{sink}/centres").where(F.col("day") > F.lit(_START))
    return stored.unionByName(spark.createDataFrame(now, CENTRES)).select("day", "cluster", "center", "weight", "n_events")
