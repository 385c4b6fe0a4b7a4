"""Bursts of flagged events per service, from a stream whose events may arrive in any order.

Time is cut into slots as long as the quiet time that ends a burst.  Flagged events of one slot always belong
together, so the stream only keeps the first time, last time and number of events per service and slot.
Neighbouring slots join into bursts when the result is read, so an event that arrives late can extend a burst or
join two, and no event is ever too late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.functions.rows import rows_where
from clusterwatch.operators.scoring import score_frame
from clusterwatch.sources.detector import Detector
from clusterwatch.streaming.live import current, read_stream, store_changes

QUIET = timedelta(minutes=30)


def track_bursts(spark: SparkSession, source: str, det: Detector, sink: str, checkpoint: str, quiet: timedelta = QUIET,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the flagged events per service and slot up to date in ``sink``; read the bursts by :func:`bursts`."""
    events = read_stream(spark, source, max_files_per_trigger).dropDuplicates(["event_id"])
    flagged = rows_where(score_frame(events, det, ["service", "event_time"]), F.col("flagged"))
    at = F.unix_micros(F.col("event_time").cast("timestamp"))
    slots = flagged.select(F.lower(F.trim("service")).alias("service"), at.alias("at")).groupBy(
        "service", F.floor(F.col("at") / (quiet // timedelta(microseconds=1))).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    return store_changes(slots, sink, checkpoint, available_now)


def bursts(spark: SparkSession, sink: str, quiet: timedelta = QUIET) -> DataFrame:
    """``service``, ``first_time``, ``last_time`` and ``n_events`` of every burst so far.

    A burst ends when its service has no flagged event for ``quiet`` or longer.  Null is a service of its own.
    """
    by_time = Window.partitionBy("service").orderBy("first")
    slots = current(spark, sink, "service", "slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= quiet // timedelta(microseconds=1), F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("burst", F.sum("begins").over(by_time))
    time = lambda micros: F.timestamp_micros(micros).cast("timestamp_ntz")
    return numbered.groupBy("service", "burst").agg(
        time(F.min("first")).alias("first_time"), time(F.max("last")).alias("last_time"), F.sum("n").alias("n_events")).drop("burst")
