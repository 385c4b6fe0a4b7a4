"""Accuracy of a detector on live traffic whose labels arrive later, or change.

Verdicts and labels are one stream, and a built-in aggregate keeps each event's verdict and newest label.
Each micro-batch stores the events that it changes in a folder of its own, and the
accuracy counts the newest state of every event.  State grows with the number of distinct events, and is kept on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.functions.splits import pct
from clusterwatch.operators.scoring import score_frame
from clusterwatch.schema import LABEL, NORMAL_LABEL
from clusterwatch.sources.detector import Detector
from clusterwatch.streaming.live import current, read_stream, store_changes


def track_accuracy(spark: SparkSession, traffic: str, labels: str, det: Detector, sink: str, checkpoint: str,
                   normal_label: str = NORMAL_LABEL, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Join verdicts on the events in ``traffic`` with ``labels`` as both arrive; read the result by :func:`accuracy`."""
    verdicts = score_frame(read_stream(spark, traffic, max_files_per_trigger), det, ["event_id"]).select(
        "event_id", "flagged", F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("boolean").alias("is_normal"))
    labelled = read_stream(spark, labels, max_files_per_trigger).select(
        "event_id", F.lit(None).cast("boolean").alias("flagged"), F.col("labelled_at").cast("timestamp").alias("at"),
        (F.col(LABEL) == normal_label).alias("is_normal"))
    # The newest label counts, even if it is null and so withdraws an earlier one.
    events = verdicts.unionByName(labelled).groupBy("event_id").agg(
        F.max("flagged").alias("flagged"), F.max_by(F.struct("is_normal"), "at").alias("newest"))
    return store_changes(events.select("event_id", "flagged", "newest.is_normal"), sink, checkpoint, available_now)


def accuracy(spark: SparkSession, sink: str) -> DataFrame:
    """Correct and incorrect verdicts on labelled events so far; always one row for each class."""
    events: DataFrame = current(spark, sink, "event_id").where("flagged is not null and is_normal is not null")
    sums = events.groupBy("is_normal").agg(F.count("*").alias("total"), F.count_if(F.col("flagged") != F.col("is_normal")).alias("correct"))
    total, correct = F.coalesce("total", F.lit(0)), F.coalesce("correct", F.lit(0))
    return spark.createDataFrame([(True,), (False,)], "is_normal boolean").join(sums, "is_normal", "left").select(
        "is_normal", total.alias("total"), correct.alias("correct"), (total - correct).alias("incorrect"),
        pct(correct, total).alias("correct_pct"), pct(total - correct, total).alias("incorrect_pct"))
