"""Streaming scoring of live traffic and of newly landed capture lines.

Each job loads its detector once when it starts (three small tables), so
scoring a micro-batch is a narrow projection.  Output goes to a file sink with a checkpoint folder: Spark's
file sink commits each micro-batch exactly once, so a stop and restart
resumes where the checkpoint left off, without loss or duplicates.

Repeated deliveries are dropped by id, whatever order files land in.  No id is
ever forgotten, so the state grows with the number of distinct ids; RocksDB keeps
it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.functions.splits import pct
from clusterwatch.operators.scoring import score_frame
from clusterwatch.schema import LABEL, NUMERIC_FEATURES
from clusterwatch.sources.detector import Detector
from clusterwatch.sources.landing import classify, landed_table
from clusterwatch.sources.tables import stream_path


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet folder (or single parquet file) as a stream, with the schema of what is there now."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool, output_mode: str = "append",
           fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode(output_mode).partitionBy(*partition_by)
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def store_changes(rows: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Store the aggregates that each micro-batch changes in a folder of its own, which a repeated batch writes again.

    Earlier folders stay, so a crash during a write leaves the state before it.
    """
    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={number}")

    writer = rows.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current(spark: SparkSession, sink: str, *keys: str) -> DataFrame:
    """The newest row for each value of ``keys`` among the changes stored in ``sink``; without keys, the newest row."""
    changes = spark.read.parquet(sink)
    newest = F.max_by(F.struct(*[c for c in changes.columns if c != "batch"]), "batch")
    return changes.groupBy(*keys).agg(newest.alias("newest")).where("newest is not null").select("newest.*")


def score_events(stream: DataFrame, det: Detector, dedupe: bool) -> DataFrame:
    """Score live events: cluster, distance and flag per event (one per event when ``dedupe``)."""
    if dedupe:
        stream = stream.dropDuplicates(["event_id"])
    keep = ["event_id", "event_time", "arrival_time"]
    return score_frame(stream, det, keep, NUMERIC_FEATURES).select(
        *keep, "cluster", "distance", "flagged")


def score_stream(spark: SparkSession, source: str, det: Detector, sink: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stateless scoring of every delivered row; repeats give repeated verdicts."""
    scored = score_events(read_stream(spark, source, max_files_per_trigger), det, dedupe=False)
    return _start(scored.select("event_id", "arrival_time", "cluster", "distance", "flagged"),
                  sink, checkpoint, available_now)


def score_live_stream(spark: SparkSession, source: str, det: Detector, sink: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One verdict per distinct event, exactly once across stops and restarts."""
    scored = score_events(read_stream(spark, source, max_files_per_trigger), det, dedupe=True)
    return _start(scored, sink, checkpoint, available_now)


def stream_verdict_totals(spark: SparkSession, source: str, det: Detector, sink: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running totals of flagged and unflagged distinct events.

    The counts live in checkpointed streaming state; every micro-batch stores the
    new totals.  Read them by :func:`current`.
    """
    scored = score_events(read_stream(spark, source, max_files_per_trigger), det, dedupe=True)
    totals = scored.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("flagged")).alias("flagged"))
    totals = totals.select(
        F.col("total").cast("bigint").alias("total"), F.col("flagged").cast("bigint").alias("flagged"),
        (F.col("total") - F.col("flagged")).cast("bigint").alias("unflagged"),
        pct(F.col("flagged"), F.col("total")).alias("flagged_pct"),
        pct(F.col("total") - F.col("flagged"), F.col("total")).alias("unflagged_pct"))

    return store_changes(totals, sink, checkpoint, available_now)


def stream_flag_rate_windows(spark: SparkSession, source: str, det: Detector, sink: str, checkpoint: str,
                             window: str = "1 hour",
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Flagged share of distinct live events per event-time window.

    An event counts in the window in which it happened, however late it arrives.
    The state is one row per window and one per event id, and every micro-batch
    stores the windows that changed.  Read them by :func:`current`, keyed by ``window_start``.
    """
    raw = read_stream(spark, source, max_files_per_trigger)
    stream = (raw.withColumn("_event", F.col("event_time").cast("timestamp"))
              .dropDuplicates(["event_id"]))
    scored = score_frame(stream, det, ["_event"])
    counts = scored.groupBy(F.window("_event", window).alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("flagged")).alias("flagged"))
    counts = counts.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        F.col("events").cast("bigint").alias("events"), F.col("flagged").cast("bigint").alias("flagged"),
        pct(F.col("flagged"), F.col("events")).alias("flagged_pct"))

    return store_changes(counts, sink, checkpoint, available_now)


def score_landing_files(spark: SparkSession, source: str, det: Detector, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse, validate and score newly landed lines.

    The one output table is partitioned by ``status``: ``accepted`` lines have a
    verdict, ``quarantined`` ones their text and number of fields.
    """
    lines = classify(read_stream(spark, source, max_files_per_trigger).dropDuplicates(["line_id"]))
    scored = score_frame(landed_table(lines), det, ["line_id", "file_name", "line_no", LABEL, "n_fields", "line", "status"])
    verdict = [F.when(F.col("status") == "accepted", F.col(name)).alias(name) for name in ("cluster", "distance", "flagged")]
    return _start(scored.select("line_id", "file_name", "line_no", LABEL, *verdict, "n_fields", "line", "status"),
                  sink, checkpoint, available_now, partition_by=("status",))
