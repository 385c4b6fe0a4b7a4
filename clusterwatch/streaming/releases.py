"""Scoring of live traffic while newer detectors are released.

Releases are rows (``model_id``, ``released_at``) of a table.  Every micro-batch reads it anew, so a
release takes effect without a restart: an event belongs to the model released last at or before
its arrival, whenever it is processed.  A release is to be stored after all tables of its model, and before events that arrive
after it are scored; verdicts given earlier stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import lru_cache, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clusterwatch.operators.scoring import score_frame
from clusterwatch.sources.detector import Detector, bounded_collect, load_detector
from clusterwatch.streaming.live import read_stream

RELEASES = "model_id bigint, released_at timestamp_ntz"
VERDICTS = "event_id bigint, arrival_time timestamp_ntz, model_id bigint, cluster int, distance double, flagged boolean"


def release(spark: SparkSession, models: Sequence[tuple[int, datetime]], path: str) -> None:
    """Add models and the times from which they apply to the table of releases at ``path``."""
    spark.createDataFrame(list(models), RELEASES).coalesce(1).write.mode("append").parquet(path)


def score_released(events: DataFrame, releases: Sequence[tuple[int, datetime]], detector: Callable[[int], Detector]) -> DataFrame:
    """Each of ``events`` scored by the model that applied when it arrived; those from before the first release are left out.

    Of models released at the same time, the one with the highest id applies.
    """
    arrival, parts = F.col("arrival_time").cast("timestamp_ntz"), []
    ordered = sorted(((at, model) for model, at in releases))
    for (at, model), (end, _) in pairwise([*ordered, (None, None)]):
        if at == end:
            continue
        since = F.lit(at.isoformat(" ")).cast("timestamp_ntz")
        rows = events.where((arrival >= since) if end is None else (arrival >= since) & (arrival < F.lit(end.isoformat(" ")).cast("timestamp_ntz")))
        scored = score_frame(rows, detector(model), ["event_id", "arrival_time"])
        parts.append(scored.select("event_id", arrival.alias("arrival_time"), F.lit(model).cast("bigint").alias("model_id"),
                                   "cluster", "distance", "flagged"))
    return reduce(DataFrame.unionByName, parts) if parts else events.sparkSession.createDataFrame([], VERDICTS)


def score_with_releases(spark: SparkSession, source: str, models: str, releases: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One verdict per distinct event, by the releases in the table ``releases`` of detectors stored in the folder ``models``.

    Each micro-batch appends a folder of its own to ``sink``, which a repeated batch writes again; read them by :func:`verdicts`.
    """
    detector = lru_cache(maxsize=None)(lambda model: load_detector(spark, models, model))  # a released model never changes

    def score(batch: DataFrame, number: int) -> None:
        known = [tuple(row) for row in bounded_collect(spark.read.schema(RELEASES).parquet(releases).distinct(), "releases")]
        batch.persist()  # read once for every release
        try:
            score_released(batch, known, detector).write.mode("overwrite").parquet(f"{sink}/batch={number}")
        finally:
            batch.unpersist()

    events = read_stream(spark, source, max_files_per_trigger).dropDuplicates(["event_id"])
    writer = events.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def verdicts(spark: SparkSession, sink: str) -> DataFrame:
    """All verdicts so far."""
    return spark.read.schema(VERDICTS).parquet(sink).drop("batch")
