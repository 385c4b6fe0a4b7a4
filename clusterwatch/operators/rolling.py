"""Distance thresholds for any range of days, from stored summaries instead of records.

A summary is a quantile sketch of bounded size per day and cluster.  Sketches merge, so the threshold of a range of days
comes from their summaries alone, and records that arrive late only add another summary of their day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterwatch.schema import THRESHOLD_PERCENTILE

SKETCH_SIZE = 2000  # ranks are then off by about 0.2 % of the members


def day_summaries(distances: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``day``, ``cluster``, ``n`` and ``sketch`` of the member distances (``day``, ``cluster``, ``distance``)."""
    members = distances.groupBy("day", "cluster")
    return members.agg(F.count("*").alias("n"), F.kll_sketch_agg_double("distance", size).alias("sketch"))


def range_thresholds(summaries: DataFrame, ranges: DataFrame, clusters: Sequence[int], p: float = THRESHOLD_PERCENTILE) -> DataFrame:
    """``n`` and ``threshold``, about the ``p``-th percentile, of every cluster for each of ``ranges`` (``first_day``, ``last_day``).

    A range without members of a cluster has a null threshold.  The threshold is always a member's distance.
    """
    wanted = ranges.select("first_day", "last_day").distinct()
    # Ranges are listed by day, so that days and ranges meet in an equal join.
    days = wanted.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    found = days.join(summaries, "day").groupBy("first_day", "last_day", "cluster").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    cells = wanted.select("*", F.explode(F.array(*[F.lit(int(c)) for c in clusters])).alias("cluster"))
    return cells.join(found, ["first_day", "last_day", "cluster"], "left").select(
        "first_day", "last_day", "cluster", F.coalesce("n", F.lit(0)).alias("n"),
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100))).alias("threshold"))


def rolling_thresholds(summaries: DataFrame, clusters: Sequence[int], days: int = 7, p: float = THRESHOLD_PERCENTILE) -> DataFrame:
    """:func:`range_thresholds` of the ``days`` that end with each day that has a summary."""
    ends = summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))
    return range_thresholds(summaries, ends, clusters, p).select(F.col("last_day").alias("day"), "cluster", "n", "threshold")
