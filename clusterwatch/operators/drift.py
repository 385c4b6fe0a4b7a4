"""How far the daily values of each feature have moved from the training data.

The Kolmogorov-Smirnov distance of two samples is the largest difference between the shares of values up to any x.  Equal values
are counted first; the distinct ones are then ordered over all partitions, and running counts are carried from one partition
to the next, so that no feature has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterwatch.functions.cells import is_finite
from clusterwatch.operators.features import PREFIX
from clusterwatch.schema import NUMERIC_FEATURES
from clusterwatch.sources.tables import write_table


def latest_labels(labels: DataFrame) -> DataFrame:
    """``event_id`` and ``label`` as last given; null if it was withdrawn."""
    return labels.groupBy("event_id").agg(F.max_by(F.struct("label"), "labelled_at").alias("last")).select("event_id", "last.label")


def daily_distances(train: DataFrame, live: DataFrame, out_dir: str, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """``n_live``, ``n_train`` and ``distance`` for every day and feature.

    Both tables hold parsed values, ``live`` also a ``day``.  Bad and non-finite live cells are left out for their feature
    only.  Without values on either side the distance is null.
    """
    spark = train.sparkSession
    cells = F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(PREFIX + name).alias("value")) for name in features]))
    both = train.select(F.lit(None).cast("date").alias("day"), cells).unionByName(live.select("day", cells))
    counts = both.where(is_finite(F.col("value"))).groupBy("feature", "value", "day").agg(F.count("*").alias("n"))
    ordered = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
    values = spark.read.parquet(write_table(ordered, f"{out_dir}/values.parquet"))

    # Counts up to each value: those of earlier partitions, and those of its own up to there.
    sums = values.groupBy("feature", "day", "part").agg(F.sum("n").alias("n"))
    before = Window.partitionBy("feature", "day").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select("feature", "day", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    trained = sums.where("day is null").groupBy("feature").agg(
        F.sum("n").alias("n_train"), F.collect_list(F.struct("part", "n")).alias("parts"))  # a few numbers a partition
    totals = sums.groupBy("feature", "day").agg(F.sum("n").alias("total"))

    up_to = Window.partitionBy("part", "feature").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    of_day = Window.partitionBy("part", "feature", "day").orderBy("value")
    training = F.when(F.col("day").isNull(), F.col("n")).otherwise(0)
    counted = values.select("*", F.sum(training).over(up_to).alias("train_to"), F.sum("n").over(of_day).alias("live_to"),
                            F.sum(training).over(Window.partitionBy("part", "feature", "value")).alias("train_at")).where("day is not null")
    placed = counted.join(earlier, ["feature", "day", "part"]).join(totals, ["feature", "day"]).join(trained, "feature", "left")
    earlier_parts = F.filter("parts", lambda part: part["part"] < F.col("part"))
    train_before = F.aggregate(earlier_parts, F.lit(0).cast("bigint"), lambda total, part: total + part["n"])

    def apart(live_count: Column, train_count: Column) -> Column:
        return F.abs(live_count / F.col("total") - train_count / F.col("n_train"))

    live_to, train_to = F.col("before") + F.col("live_to"), train_before + F.col("train_to")
    # The day's share only changes at its own values, so the difference is largest at one of them or just before it.
    largest = F.greatest(apart(live_to, train_to), apart(live_to - F.col("n"), train_to - F.col("train_at")))
    found = placed.groupBy("day", "feature").agg(F.max("total").alias("n_live"), F.max(largest).alias("distance"))
    grid = live.select("day").distinct().select("day", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return grid.join(found, ["day", "feature"], "left").join(trained.select("feature", "n_train"), "feature", "left").select(
        "day", "feature", F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_train", F.lit(0)).alias("n_train"), "distance")
