"""A detector whose clusters use categories beside numbers.

A centre has a value for each scaled feature and one for each category.  A record's
squared distance to it is that of the numbers, plus a weight for every category that differs.
Training alternates between assigning records to their nearest centre and moving each centre to the mean of
its members' numbers and their most frequent categories, either of which can only lower the total cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clusterwatch.functions.nearest import beyond, nearest, nearest_mixed, threshold_of
from clusterwatch.operators.clustering import fit_kmeans, persist
from clusterwatch.operators.features import fit_ranges, scaled_cols, training_rows, with_parsed
from clusterwatch.operators.profiles import profile
from clusterwatch.operators.scoring import held_out, held_out_aggs, report_rows
from clusterwatch.plans.experiment import KMEANS_SEED, ranges_table
from clusterwatch.schema import CATEGORICAL_COLUMNS, MAX_ITERATIONS, THRESHOLD_PERCENTILE
from clusterwatch.sources.detector import Ranges
from clusterwatch.sources.tables import write_table

_STILL = 1e-4  # a centre that moves less has settled
_GROUPS = 16  # of a category's values, for the first centres only
PART_ROWS = 50_000  # training records that one task reads in a round, about 35 MB


def category(name: str) -> Column:
    """The trimmed, lower-cased value behind a ``=``, or an empty string for null, which is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.lower(F.trim(name))), F.lit(""))


@dataclass(frozen=True)
class MixedCentres:
    """Numbers and categories of each cluster's centre."""
    numbers: list[list[float]]
    categories: list[list[str]]
    weight: float

    def nearest(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``features`` and ``categories``) with their ``cluster``, ``sq`` and ``distance``."""
        found = nearest_mixed(F.col("features"), F.col("categories"), range(len(self.numbers)), self.numbers, self.categories, self.weight)
        return rows.withColumn("found", found).select(*rows.columns, "found.*").withColumn("distance", F.sqrt("sq"))


def _with_indicators(weight: float) -> Column:
    """``features`` and an indicator for each of some groups of values of each category, about as far apart as the values are."""
    groups = [F.pmod(F.xxhash64(F.get("categories", F.lit(i))), F.lit(_GROUPS)) for i in range(len(CATEGORICAL_COLUMNS))]
    half = F.lit(math.sqrt(weight / 2))
    return F.concat("features", F.array(*[F.when(group == j, half).otherwise(0.0) for group in groups for j in range(_GROUPS)]))


def fit_mixed(rows: DataFrame, k: int, weight: float, seed: int = KMEANS_SEED,
              max_iter: int = MAX_ITERATIONS) -> tuple[MixedCentres, dict[int, float], list[float]]:
    """Centres for persisted ``rows``, the cost of each cluster, and the total cost of every round.

    The first centres come from k-means in which indicators stand for the categories; there are fewer than ``k`` if fewer rows differ.
    """
    width = len(rows.select("features").first()[0])
    means = F.array(*[F.avg(F.get("features", F.lit(i))) for i in range(width)])
    modes = F.array(*[F.mode(F.get("categories", F.lit(i)), True) for i in range(len(CATEGORICAL_COLUMNS))])

    def members(assigned: DataFrame) -> dict:
        found = assigned.groupBy("cluster").agg(F.sum("sq").alias("cost"), means.alias("numbers"), modes.alias("categories"))
        return {row.cluster: row for row in found.collect()}  # k rows

    points = rows.select(array_to_vector(_with_indicators(weight)).alias("features"))
    start = fit_kmeans(points, k, seed=seed, max_iter=max_iter)
    stats = members(rows.select("*", F.inline(F.array(nearest(_with_indicators(weight), range(len(start)), start)))))
    centres = MixedCentres([row.numbers for row in stats.values()], [row.categories for row in stats.values()], weight)
    totals: list[float] = []
    for number in range(1, max_iter + 1):
        stats = members(centres.nearest(rows))
        totals.append(sum(row.cost for row in stats.values()))
        kept = [stats.get(c, Row(numbers=numbers, categories=values))
                for c, (numbers, values) in enumerate(zip(centres.numbers, centres.categories, strict=True))]
        moved = MixedCentres([row.numbers for row in kept], [row.categories for row in kept], weight)
        if number == max_iter or moved.categories == centres.categories and np.abs(np.subtract(moved.numbers, centres.numbers)).max() <= _STILL:
            break
        centres = moved
    return centres, {cluster: row.cost for cluster, row in stats.items()}, totals


def train_mixed(records: DataFrame, out_dir: str, k: int = 4, weight: float = 1.0, p: float = THRESHOLD_PERCENTILE,
                id_col: str = "conn_id") -> DataFrame:
    """Fit a mixed detector on normal training traffic, and write it and its held-out accuracy under ``out_dir``.

    Writes ``feature_ranges``, ``centres`` (returned: centre, categories, members, cost and threshold of each cluster) and ``report``,
    the correct and incorrect verdicts per held-out split and class.
    """
    spark = records.sparkSession
    train = training_rows(records, id_col=id_col, keep=[id_col, *CATEGORICAL_COLUMNS])
    ranges, n_train = fit_ranges(train)
    write_table(ranges_table(spark, ranges), f"{out_dir}/feature_ranges.parquet")
    stored = spark.read.parquet(write_table(_mixed_rows(train, ranges, [id_col]), f"{out_dir}/training.parquet"))
    rows = persist(in_parts(stored, n_train, id_col))
    try:
        centres, costs, _ = fit_mixed(rows, k, weight)
        distances = persist(centres.nearest(rows).select("cluster", "distance"))
        prof = profile(distances, range(len(centres.numbers)), (p,))
        distances.unpersist()
    finally:
        rows.unpersist()
    path = write_table(_centre_rows(spark, centres, costs, prof.n, prof.threshold(p)), f"{out_dir}/centres.parquet")
    others = _mixed_rows(with_parsed(held_out(records, id_col=id_col), keep=["split", "is_normal", *CATEGORICAL_COLUMNS]), ranges, ["split", "is_normal"])
    scored = centres.nearest(others).withColumn("flagged", beyond(F.col("distance"), threshold_of(F.col("cluster"), prof.threshold(p))))
    write_table(report_rows(scored.agg(*held_out_aggs()), None, include_k=False), f"{out_dir}/report.parquet")
    return spark.read.parquet(path)


def in_parts(rows: DataFrame, n_rows: int, id_col: str) -> DataFrame:
    """``rows`` without their id, dealt by it to partitions of about ``PART_ROWS``.

    Vectors take many times the room that they have in a compressed file, so the parts of a file would be too large for a task.
    """
    return rows.repartition(1 + n_rows // PART_ROWS, id_col).sortWithinPartitions(id_col).drop(id_col)


def _mixed_rows(parsed: DataFrame, ranges: Ranges, keep: Sequence[str]) -> DataFrame:
    return parsed.select(*keep, F.array(*scaled_cols(ranges)).alias("features"), F.array(*map(category, CATEGORICAL_COLUMNS)).alias("categories"))


def _centre_rows(spark: SparkSession, centres: MixedCentres, costs: dict, n: dict, thresholds: dict) -> DataFrame:
    rows = [(c, numbers, *[value[1:] if value else None for value in values], n[c], costs.get(c, 0.0), thresholds[c])
            for c, (numbers, values) in enumerate(zip(centres.numbers, centres.categories, strict=True))]
    names = ", ".join(f"{name} string" for name in CATEGORICAL_COLUMNS)
    return spark.createDataFrame(rows, f"cluster int, center array<double>, {names}, n_members bigint, cost double, threshold double")
