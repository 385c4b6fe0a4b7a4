"""A fitted detector: training ranges, cluster centres and per-cluster thresholds.

A detector is three small tables, O(k x 38) values in all:

* ranges     ``(model_id, pos, feature, lo, hi)`` -- the training min/max per feature;
* centres    ``(model_id, k, cluster, center)``   -- centre coordinates in scaled space;
* thresholds ``(model_id, cluster, n_members, threshold)`` -- null for an empty cluster.

It is read once per job into a :class:`Detector` that column expressions carry
to the tasks, so scoring needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterwatch.functions.nearest import threshold_of
from clusterwatch.functions.scaling import scale_all
from clusterwatch.schema import (DETECTOR_CENTERS, DETECTOR_RANGES, DETECTOR_THRESHOLDS,
                                 NUMERIC_FEATURES)
from clusterwatch.sources.tables import read_table, write_table

# Upper bound on the small tables a job pulls to the driver.
MAX_MODEL_ROWS = 100_000

RANGES_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType(), False),
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("feature", T.StringType(), False),
    T.StructField("lo", T.DoubleType(), False),
    T.StructField("hi", T.DoubleType(), False),
])
CENTERS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType(), False),
    T.StructField("k", T.IntegerType(), False),
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
])
THRESHOLDS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType(), False),
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("n_members", T.LongType(), False),
    T.StructField("threshold", T.DoubleType(), True),
])


def bounded_collect(df: DataFrame, what: str, limit: int = MAX_MODEL_ROWS) -> list:
    """Collect a table that must be small, failing loudly if it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a model table")
    return rows


@dataclass(frozen=True)
class Ranges:
    """Training min/max per feature, in feature order."""
    features: tuple[str, ...]
    lo: tuple[float, ...]
    hi: tuple[float, ...]

    def scaled(self, values: Sequence[Column]) -> list[Column]:
        """Scale parsed feature values; a width mismatch is an error."""
        return scale_all(values, self.lo, self.hi)


@dataclass(frozen=True)
class Detector:
    """Ranges, centres and (optionally) thresholds of one k-means detector."""
    model_id: int | None
    ranges: Ranges
    clusters: tuple[int, ...]
    centres: tuple[tuple[float, ...], ...]
    k: int
    thresholds: dict[int, float | None] = field(default_factory=dict)
    n_members: dict[int, int] = field(default_factory=dict)

    def threshold(self, cluster: Column) -> Column:
        return threshold_of(cluster, self.thresholds)

    def with_centres(self, clusters: Sequence[int], centres: Sequence[Sequence[float]],
                     model_id: int | None = None) -> "Detector":
        return Detector(model_id if model_id is not None else self.model_id, self.ranges,
                        tuple(int(c) for c in clusters),
                        tuple(tuple(float(v) for v in c) for c in centres), self.k)

    def with_thresholds(self, thresholds: dict[int, float | None],
                        n_members: dict[int, int] | None = None) -> "Detector":
        return Detector(self.model_id, self.ranges, self.clusters, self.centres, self.k,
                        dict(thresholds), dict(n_members or {}))

    # ---- tables -------------------------------------------------------
    def ranges_rows(self) -> list[tuple]:
        mid = int(self.model_id or 0)
        return [(mid, i + 1, f, float(lo), float(hi))
                for i, (f, lo, hi) in enumerate(zip(self.ranges.features, self.ranges.lo, self.ranges.hi))]

    def centres_rows(self) -> list[tuple]:
        mid = int(self.model_id or 0)
        return [(mid, int(self.k), int(c), [float(v) for v in centre])
                for c, centre in zip(self.clusters, self.centres)]

    def thresholds_rows(self) -> list[tuple]:
        mid = int(self.model_id or 0)
        return [(mid, int(c), int(self.n_members.get(c, 0)),
                 None if self.thresholds.get(c) is None else float(self.thresholds[c]))
                for c in self.clusters]

    def ranges_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.ranges_rows(), RANGES_SCHEMA)

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.centres_rows(), CENTERS_SCHEMA)

    def thresholds_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.thresholds_rows(), THRESHOLDS_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> dict[str, str]:
        """Write the three tables under ``folder`` (replacing), named as the stored tables."""
        return {
            DETECTOR_RANGES: write_table(self.ranges_frame(spark), f"{folder}/{DETECTOR_RANGES}.parquet"),
            DETECTOR_CENTERS: write_table(self.centres_frame(spark), f"{folder}/{DETECTOR_CENTERS}.parquet"),
            DETECTOR_THRESHOLDS: write_table(self.thresholds_frame(spark), f"{folder}/{DETECTOR_THRESHOLDS}.parquet"),
        }


def save_detectors(spark: SparkSession, detectors: Sequence[Detector], folder: str) -> None:
    """Write several detectors to one set of the three tables, where ``model_id`` tells them apart."""
    for name, rows, schema in ((DETECTOR_RANGES, Detector.ranges_rows, RANGES_SCHEMA),
                               (DETECTOR_CENTERS, Detector.centres_rows, CENTERS_SCHEMA),
                               (DETECTOR_THRESHOLDS, Detector.thresholds_rows, THRESHOLDS_SCHEMA)):
        table = spark.createDataFrame([row for det in detectors for row in rows(det)], schema)
        write_table(table.coalesce(1), f"{folder}/{name}.parquet")


def _dedupe(rows: list, key: str, what: str) -> list:
    """Rows of a model table with copies of a key collapsed; differing copies are an error."""
    seen: dict = {}
    for r in rows:
        k = r[key]
        if k in seen and seen[k] != r:
            raise ValueError(f"{what} has conflicting rows for {key} {k}")
        seen[k] = r
    return [seen[k] for k in sorted(seen)]


def read_ranges(ranges: DataFrame, model_id: int, width: int = len(NUMERIC_FEATURES)) -> Ranges:
    """Ranges of one model from a ranges table; copies of a row count once."""
    rows = bounded_collect(
        ranges.where(F.col("model_id") == model_id).select("pos", "feature", "lo", "hi"), "detector ranges")
    rows = _dedupe(rows, "pos", f"model {model_id} ranges")
    positions = [r["pos"] for r in rows]
    if len(rows) != width:
        raise ValueError(f"model {model_id} has {len(rows)} feature ranges; {width} are needed")
    if positions != list(range(1, width + 1)):
        raise ValueError(f"model {model_id} ranges do not cover positions 1..{width}")
    return Ranges(tuple(r["feature"] for r in rows), tuple(float(r["lo"]) for r in rows),
                  tuple(float(r["hi"]) for r in rows))


def read_detector(ranges: DataFrame, centres: DataFrame, thresholds: DataFrame | None,
                  model_id: int) -> Detector:
    """Load one model from the three detector tables (each a small, bounded collect)."""
    rng = read_ranges(ranges, model_id)
    crow = bounded_collect(
        centres.where(F.col("model_id") == model_id).select("k", "cluster", "center"), "detector centres")
    if not crow:
        raise ValueError(f"model {model_id} has no centres")
    crow = _dedupe(crow, "cluster", f"model {model_id} centres")
    k = int(crow[0]["k"])
    clusters = tuple(int(r["cluster"]) for r in crow)
    cents = tuple(tuple(float(v) for v in r["center"]) for r in crow)
    for c in cents:
        if len(c) != len(rng.features):
            raise ValueError(f"model {model_id} has a centre of width {len(c)}")
    det = Detector(model_id, rng, clusters, cents, k)
    if thresholds is not None:
        trow = _dedupe(bounded_collect(
            thresholds.where(F.col("model_id") == model_id).select("cluster", "n_members", "threshold"),
            "detector thresholds"), "cluster", f"model {model_id} thresholds")
        det = det.with_thresholds({int(r["cluster"]): r["threshold"] for r in trow},
                                  {int(r["cluster"]): int(r["n_members"]) for r in trow})
    return det


def load_detector(spark: SparkSession, folder: str, model_id: int, with_thresholds: bool = True) -> Detector:
    """Load a stored detector from the tables in ``folder``."""
    return read_detector(read_table(spark, folder, DETECTOR_RANGES),
                         read_table(spark, folder, DETECTOR_CENTERS),
                         read_table(spark, folder, DETECTOR_THRESHOLDS) if with_thresholds else None,
                         model_id)
