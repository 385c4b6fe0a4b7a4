"""Clustering: nearest-centre assignment, distances, cost, k-means fitting and refinement.

Two trainers exist.  :func:`fit_kmeans` runs MLlib's k-means (k-means||
initialisation, distributed Lloyd iterations).  :func:`lloyd_refine` runs
assign-and-average rounds as DataFrame aggregates from given starting
centres, which MLlib cannot take.  Either way the per-round data movement is
a partial aggregate of k x 38 sums; only centres (O(k x 38) values) reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterwatch.functions.nearest import nearest
from clusterwatch.operators.features import PREFIX, scaled_cols
from clusterwatch.schema import MAX_ITERATIONS, NUMERIC_FEATURES
from clusterwatch.sources.detector import Detector, Ranges, bounded_collect

SCALED = "s_"
VECTOR = "features"


def scaled_names(width: int = len(NUMERIC_FEATURES)) -> list[str]:
    return [f"{SCALED}{i}" for i in range(width)]


def scaled_refs(width: int = len(NUMERIC_FEATURES)) -> list[Column]:
    return [F.col(n) for n in scaled_names(width)]


def _non_value(columns: Sequence[str]) -> list[str]:
    return [c for c in columns if not c.startswith(PREFIX) and not c.startswith(SCALED)]


def with_scaled(parsed: DataFrame, ranges: Ranges, features: Sequence[str] = NUMERIC_FEATURES,
                use_lenient: bool = True) -> DataFrame:
    """Replace the parsed ``v_`` columns by scaled ``s_<i>`` columns."""
    cols = scaled_cols(ranges, features, use_lenient)
    return parsed.select(*_non_value(parsed.columns),
                         *[c.alias(n) for c, n in zip(cols, scaled_names(len(cols)))])


def with_nearest(df: DataFrame, clusters: Sequence[int], centres: Sequence[Sequence[float]],
                 keep_scaled: bool = False) -> DataFrame:
    """Add ``cluster``, ``sq`` (squared distance) and ``distance`` from the ``features`` vector or the ``s_`` columns."""
    width = len(centres[0])
    vector = vector_to_array(VECTOR) if VECTOR in df.columns else F.array(*scaled_refs(width))
    keep = [c for c in _non_value(df.columns) if c != VECTOR] + (scaled_names(width) if keep_scaled else [])
    found = df.select(*keep, nearest(vector, clusters, centres).alias("_nearest"))
    return found.select(*keep, "_nearest.*").withColumn("distance", F.sqrt(F.col("sq")))


def score_parsed(parsed: DataFrame, det: Detector, features: Sequence[str] = NUMERIC_FEATURES,
                 use_lenient: bool = True) -> DataFrame:
    """Parsed records -> ``cluster``, ``sq``, ``distance`` under ``det`` (values dropped)."""
    return with_nearest(with_scaled(parsed, det.ranges, features, use_lenient), det.clusters, det.centres)


def centres_frame_long(centres: DataFrame, ranges: DataFrame) -> DataFrame:
    """Stored centres as ``(model_id, cluster, pos, feature, value)``, one row per coordinate.

    The feature names join on ``(model_id, pos)``; Spark broadcasts them if they are small.
    """
    cents = centres.dropDuplicates(["model_id", "cluster"])
    longc = cents.select("model_id", "cluster", F.posexplode("center").alias("p0", "value"))
    names = ranges.select("model_id", "pos", "feature").dropDuplicates(["model_id", "pos"])
    return (longc.withColumn("pos", (F.col("p0") + 1).cast("int"))
            .join(names, ["model_id", "pos"], "left")
            .select("model_id", "cluster", "pos", "feature", F.col("value").cast("double").alias("value")))


def vectors_for_mllib(scaled: DataFrame, width: int = len(NUMERIC_FEATURES)) -> DataFrame:
    """The ``s_`` columns packed into the dense vector column MLlib reads."""
    return scaled.select(array_to_vector(F.array(*scaled_refs(width))).alias(VECTOR))


def persisted_vectors(rows: DataFrame, id_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """The ``features`` arrays of ``rows`` as persisted vectors, dealt and ordered by id.

    Every round of every fit reads them, so even partitions pay for one
    shuffle; their order makes a fit repeatable.
    """
    dealt = rows.select(id_col, *keep, VECTOR).repartition(id_col).sortWithinPartitions(id_col)
    return persist(dealt.select(*keep, array_to_vector(VECTOR).alias(VECTOR)))


def fit_kmeans(scaled: DataFrame, k: int, seed: int = 1, max_iter: int = MAX_ITERATIONS,
               init_steps: int = 5, tol: float = 1e-4) -> list[tuple[float, ...]]:
    """MLlib k-means; returns the centres (at most k).

    ``scaled`` carries either the ``s_`` columns or, from
    :func:`vectors_for_mllib`, the ``features`` vector column.  Fewer than k
    centres come back when the rows hold fewer distinct points.  MLlib keeps a
    copy of the points as objects for the fit: its rounds take half as long as
    over a persisted table, whose vectors are decoded each time.
    """
    if VECTOR in scaled.columns:
        vectors = scaled
    else:
        vectors = vectors_for_mllib(scaled, sum(1 for c in scaled.columns if c.startswith(SCALED)))
    vectors = vectors.select(F.col(VECTOR).alias("point"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initSteps=init_steps, tol=tol,
                   featuresCol="point", predictionCol="prediction").fit(vectors)
    return [tuple(float(v) for v in c) for c in model.clusterCenters()]


def member_stats(assigned: DataFrame, width: int, with_means: bool = True) -> dict[int, tuple[int, list[float] | None, float]]:
    """Per cluster: member count, coordinate means and squared-distance sum (one small aggregate)."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("sq").alias("cost")]
    if with_means:
        aggs += [F.avg(n).alias(f"m{i}") for i, n in enumerate(scaled_names(width))]
    rows = bounded_collect(assigned.groupBy("cluster").agg(*aggs), "cluster statistics")
    out = {}
    for r in rows:
        if r["cluster"] is None:
            continue
        means = [float(r[f"m{i}"]) for i in range(width)] if with_means else None
        out[int(r["cluster"])] = (int(r["n"]), means, float(r["cost"]))
    return out


def lloyd_refine(scaled: DataFrame, clusters: Sequence[int], centres: Sequence[Sequence[float]],
                 rounds: int = 3) -> tuple[list[tuple[float, ...]], dict[int, int], list[float]]:
    """Assign-and-average rounds from the given centres.

    Each round assigns every row to its nearest current centre (ties to the
    lowest id) and moves each centre to the mean of its members; a centre with
    no members stays.  Returns the final centres, the member counts of the last
    round and the total squared distance of each round's assignment.
    ``scaled`` should be persisted: it is scanned once per round.
    """
    width = len(centres[0])
    current = [tuple(float(v) for v in c) for c in centres]
    counts: dict[int, int] = {}
    costs: list[float] = []
    for _ in range(rounds):
        stats = member_stats(with_nearest(scaled, clusters, current, keep_scaled=True), width)
        counts = {c: stats.get(c, (0, None, 0.0))[0] for c in clusters}
        costs.append(sum(s[2] for s in stats.values()))
        current = [tuple(stats[c][1]) if c in stats and stats[c][0] > 0 else current[i]
                   for i, c in enumerate(clusters)]
    return current, counts, costs


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused intermediate in memory, spilling to disk; lost blocks recompute from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
