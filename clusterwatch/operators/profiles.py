"""Per-cluster profiles of a detector over training rows, and label histograms.

Distances come from :func:`clusterwatch.operators.clustering.with_nearest`.
Sizes, maxima and moments are partial aggregates grouped by cluster; exact
thresholds use the histogram-narrowing percentiles, so no cluster is ever
sorted or collected in one task.  Every output lists the clusters of the
model itself, so a cluster with no members still has its row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterwatch.functions.nearest import beyond, threshold_of
from clusterwatch.functions.percentiles import exact_percentiles
from clusterwatch.functions.rows import rows_where
from clusterwatch.schema import LABEL, THRESHOLD_PERCENTILE
from clusterwatch.sources.detector import Detector, bounded_collect


@dataclass
class ClusterProfile:
    """Members, distance range and thresholds per cluster (O(k) values)."""
    clusters: tuple[int, ...]
    n: dict[int, int]
    max_distance: dict[int, float]
    thresholds: dict[float, dict[int, float | None]]
    costs: dict[int, float]

    @property
    def cost(self) -> float:
        return sum(self.costs.values())

    def part(self, clusters: Sequence[int]) -> ClusterProfile:
        """The profile of some of the clusters, numbered from 0."""
        own = lambda values: {i: values[c] for i, c in enumerate(clusters)}
        return ClusterProfile(tuple(range(len(clusters))), own(self.n), own(self.max_distance),
                              {p: own(found) for p, found in self.thresholds.items()}, own(self.costs))

    def threshold(self, p: float = THRESHOLD_PERCENTILE) -> dict[int, float | None]:
        return self.thresholds[p]


def profile(dist: DataFrame, clusters: Sequence[int], ps: Sequence[float] = (THRESHOLD_PERCENTILE,)) -> ClusterProfile:
    """Sizes, maxima and exact type-6 thresholds per cluster from ``(cluster, distance)`` rows.

    ``dist`` is scanned a few times; persist it first.
    """
    members = rows_where(dist, F.col("cluster").isNotNull() & F.col("distance").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.min("distance").alias("lo"), F.max("distance").alias("hi")]
    if "sq" in dist.columns:
        aggs.append(F.sum("sq").alias("cost"))
    rows = bounded_collect(members.groupBy("cluster").agg(*aggs), "cluster sizes")
    costs = {int(r["cluster"]): float(r["cost"]) for r in rows} if "sq" in dist.columns else {}
    stats = {int(r["cluster"]): (int(r["n"]), float(r["lo"]), float(r["hi"])) for r in rows}
    # Many clusters share the rows that a pass may return.
    share = 1 + len(stats) // 16
    found = exact_percentiles(members, "cluster", "distance", list(ps), stats=stats, buckets=max(256, 1024 // share),
                              small=max(256, 4096 // share)) if stats else {}
    return ClusterProfile(
        tuple(clusters),
        {c: stats.get(c, (0, 0.0, 0.0))[0] for c in clusters},
        {c: stats[c][2] if c in stats else 0.0 for c in clusters},
        {p: {c: found.get((c, p)) for c in clusters} for p in ps},
        {c: costs.get(c, 0.0) for c in clusters},
    )


def clusters_frame(spark: SparkSession, det: Detector) -> DataFrame:
    """The model's cluster ids as a small frame ``(cluster int)``."""
    return spark.createDataFrame([(int(c),) for c in det.clusters], "cluster int")


def cluster_sizes(dist: DataFrame, det: Detector) -> DataFrame:
    """Members per cluster of the model, 0 for an empty cluster."""
    counts = dist.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return (clusters_frame(dist.sparkSession, det).join(F.broadcast(counts), "cluster", "left")
            .select("cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def cluster_max_distance(dist: DataFrame, det: Detector) -> DataFrame:
    """Largest member distance per cluster, 0 for an empty cluster."""
    mx = dist.groupBy("cluster").agg(F.max("distance").alias("m"))
    return (clusters_frame(dist.sparkSession, det).join(F.broadcast(mx), "cluster", "left")
            .select("cluster", F.coalesce("m", F.lit(0.0)).alias("max_distance")))


def _threshold_rows(spark: SparkSession, prof: ClusterProfile, p: float) -> DataFrame:
    rows = [(c, prof.n[c], prof.thresholds[p][c]) for c in prof.clusters]
    return spark.createDataFrame(rows, "cluster int, n bigint, threshold double")


def cluster_thresholds(dist: DataFrame, det: Detector, p: float = THRESHOLD_PERCENTILE) -> DataFrame:
    """Exact type-6 ``p``-th percentile of member distances per cluster; null when empty."""
    prof = profile(dist, det.clusters, (p,))
    return _threshold_rows(dist.sparkSession, prof, p)


def approx_cluster_thresholds(dist: DataFrame, det: Detector, p: float = THRESHOLD_PERCENTILE,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate percentile thresholds in one pass (``percentile_approx`` sketches).

    The rank error is at most ``n / accuracy`` per cluster, and the value is
    always a member distance.
    """
    agg = (dist.groupBy("cluster")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("distance", F.lit(p / 100.0), accuracy).alias("threshold")))
    return (clusters_frame(dist.sparkSession, det).join(F.broadcast(agg), "cluster", "left")
            .select("cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "threshold"))


def skewness_correction(n: Column) -> Column:
    """The factor that corrects the bias of the skewness of ``n`` values; in doubles, as n squared overflows a bigint."""
    n = n.cast("double")
    return F.sqrt(n * (n - 1)) / (n - 2)


def cluster_distance_stats(dist: DataFrame, det: Detector) -> DataFrame:
    """Mean, sample standard deviation and bias-corrected skewness of member distances."""
    agg = (dist.groupBy("cluster")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("distance").alias("mean"),
                F.stddev_samp("distance").alias("sd"), F.skewness("distance").alias("g1")))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    sd = F.when(n == 1, F.lit(0.0)).when(n > 1, F.col("sd"))
    corr = skewness_correction(n)
    skew = F.when((n >= 3) & (sd > 0), F.col("g1") * corr)
    return (clusters_frame(dist.sparkSession, det).join(F.broadcast(agg), "cluster", "left")
            .select("cluster", n.alias("n"), F.col("mean"), sd.alias("stddev"), skew.alias("skewness")))


def cluster_profile(dist: DataFrame, det: Detector, p: float = THRESHOLD_PERCENTILE) -> DataFrame:
    """Size, largest member distance, recalibrated and stored threshold per cluster."""
    prof = profile(dist, det.clusters, (p,))
    rows = [(int(det.k), c, prof.n[c], prof.max_distance[c], prof.thresholds[p][c],
             det.thresholds.get(c)) for c in prof.clusters]
    return dist.sparkSession.createDataFrame(
        rows, "k int, cluster int, n bigint, max_distance double, threshold double, stored_threshold double")


def threshold_sweep(train_dist: DataFrame, held_out_normal: DataFrame, det: Detector,
                    ps: Sequence[float] = (90.0, 95.0, 97.0, 99.0, 99.9)) -> DataFrame:
    """Thresholds at several percentiles and the held-out normal rows each would flag.

    Thresholds come from one exact multi-percentile calibration; the flag
    counts from one aggregate over held-out normal rows with a conditional
    count per percentile.
    """
    prof = profile(train_dist, det.clusters, ps)
    aggs = [F.count_if(beyond(F.col("distance"), threshold_of(F.col("cluster"), prof.thresholds[p])))
            .alias(f"f{i}") for i, p in enumerate(ps)]
    rows = bounded_collect(held_out_normal.groupBy("cluster").agg(*aggs), "flag counts")
    flags = {int(r["cluster"]): [int(r[f"f{i}"]) for i in range(len(ps))] for r in rows
             if r["cluster"] is not None}
    out = []
    for i, p in enumerate(ps):
        for c in det.clusters:
            t = prof.thresholds[p][c]
            out.append((float(p), c, t, 0 if t is None else flags.get(c, [0] * len(ps))[i]))
    return train_dist.sparkSession.createDataFrame(out, "p double, cluster int, threshold double, normal_flagged bigint")


def ordered_by_cluster(dist: DataFrame, value_col: str, id_col: str = "conn_id") -> DataFrame:
    """``(cluster, id, value)`` sorted by cluster then id.

    A global sort: range partitioning on ``(cluster, id)`` splits even the
    largest cluster across many tasks, and no cluster becomes one list.
    """
    return dist.select("cluster", id_col, value_col).orderBy("cluster", id_col)


def distinct_labels(records: DataFrame) -> DataFrame:
    """Distinct non-null labels, compared byte for byte, with their record counts."""
    return (records.where(F.col(LABEL).isNotNull()).groupBy(LABEL)
            .agg(F.count(F.lit(1)).alias("n_rows")))


def label_histogram(counts: DataFrame, vocab: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """``n`` per vocabulary entry, in each group of ``groups`` if given; 0 where no label matches.

    ``counts`` has the groups' columns, ``label`` and its count ``c``.  A label counts
    toward the first entry that equals it but for letter case.
    """
    entries = vocab.select("pos", "label").distinct()
    firsts = entries.groupBy(F.lower("label").alias("key")).agg(F.min("pos").alias("pos"))
    by = groups.columns if groups is not None else []
    found = (counts.withColumn("key", F.lower(LABEL)).join(firsts, "key")
             .groupBy(*by, "pos").agg(F.sum("c").alias("n")))
    cells = entries if groups is None else groups.crossJoin(entries)
    return cells.join(found, [*by, "pos"], "left").select(*by, "pos", "label", F.coalesce("n", F.lit(0)).alias("n"))


def label_counts(records: DataFrame, vocab: DataFrame) -> DataFrame:
    """Records per vocabulary entry, labels matched ignoring case; unused entries are 0.

    Labels are counted first (a partial aggregate), so only distinct labels
    meet the vocabulary.
    """
    return label_histogram(records.where(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(F.count("*").alias("c")), vocab)


def cluster_label_counts(scored: DataFrame, det: Detector, vocab: DataFrame) -> DataFrame:
    """Cluster x vocabulary histogram of labelled rows, every cell shown.

    ``scored`` carries ``cluster`` and ``label``; rows without a cluster or
    label are skipped.
    """
    counts = scored.groupBy("cluster", LABEL).agg(F.count("*").alias("c"))
    return label_histogram(counts, vocab, clusters_frame(scored.sparkSession, det))


def cluster_service_mix(train_dist: DataFrame) -> DataFrame:
    """Per cluster and service (trimmed, lower-cased): training members and their share of the cluster.

    Members are counted with a partial aggregate; the shares are computed on
    that small result (at most clusters x services rows).
    """
    svc = F.lower(F.trim(F.col("service")))
    counts = (rows_where(train_dist, F.col("cluster").isNotNull())
              .groupBy("cluster", svc.alias("service")).agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("cluster"))
    return counts.select("cluster", "service", F.col("n").cast("bigint").alias("n"),
                         (F.col("n") / total).alias("share"))
