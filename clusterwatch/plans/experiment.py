"""The experiment end to end: prepare, fit, calibrate, score and report.

Data flow (only ranges, centres and thresholds -- O(k x 38) values -- ever
reach the driver):

    records -> split columns -> range aggregate -> scaling projection
            -> prepared table (written once, read back; cuts lineage)
            -> k-means for all k together on the persisted training rows
            -> distances of the training rows to the centres of every k (persisted)
            -> exact thresholds per k and cluster
            -> verdict aggregate over the held-out rows, for every k
            -> report (written)

Fitted detectors are written as three small tables, the same form the
streaming jobs load.  A sweep reads its rows once for all values of k, not once for each.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterwatch.functions.nearest import beyond, nearest, threshold_of
from clusterwatch.functions.splits import pct
from clusterwatch.operators.clustering import (fit_kmeans, lloyd_refine, persist, persisted_vectors,
                                               score_parsed, with_nearest, with_scaled)
from clusterwatch.operators.features import (PREFIX, failure_columns, fit_ranges, is_valid, lenient_cols,
                                             scaled_cols, training_rows, with_parsed)
from clusterwatch.operators.profiles import ClusterProfile, label_histogram, profile
from clusterwatch.operators.scoring import held_out_aggs, report_rows, score_frame, held_out, with_verdict
from clusterwatch.operators.splits import with_classes
from clusterwatch.operators.sweep import fit_sweep, packed_vectors
from clusterwatch.schema import (HELD_OUT_SPLITS, K_VALUES, LABEL, MAX_ITERATIONS, NORMAL_LABEL, NUMERIC_FEATURES,
                                 SPLIT_SEED, THRESHOLD_PERCENTILE)
from clusterwatch.sources.detector import Detector, Ranges, save_detectors
from clusterwatch.sources.tables import write_table

KMEANS_SEED = 42

# Detectors of a back-test fitted at once: one fills the cores that another leaves idle at the end of a round.
FITS_AT_ONCE = 4


def for_each(values: Sequence, fn, threads: int = FITS_AT_ONCE) -> list:
    """``[fn(v) for v in values]``, run on ``threads`` driver threads, results in order."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, values))


@dataclass
class Prepared:
    """The prepared table and what was fitted on the way."""
    ranges: Ranges
    n_train: int
    path: str
    ranges_path: str
    id_col: str = "conn_id"

    def table(self, spark: SparkSession) -> DataFrame:
        """The prepared rows: id, split, is_normal, label, features."""
        return (spark.read.parquet(self.path).where(F.col("status") == "prepared")
                .select(self.id_col, "split", "is_normal", LABEL, "features"))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Normal training rows held back, with their failing cells."""
        return (spark.read.parquet(self.path).where(F.col("status") == "quarantined")
                .select(self.id_col, "split", LABEL, "n_bad", "n_nonfinite", "bad_columns"))


def ranges_table(spark: SparkSession, ranges: Ranges, n_rows: int | None = None) -> DataFrame:
    rows = [(i + 1, f, lo, hi) for i, (f, lo, hi) in enumerate(zip(ranges.features, ranges.lo, ranges.hi))]
    df = spark.createDataFrame(rows, "pos int, feature string, lo double, hi double")
    if n_rows is not None:
        df = df.withColumn("n_rows", F.lit(int(n_rows)).cast("bigint"))
    return df


def prepare_training_set(records: DataFrame, out_dir: str, seed: int = SPLIT_SEED,
                         normal_label: str = NORMAL_LABEL,
                         features: Sequence[str] = NUMERIC_FEATURES, id_col: str = "conn_id") -> Prepared:
    """Split per class, quarantine bad training rows, fit ranges and write the scaled table.

    Writes ``feature_ranges`` (pos, feature, lo, hi) and, in one pass after
    the range aggregate, the ``prepared`` table partitioned by status:
    ``status=prepared`` holds (id, split, is_normal, label, features) of
    every kept row and ``status=quarantined`` the normal training rows with a
    bad or non-finite cell, with their failing columns.
    """
    spark = records.sparkSession
    classed = with_parsed(with_classes(records, id_col, seed, normal_label), features,
                          keep=[id_col, "split", "is_normal", LABEL])
    classed = classed.withColumn("valid", is_valid(features))
    train_bucket = F.col("split") == F.lit("train")
    # Other rows are left out before their cells are parsed.
    ranges, n_train = fit_ranges(training_rows(records, seed, normal_label, features, id_col, keep=[]), features)
    ranges_path = write_table(ranges_table(spark, ranges), f"{out_dir}/feature_ranges.parquet")
    held_back = train_bucket & ~F.col("valid")
    n_bad, n_nonfinite, bad_columns = failure_columns(features)
    table = classed.select(
        id_col, "split", "is_normal", LABEL,
        F.when(~held_back, F.array(*scaled_cols(ranges, features))).alias("features"),
        F.when(held_back, n_bad).alias("n_bad"), F.when(held_back, n_nonfinite).alias("n_nonfinite"),
        F.when(held_back, bad_columns).alias("bad_columns"),
        F.when(held_back, F.lit("quarantined")).otherwise(F.lit("prepared")).alias("status"))
    path = write_table(table, f"{out_dir}/prepared.parquet", partition_by=["status"])
    return Prepared(ranges, n_train, path, ranges_path, id_col)


@dataclass
class Fit:
    detector: Detector
    profile: ClusterProfile

    @property
    def wssse(self) -> float:
        return self.profile.cost


def calibrate(scaled_train: DataFrame, det: Detector, p: float = THRESHOLD_PERCENTILE) -> Fit:
    """Distances of training rows to ``det``'s centres -> sizes, cost and exact thresholds."""
    dist = persist(with_nearest(scaled_train, det.clusters, det.centres).select("cluster", "sq", "distance"))
    try:
        return calibrate_distances(dist, det, p)
    finally:
        dist.unpersist()


def calibrate_distances(train_dist: DataFrame, det: Detector, p: float = THRESHOLD_PERCENTILE) -> Fit:
    """Sizes, cost and exact thresholds from persisted ``(cluster, sq, distance)`` training rows."""
    prof = profile(train_dist, det.clusters, (p,))
    return Fit(det.with_thresholds(prof.threshold(p), prof.n), prof)


def fit_detector(scaled_train: DataFrame, ranges: Ranges, k: int, seed: int = KMEANS_SEED,
                 max_iter: int = MAX_ITERATIONS, model_id: int | None = None,
                 p: float = THRESHOLD_PERCENTILE) -> Fit:
    """MLlib k-means on persisted scaled training rows, then calibration."""
    centres = fit_kmeans(scaled_train, k, seed=seed, max_iter=max_iter)
    det = Detector(model_id if model_id is not None else k, ranges, tuple(range(len(centres))),
                   tuple(centres), k)
    return calibrate(scaled_train, det, p)


def fit_frame(spark: SparkSession, fit: Fit) -> DataFrame:
    """``(cluster, center, n_members, max_distance, threshold)`` of a fitted detector."""
    det, prof = fit.detector, fit.profile
    rows = [(c, list(centre), prof.n[c], prof.max_distance[c], prof.threshold()[c])
            for c, centre in zip(det.clusters, det.centres)]
    return spark.createDataFrame(
        rows, "cluster int, center array<double>, n_members bigint, max_distance double, threshold double")


def fit_centres(train: DataFrame, n_train: int, ks: Sequence[int], seed: int = KMEANS_SEED,
                id_col: str = "conn_id") -> dict[int, list[tuple[float, ...]]]:
    """The k-means centres for every k, from ``train``'s ids and ``features`` arrays."""
    packed = packed_vectors(train, id_col, n_train)
    try:
        return fit_sweep(packed, ks, seed)
    finally:
        packed.unpersist()


def fit_detectors(train: DataFrame, ranges: Ranges, n_train: int, ks: Sequence[int], out_dir: str, seed: int = KMEANS_SEED,
                  p: float = THRESHOLD_PERCENTILE, id_col: str = "conn_id") -> dict[int, Fit]:
    """One detector per k, stored under ``out_dir``; all distances are found in one pass and all thresholds together."""
    fitted = fit_centres(train, n_train, ks, seed, id_col)
    ids, first = {}, 0  # clusters are numbered through
    for k, centres in fitted.items():
        ids[k], first = range(first, first + len(centres)), first + len(centres)
    found = train.select(*[nearest(F.col("features"), ids[k], centres).alias(f"k{k}") for k, centres in fitted.items()])
    dist = persist(found.select(F.inline(F.array(*found.columns))).withColumn("distance", F.sqrt("sq")))
    try:
        prof = profile(dist, range(first), (p,))
    finally:
        dist.unpersist()

    fits = {}
    for k, centres in fitted.items():
        own = prof.part(ids[k])
        det = Detector(k, ranges, own.clusters, tuple(centres), k)
        fits[k] = Fit(det.with_thresholds(own.threshold(p), own.n), own)
    save_detectors(train.sparkSession, [fit.detector for fit in fits.values()], f"{out_dir}/models")
    return fits


def training_table(records: DataFrame, out_dir: str, seed: int = SPLIT_SEED,
                   normal_label: str = NORMAL_LABEL,
                   features: Sequence[str] = NUMERIC_FEATURES,
                   id_col: str = "conn_id") -> tuple[DataFrame, Ranges, int]:
    """Ids and ``features`` of the valid normal training rows, scaled by their own ranges and written once."""
    train = training_rows(records, seed, normal_label, features, id_col, keep=[id_col])
    ranges, n = fit_ranges(train, features)
    write_table(ranges_table(records.sparkSession, ranges), f"{out_dir}/feature_ranges.parquet")
    scaled = train.select(id_col, F.array(*scaled_cols(ranges, features)).alias("features"))
    path = write_table(scaled, f"{out_dir}/training.parquet")
    return records.sparkSession.read.parquet(path), ranges, n


def scaled_training(records: DataFrame, out_dir: str, seed: int = SPLIT_SEED) -> tuple[DataFrame, Ranges, int]:
    """:func:`training_table` as persisted vectors."""
    train, ranges, n = training_table(records, out_dir, seed)
    return persisted_vectors(train, "conn_id"), ranges, n


def train_detector(records: DataFrame, out_dir: str, k: int = 4, seed: int = KMEANS_SEED,
                   split_seed: int = SPLIT_SEED, model_id: int | None = None) -> DataFrame:
    """Fit one detector on normal training traffic and store ranges, centres and thresholds."""
    spark = records.sparkSession
    scaled, ranges, _ = scaled_training(records, out_dir, split_seed)
    try:
        fit = fit_detector(scaled, ranges, k, seed, model_id=model_id)
        fit.detector.save(spark, f"{out_dir}/detector")
        return fit_frame(spark, fit)
    finally:
        scaled.unpersist()


def kmeans_fit(records: DataFrame, out_dir: str, k: int = 4, seed: int = KMEANS_SEED,
               split_seed: int = SPLIT_SEED, max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """MLlib k-means on the scaled normal training rows: centres and member counts."""
    spark = records.sparkSession
    scaled, ranges, _ = scaled_training(records, out_dir, split_seed)
    try:
        centres = fit_kmeans(scaled, k, seed=seed, max_iter=max_iter)
        ids = list(range(len(centres)))
        counts = (with_nearest(scaled, ids, centres).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
                  .collect())
        n = {int(r["cluster"]): int(r["n"]) for r in counts}
        rows = [(c, list(centres[c]), n.get(c, 0)) for c in ids]
        return spark.createDataFrame(rows, "cluster int, center array<double>, n_members bigint")
    finally:
        scaled.unpersist()


def k_sweep(records: DataFrame, out_dir: str, ks: Sequence[int] = K_VALUES, seed: int = KMEANS_SEED,
            split_seed: int = SPLIT_SEED) -> DataFrame:
    """One detector per k on the same scaled rows: cost, centres returned and empty clusters."""
    train, ranges, n_train = training_table(records, out_dir, split_seed)
    fits = fit_detectors(train, ranges, n_train, ks, out_dir, seed)
    rows = [(int(k), n_train, len(fit.detector.clusters), sum(1 for n in fit.profile.n.values() if n == 0), fit.wssse)
            for k, fit in fits.items()]
    return records.sparkSession.createDataFrame(rows, "k int, n_train bigint, n_centers int, empty_clusters int, wssse double")


def detect_anomalies(records: DataFrame, out_dir: str, ks: Sequence[int] = K_VALUES,
                     seed: int = KMEANS_SEED, split_seed: int = SPLIT_SEED,
                     normal_label: str = NORMAL_LABEL, id_col: str = "conn_id") -> DataFrame:
    """The whole experiment: a per-k, per-split, per-class accuracy report.

    Writes the quarantine, training ranges, prepared table, the detectors
    and the report under ``out_dir``; returns the report read back.
    """
    spark = records.sparkSession
    prep = prepare_training_set(records, out_dir, split_seed, normal_label, id_col=id_col)
    rows, in_training = prep.table(spark), F.col("split") == "train"
    fits = fit_detectors(rows.where(in_training), prep.ranges, prep.n_train, ks, out_dir, seed, id_col=id_col)

    # The clusters of all detectors are numbered through, and each search has one reader: a second would repeat it.
    searches, thresholds = [], []
    for fit in fits.values():
        det, first = fit.detector, len(thresholds)
        searches.append(nearest(F.col("features"), range(first, first + len(det.clusters)), det.centres))
        thresholds += [det.thresholds[c] for c in det.clusters]
    found = rows.where(~in_training).select("split", "is_normal", F.posexplode(F.array(*searches)).alias("place", "found"))
    flagged = beyond(F.sqrt("found.sq"), threshold_of(F.col("found.cluster"), dict(enumerate(thresholds))))
    totals = found.select(F.get(F.array(*[F.lit(k) for k in fits]), F.col("place")).alias("k"), "split", "is_normal", flagged.alias("flagged")).groupBy(
        "k").agg(*held_out_aggs())
    costs = spark.createDataFrame([(k, fit.wssse) for k, fit in fits.items()], "k int, wssse double")
    counts = [name for name in totals.columns if name != "k"]
    report = report_rows(costs.join(totals, "k", "left").fillna(0, counts), F.col("k"))
    return spark.read.parquet(write_table(report, f"{out_dir}/report.parquet"))


def sweep_label_counts(records: DataFrame, vocab: DataFrame, out_dir: str, ks: Sequence[int] = K_VALUES,
                       seed: int = KMEANS_SEED, split_seed: int = SPLIT_SEED) -> DataFrame:
    """Cluster-by-label histogram of all labelled records for one clustering per k.

    One pass over the records finds the nearest centre of every clustering.
    """
    spark = records.sparkSession
    train, ranges, n_train = training_table(records, out_dir, split_seed)
    fitted = fit_centres(train, n_train, ks, seed)
    labelled = with_parsed(records.where(F.col(LABEL).isNotNull()), keep=[LABEL])
    # Written once, so that cells are not parsed again for every k.
    vectors = spark.read.parquet(write_table(labelled.select(LABEL, F.array(*scaled_cols(ranges)).alias("vector")), f"{out_dir}/labelled.parquet"))
    found = vectors.select(LABEL, *[nearest(F.col("vector"), range(len(centres)), centres)["cluster"].alias(f"k{k}")
                                    for k, centres in fitted.items()])
    choices = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("cluster")) for k in fitted])
    counts = found.select(LABEL, F.inline(choices)).groupBy("k", "cluster", LABEL).agg(F.count("*").alias("c"))
    clusters = spark.createDataFrame([(k, c) for k, centres in fitted.items() for c in range(len(centres))], "k int, cluster int")
    return label_histogram(counts, vocab, clusters)


def select_k(report: DataFrame) -> DataFrame:
    """Choose k on the eval sets: the highest balanced accuracy, ties to the smaller k.

    Balanced accuracy is the mean of the share of eval normal rows left
    unflagged and the share of eval anomalous rows flagged; the test-set value
    of the same detector is reported beside it but takes no part in the choice.
    """
    def rate(split: str, normal: bool):
        cell = (F.col("split") == split) & (F.col("is_normal") == F.lit(normal))
        return F.max(F.when(cell & (F.col("total") > 0), F.col("correct") / F.col("total")))

    per_k = report.groupBy("k").agg(
        F.first("wssse").alias("wssse"),
        rate("eval", True).alias("eval_normal_rate"), rate("eval", False).alias("eval_anomalous_rate"),
        rate("test", True).alias("test_normal_rate"), rate("test", False).alias("test_anomalous_rate"))
    per_k = (per_k.withColumn("eval_balanced_accuracy", (F.col("eval_normal_rate") + F.col("eval_anomalous_rate")) / 2)
             .withColumn("test_balanced_accuracy", (F.col("test_normal_rate") + F.col("test_anomalous_rate")) / 2))
    per_k = persist(per_k)
    try:
        top = (per_k.orderBy(F.col("eval_balanced_accuracy").desc_nulls_last(), F.col("k"))
               .select("k").limit(1).collect())
    finally:
        per_k.unpersist()
    best = int(top[0]["k"]) if top else None
    return (per_k.select("k", "wssse", "eval_normal_rate", "eval_anomalous_rate", "eval_balanced_accuracy",
                         "test_balanced_accuracy", (F.col("k") == F.lit(best)).alias("selected"))
            .orderBy("k"))


def refit(records: DataFrame, det: Detector, out_dir: str, rounds: int = 3, seed: int = SPLIT_SEED,
          normal_label: str = NORMAL_LABEL) -> Detector:
    """Stored centres refined by Lloyd rounds, with thresholds of the training rows; written under ``out_dir``.

    Deterministic: no random initialisation is involved.
    """
    train = persist(with_scaled(training_rows(records, seed, normal_label, keep=["conn_id"]), det.ranges))
    try:
        centres, _, _ = lloyd_refine(train, det.clusters, det.centres, rounds)
        fit = calibrate(train, det.with_centres(det.clusters, centres))
    finally:
        train.unpersist()
    fit.detector.save(records.sparkSession, f"{out_dir}/detector")
    return fit.detector


def refit_and_evaluate(records: DataFrame, det: Detector, out_dir: str, rounds: int = 3,
                       seed: int = SPLIT_SEED, normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Held-out accuracy of the detector after :func:`refit`."""
    refined = refit(records, det, out_dir, rounds, seed, normal_label)
    scored = score_frame(held_out(records, seed, normal_label), refined, ["split", "is_normal"])
    return report_rows(scored.agg(*held_out_aggs()), None, include_k=False)


def unseen_accuracy(records: DataFrame, det: Detector, out_dir: str, rounds: int = 3,
                    seed: int = SPLIT_SEED, normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Held-out accuracy after :func:`refit`, apart for records whose features equal a training record's.

    Features are compared as numbers (bad cells 0).  Held-out and training records with equal features meet
    in one aggregate, so no set of records has to fit in memory, and a record that repeats often is one row there.
    """
    refined = refit(records, det, out_dir, rounds, seed, normal_label)
    values = F.array(*lenient_cols()).alias("values")
    parsed = with_parsed(held_out(records, seed, normal_label), keep=["split", "is_normal"]).select("*", values)
    judged = with_verdict(score_parsed(parsed, refined), refined).select("values", "split", "is_normal", "flagged")
    known = training_rows(records, seed, normal_label, keep=[]).select(values)
    # Training records have no split here.
    kinds = judged.unionByName(known, allowMissingColumns=True).groupBy("values").agg(
        (F.count_if(F.col("split").isNull()) > 0).alias("seen"), *held_out_aggs())
    cells = [(split, normal) for split in HELD_OUT_SPLITS for normal in (True, False)]
    totals = kinds.groupBy("seen").agg(*[F.sum(f"{count}{i}").alias(f"{count}{i}") for i in range(len(cells)) for count in "tf"])
    found = totals.select("seen", F.inline(F.array(*[
        F.struct(F.lit(split).alias("split"), F.lit(normal).alias("is_normal"), F.col(f"t{i}").alias("total"),
                 (F.col(f"t{i}") - F.col(f"f{i}") if normal else F.col(f"f{i}")).alias("correct"))
        for i, (split, normal) in enumerate(cells)])))
    cell, total, right = ["split", "is_normal", "seen"], F.coalesce("total", F.lit(0)), F.coalesce("correct", F.lit(0))
    return records.sparkSession.createDataFrame(
        [(*c, seen) for c in cells for seen in (True, False)], "split string, is_normal boolean, seen boolean").join(
        found, cell, "left").select(*cell, total.alias("total"), right.alias("correct"), (total - right).alias("incorrect"),
                                    pct(right, total).alias("correct_pct"))


def weekly_backtest(records: DataFrame, out_dir: str, k: int = 4, seed: int = KMEANS_SEED,
                    normal_label: str = NORMAL_LABEL, id_col: str = "conn_id",
                    fits_at_once: int = FITS_AT_ONCE) -> DataFrame:
    """Accuracy in every week (from Monday) of a detector trained on all normal traffic before it.

    The parsed records are written once, by week, so that a fit reads only the
    weeks before and a verdict only its own.  Weeks without training rows are left out.
    """
    spark, day = records.sparkSession, F.to_date("captured_at")
    parsed = with_parsed(records.where(F.col(LABEL).isNotNull()), keep=[id_col, "captured_at", LABEL])
    path = write_table(parsed.select(
        id_col, (F.col(LABEL) == normal_label).alias("is_normal"), is_valid().alias("valid"),
        *[value.alias(PREFIX + name) for name, value in zip(NUMERIC_FEATURES, lenient_cols(), strict=True)],
        F.date_sub(day, F.weekday(day)).alias("week")), f"{out_dir}/parsed.parquet", partition_by=["week"])
    table = spark.read.parquet(path)

    def one(week: date) -> list:
        before = table.where((F.col("week") < week) & F.col("is_normal") & F.col("valid"))
        if before.isEmpty():
            return []
        ranges, n_train = fit_ranges(before)
        train = persisted_vectors(before.select(id_col, F.array(*scaled_cols(ranges)).alias("features")), id_col)
        try:
            det = fit_detector(train, ranges, k, seed).detector
        finally:
            train.unpersist()
        det.save(spark, f"{out_dir}/models/week={week}")
        scored = with_verdict(score_parsed(table.where(F.col("week") == week).drop("week", "valid"), det), det)
        counts = {normal: (total, flagged) for normal, total, flagged in scored.groupBy("is_normal").agg(
            F.count("*"), F.count_if("flagged")).collect()}
        return [(week, normal, n_train, *counts.get(normal, (0, 0))) for normal in (True, False)]

    weeks = sorted(week for (week,) in table.select("week").distinct().collect())
    rows = [row for found in for_each(weeks, one, fits_at_once) for row in found]
    correct = F.when(F.col("is_normal"), F.col("total") - F.col("flagged")).otherwise(F.col("flagged"))
    return spark.createDataFrame(
        rows, "week_start date, is_normal boolean, n_train bigint, total bigint, flagged bigint").select(
        "week_start", "is_normal", "n_train", "total", correct.alias("correct"),
        (F.col("total") - correct).alias("incorrect"), pct(correct, F.col("total")).alias("correct_pct"))
