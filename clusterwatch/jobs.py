"""Ready-to-run jobs over a data folder of tables.

Every function takes ``(spark, data_dir)``: it reads the tables it needs from
``data_dir`` (``conn_records``, ``conn_lines``, ``live_traffic``, the stored
detector tables and ``label_vocab``), runs on Spark and returns a DataFrame.
Jobs that store results write them to a fresh run folder under the
session's shared folder (``spark.checkpoint.dir``); see
:mod:`clusterwatch.session`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterwatch.operators import alarms, clustering, drift, features, profiles, rolling, scoring, splits
from clusterwatch.operators.clustering import persist, score_parsed
from clusterwatch.plans import density, experiment, isolation, mixed, results
from clusterwatch.schema import (CONN_LINES, CONN_RECORDS, DEFAULT_MODEL_ID, DETECTOR_CENTERS,
                                 DETECTOR_RANGES, LABEL, LABEL_VOCAB, LINE_FIELDS, LIVE_LABELS, LIVE_TRAFFIC, NORMAL_LABEL)
from clusterwatch.session import apply_job_settings, new_run_dir
from clusterwatch.sources import landing
from clusterwatch.sources.detector import Detector, load_detector
from clusterwatch.sources.tables import read_table, table_path, write_table
from clusterwatch.streaming import accuracy, adapting, bursts, live, releases


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, data_dir, CONN_RECORDS)


def _detector(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
              with_thresholds: bool = True) -> Detector:
    apply_job_settings(spark)
    return load_detector(spark, data_dir, model_id, with_thresholds)


def _training_distances(records: DataFrame, det: Detector) -> DataFrame:
    """Valid normal training rows scaled by ``det``'s ranges, with cluster and distance."""
    train = features.training_rows(records)
    return score_parsed(train, det)


def _all_distances(records: DataFrame, det: Detector) -> DataFrame:
    """Every record, leniently parsed and scaled by ``det``'s ranges, with cluster and distance."""
    return score_parsed(features.with_parsed(records, keep=["conn_id", LABEL]), det)


# ---- splits and label predicates --------------------------------------------

def filter_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records labelled exactly ``normal.``."""
    return splits.filter_normal(_records(spark, data_dir))


def filter_anomalous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with any other non-null label."""
    return splits.filter_anomalous(_records(spark, data_dir))


def select_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the normal training rows, repeats kept."""
    return splits.select_labels(_records(spark, data_dir))


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash bucket and split of every record."""
    return splits.weighted_split(_records(spark, data_dir))


def one_class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five working sets of the one-class experiment."""
    return splits.one_class_split(_records(spark, data_dir))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and class, marking the discarded set."""
    return splits.split_counts(_records(spark, data_dir))


def keyless_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 65/15/20 split of ``lineitem``, a table without a unique key; the parts are written."""
    out = new_run_dir(spark, "keyless_split")
    return splits.keyless_split(read_table(spark, data_dir, "lineitem"), f"{out}/parts")


# ---- feature preparation ----------------------------------------------------

def drop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without the categorical columns and the label."""
    return features.drop_features(_records(spark, data_dir))


def numeric_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, bad, numeric and non-finite cell counts per numeric feature."""
    return features.numeric_validity(_records(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing validation; they are also written to a quarantine table."""
    out = new_run_dir(spark, "validate_records")
    path = write_table(features.validate_records(_records(spark, data_dir)), f"{out}/quarantine.parquet")
    return spark.read.parquet(path)


def coerce_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's features as doubles, bad cells 0."""
    return features.coerce_lenient(_records(spark, data_dir))


def coerce_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows' features as doubles; fails on any bad or non-finite training cell."""
    return features.coerce_strict(_records(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scaled by the stored detector's ranges."""
    det = _detector(spark, data_dir, with_thresholds=False)
    return features.minmax_scale(_records(spark, data_dir), det.ranges)


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's unscaled features as a dense vector."""
    return features.assemble_vectors(_records(spark, data_dir))


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies and their labels for every distinct record; the distinct records are written with their features."""
    path = write_table(features.distinct_records(_records(spark, data_dir)), f"{new_run_dir(spark, 'distinct_records')}/records.parquet")
    return spark.read.parquet(path).select("conn_id", "copies", "n_normal", "n_anomalous", "n_unlabelled", "conflicting")


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training min and max per feature."""
    return features.feature_ranges(_records(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and valid training rows."""
    return features.row_count(_records(spark, data_dir))


def rows_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records as comma-separated lines, nulls as ``null``."""
    return landing.rows_to_lines(_records(spark, data_dir))


def lines_to_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed line split into tokens."""
    return landing.line_tokens(read_table(spark, data_dir, CONN_LINES))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels with their counts."""
    return profiles.distinct_labels(_records(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per vocabulary entry, ignoring case."""
    return profiles.label_counts(_records(spark, data_dir), read_table(spark, data_dir, LABEL_VOCAB))


# ---- ingestion of landed lines ----------------------------------------------

def ingest_connection_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines to records, in one pass.

    Accepted and quarantined lines are written together, partitioned by
    status: ``status=accepted`` is the records table and
    ``status=quarantined`` keeps each malformed line with its field count.
    """
    out = new_run_dir(spark, "ingest_connection_lines")
    classified = landing.classify(landing.distinct_lines(read_table(spark, data_dir, CONN_LINES)))
    path = write_table(landing.landed_table(classified), f"{out}/landed.parquet", partition_by=["status"])
    records = spark.read.parquet(path).where(F.col("status") == "accepted")
    return records.select("line_id", "file_name", "line_no", *LINE_FIELDS)


def ingest_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines accepted, quarantined, skipped and re-landed."""
    return landing.file_summary(read_table(spark, data_dir, CONN_LINES))


# ---- the stored detector: clustering and profiles ---------------------------

def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored centres, one row per model, cluster and feature."""
    return clustering.centres_frame_long(read_table(spark, data_dir, DETECTOR_CENTERS),
                                         read_table(spark, data_dir, DETECTOR_RANGES))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centre of every record."""
    det = _detector(spark, data_dir, with_thresholds=False)
    return _all_distances(_records(spark, data_dir), det).select("conn_id", "cluster")


def centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored centre and the distance to it, for every record."""
    det = _detector(spark, data_dir, with_thresholds=False)
    return _all_distances(_records(spark, data_dir), det).select("conn_id", "cluster", "distance")


def wssse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training cost of the stored detector."""
    det = _detector(spark, data_dir, with_thresholds=False)
    d = _training_distances(_records(spark, data_dir), det)
    return d.agg(F.count(F.lit(1)).alias("n_train"), F.coalesce(F.sum("sq"), F.lit(0.0)).alias("wssse"))


def lloyd_refine(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """Stored centres refined by assign-and-average rounds over the training rows."""
    det = _detector(spark, data_dir, with_thresholds=False)
    train = persist(clustering.with_scaled(features.training_rows(_records(spark, data_dir), keep=["conn_id"]),
                                           det.ranges))
    try:
        centres, counts, _ = clustering.lloyd_refine(train, det.clusters, det.centres, rounds)
    finally:
        train.unpersist()
    rows = [(c, list(centre), counts.get(c, 0)) for c, centre in zip(det.clusters, centres)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, n_members bigint")


def _with_training_distances(spark, data_dir, fn):
    det = _detector(spark, data_dir)
    dist = persist(_training_distances(_records(spark, data_dir), det))
    try:
        return fn(dist, det)
    finally:
        dist.unpersist()


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per stored cluster."""
    det = _detector(spark, data_dir)
    return profiles.cluster_sizes(_training_distances(_records(spark, data_dir), det), det)


def cluster_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest training-member distance per stored cluster."""
    det = _detector(spark, data_dir)
    return profiles.cluster_max_distance(_training_distances(_records(spark, data_dir), det), det)


def cluster_thresholds(spark: SparkSession, data_dir: str, p: float = 97.0) -> DataFrame:
    """Exact type-6 percentile thresholds recalibrated on training rows."""
    return _with_training_distances(spark, data_dir, lambda d, det: profiles.cluster_thresholds(d, det, p))


def approx_cluster_thresholds(spark: SparkSession, data_dir: str, p: float = 97.0) -> DataFrame:
    """One-pass approximate percentile thresholds."""
    det = _detector(spark, data_dir)
    return profiles.approx_cluster_thresholds(_training_distances(_records(spark, data_dir), det), det, p)


def rolling_thresholds(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """For each day, the stored clusters' thresholds over the days up to it, from one stored summary per day and cluster."""
    det, out = _detector(spark, data_dir), new_run_dir(spark, "rolling_thresholds")
    train = score_parsed(features.training_rows(_records(spark, data_dir), keep=["captured_at"]), det)
    path = write_table(rolling.day_summaries(train.withColumn("day", F.to_date("captured_at"))), f"{out}/summaries.parquet")
    return rolling.rolling_thresholds(spark.read.parquet(path), det.clusters, days)


def cluster_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of training-member distances per stored cluster."""
    det = _detector(spark, data_dir)
    return profiles.cluster_distance_stats(_training_distances(_records(spark, data_dir), det), det)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, maximum distance, recalibrated and stored threshold per cluster."""
    return _with_training_distances(spark, data_dir, profiles.cluster_profile)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholds at several percentiles and the held-out normal rows each flags."""
    det = _detector(spark, data_dir)
    records = _records(spark, data_dir)
    held_normal = score_parsed(features.with_parsed(
        scoring.held_out(records).where(F.col("is_normal")), keep=["conn_id"]), det)
    return _with_training_distances(
        spark, data_dir, lambda d, det_: profiles.threshold_sweep(d, held_normal, det_))


def cluster_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services of each stored cluster's training members, with their shares."""
    det = _detector(spark, data_dir)
    train = features.training_rows(_records(spark, data_dir), keep=["conn_id", "service"])
    return profiles.cluster_service_mix(score_parsed(train, det))


def labels_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows' labels ordered by cluster and id."""
    det = _detector(spark, data_dir)
    return profiles.ordered_by_cluster(_training_distances(_records(spark, data_dir), det), LABEL)


def distances_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows' distances ordered by cluster and id."""
    det = _detector(spark, data_dir)
    return profiles.ordered_by_cluster(_training_distances(_records(spark, data_dir), det), "distance")


def cluster_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster x vocabulary histogram of labelled records."""
    det = _detector(spark, data_dir)
    scored = _all_distances(_records(spark, data_dir).where(F.col(LABEL).isNotNull()), det)
    return profiles.cluster_label_counts(scored, det, read_table(spark, data_dir, LABEL_VOCAB))


# ---- scoring with the stored detector ---------------------------------------

def score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out records with their verdicts."""
    return scoring.score_anomalies(_records(spark, data_dir), _detector(spark, data_dir))


def score_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scored; the scored table is written."""
    out = new_run_dir(spark, "score_connections")
    scored = scoring.score_connections(_records(spark, data_dir), _detector(spark, data_dir))
    return spark.read.parquet(write_table(scored, f"{out}/scored.parquet"))


def verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged and unflagged held-out records per split and class."""
    return scoring.verdict_counts(_records(spark, data_dir), _detector(spark, data_dir))


def verdict_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged and unflagged shares over all records."""
    return scoring.verdict_rates(_records(spark, data_dir), _detector(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the stored detector, with its training cost."""
    return scoring.evaluation_report(_records(spark, data_dir), _detector(spark, data_dir))


def detection_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share of held-out records per label."""
    return scoring.detection_by_label(_records(spark, data_dir), _detector(spark, data_dir))


def misjudged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out records the stored detector judges wrongly."""
    return scoring.misjudged_records(_records(spark, data_dir), _detector(spark, data_dir))


def service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, anomalous labels and flagged share per service."""
    return scoring.service_profile(_records(spark, data_dir), _detector(spark, data_dir))


def drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share and mean distance per capture day."""
    return scoring.drift_by_day(_records(spark, data_dir), _detector(spark, data_dir))


def drift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of live normal traffic is from the training data, day by day."""
    train = features.training_rows(_records(spark, data_dir), keep=[])
    normal = drift.latest_labels(read_table(spark, data_dir, LIVE_LABELS)).where(F.col(LABEL) == NORMAL_LABEL).select("event_id")
    live_normal = read_table(spark, data_dir, LIVE_TRAFFIC).dropDuplicates(["event_id"]).join(normal, "event_id")
    parsed = features.with_parsed(live_normal.withColumn("day", F.to_date("event_time")), keep=["day"])
    return drift.daily_distances(train, parsed, new_run_dir(spark, "drift_test"))


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features that take each flagged record furthest from its cluster's centre."""
    return scoring.explain_anomalies(_records(spark, data_dir), _detector(spark, data_dir))


def flag_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of categories that are common among flagged records."""
    return alarms.flag_patterns(scoring.score_frame(_records(spark, data_dir), _detector(spark, data_dir), alarms.CATEGORIES),
                                new_run_dir(spark, "flag_patterns"))


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of hours in which each service is flagged at a steady rate."""
    return alarms.change_points(scoring.score_frame(_records(spark, data_dir), _detector(spark, data_dir), ["service", "captured_at"]))


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ranges, sizes, thresholds, the label histogram and the report as tables."""
    return results.write_results(_records(spark, data_dir), _detector(spark, data_dir),
                                 read_table(spark, data_dir, LABEL_VOCAB), new_run_dir(spark, "write_results"))


# ---- training, the sweep and the whole experiment ---------------------------

def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """MLlib k-means on the prepared training rows."""
    return experiment.kmeans_fit(_records(spark, data_dir), new_run_dir(spark, "kmeans_fit"), k)


def train_detector(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Fit and store one detector."""
    return experiment.train_detector(_records(spark, data_dir), new_run_dir(spark, "train_detector"), k)


def mixed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a detector whose clusters also use protocol, service and flag."""
    return mixed.train_mixed(_records(spark, data_dir), new_run_dir(spark, "mixed_clusters"))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detectors for k = 2-10, 20, 30, 40, 50, 100."""
    return experiment.k_sweep(_records(spark, data_dir), new_run_dir(spark, "k_sweep"))


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared table: split, class, label and scaled features of every kept record."""
    prep = experiment.prepare_training_set(_records(spark, data_dir), new_run_dir(spark, "prepare_training_set"))
    return prep.table(spark)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole experiment's per-k accuracy report."""
    return experiment.detect_anomalies(_records(spark, data_dir), new_run_dir(spark, "detect_anomalies"))


def detect_anomalies_k4(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment with one detector, k = 4: how many held-out records are judged correctly."""
    return experiment.detect_anomalies(_records(spark, data_dir), new_run_dir(spark, "detect_anomalies"), ks=(4,))


def experiment_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole experiment's per-k accuracy report, from landed capture lines."""
    return experiment.detect_anomalies(ingest_connection_lines(apply_job_settings(spark), data_dir),
                                       new_run_dir(spark, "experiment_from_csv"), id_col="line_id")


def sweep_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster x vocabulary histogram of labelled records for every k of the sweep."""
    return experiment.sweep_label_counts(_records(spark, data_dir), read_table(spark, data_dir, LABEL_VOCAB),
                                         new_run_dir(spark, "sweep_label_counts"))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per week of a detector trained on the weeks before."""
    return experiment.weekly_backtest(_records(spark, data_dir), new_run_dir(spark, "weekly_backtest"))


def unseen_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the refined detector, apart for copies of training records and for new ones."""
    return experiment.unseen_accuracy(_records(spark, data_dir), _detector(spark, data_dir, with_thresholds=False),
                                      new_run_dir(spark, "unseen_accuracy"))


def density_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out records flagged by their distance to the fifth nearest training record."""
    return density.density_scores(_records(spark, data_dir), new_run_dir(spark, "density_scores"))


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out records scored by how soon random cuts part them from normal training records."""
    return isolation.isolation_scores(_records(spark, data_dir), new_run_dir(spark, "isolation_scores"))


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep's eval-set accuracy per k, with the chosen k marked."""
    return experiment.select_k(detect_anomalies(spark, data_dir))


def refit_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd-refined stored detector, recalibrated and evaluated."""
    return experiment.refit_and_evaluate(_records(spark, data_dir), _detector(spark, data_dir, with_thresholds=False),
                                         new_run_dir(spark, "refit_and_evaluate"))


# ---- streaming --------------------------------------------------------------

def adaptive_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored detector's centres after each day of live traffic that they follow."""
    out, det = new_run_dir(spark, "adaptive_centres"), _detector(spark, data_dir)
    adapting.follow_traffic(spark, table_path(data_dir, LIVE_TRAFFIC), det, out, f"{out}/checkpoint").awaitTermination()
    return adapting.centres_by_day(spark, out, det)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live traffic scored as a stream, one verdict per delivered row."""
    out = new_run_dir(spark, "score_stream")
    q = live.score_stream(spark, table_path(data_dir, LIVE_TRAFFIC), _detector(spark, data_dir),
                          f"{out}/verdicts", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/verdicts")


def score_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live traffic scored as a stream, one verdict per distinct event."""
    out = new_run_dir(spark, "score_live_stream")
    q = live.score_live_stream(spark, table_path(data_dir, LIVE_TRAFFIC), _detector(spark, data_dir),
                               f"{out}/verdicts", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/verdicts")


def stream_verdict_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running flagged and unflagged totals of distinct live events."""
    out = new_run_dir(spark, "stream_verdict_totals")
    q = live.stream_verdict_totals(spark, table_path(data_dir, LIVE_TRAFFIC), _detector(spark, data_dir),
                                   f"{out}/totals", f"{out}/checkpoint")
    q.awaitTermination()
    return live.current(spark, f"{out}/totals")


def stream_flag_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share of distinct live events per event-time hour, from a stream."""
    out = new_run_dir(spark, "stream_flag_rate_windows")
    q = live.stream_flag_rate_windows(spark, table_path(data_dir, LIVE_TRAFFIC), _detector(spark, data_dir),
                                      f"{out}/windows", f"{out}/checkpoint")
    q.awaitTermination()
    return live.current(spark, f"{out}/windows", "window_start")


def score_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines parsed, validated and scored as a stream."""
    out = new_run_dir(spark, "score_landing_files")
    q = live.score_landing_files(spark, table_path(data_dir, CONN_LINES), _detector(spark, data_dir),
                                 f"{out}/landed", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/landed").where("status = 'accepted'").drop("n_fields", "line", "status")


def live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on live traffic per class, from streams of events and of the labels that follow them."""
    out = new_run_dir(spark, "live_accuracy")
    q = accuracy.track_accuracy(spark, table_path(data_dir, LIVE_TRAFFIC), table_path(data_dir, LIVE_LABELS),
                                _detector(spark, data_dir), f"{out}/events", f"{out}/checkpoint")
    q.awaitTermination()
    return accuracy.accuracy(spark, f"{out}/events")


def live_model_refresh(spark: SparkSession, data_dir: str,
                       models: Sequence[tuple[int, datetime]] = ((101, datetime.min), (102, datetime(2026, 3, 16)))) -> DataFrame:
    """Live traffic scored as a stream, each event by the detector released last before it arrived."""
    out = new_run_dir(apply_job_settings(spark), "live_model_refresh")
    releases.release(spark, models, f"{out}/releases")
    q = releases.score_with_releases(spark, table_path(data_dir, LIVE_TRAFFIC), data_dir, f"{out}/releases", f"{out}/verdicts", f"{out}/checkpoint")
    q.awaitTermination()
    return releases.verdicts(spark, f"{out}/verdicts")


def attack_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of flagged live events per service, from a stream."""
    out = new_run_dir(spark, "attack_bursts")
    q = bursts.track_bursts(spark, table_path(data_dir, LIVE_TRAFFIC), _detector(spark, data_dir), f"{out}/slots", f"{out}/checkpoint")
    q.awaitTermination()
    return bursts.bursts(spark, f"{out}/slots")
