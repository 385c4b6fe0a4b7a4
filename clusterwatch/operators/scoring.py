"""Scoring records with a detector, and the verdict reports.

A record is *flagged* when its distance to the nearest centre is strictly
greater than that cluster's threshold.  Another cluster's wider threshold
never rescues it; a record exactly on the threshold is not flagged; a null
distance (NaN vector) or a null threshold (empty cluster) flags nothing.

Scoring is one narrow projection that carries the detector with it,
so it never shuffles data rows; the reports are global or per-label partial
aggregates over that projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterwatch.functions.nearest import beyond
from clusterwatch.functions.rows import rows_where
from clusterwatch.functions.splits import pct
from clusterwatch.operators.clustering import score_parsed, scaled_names, with_nearest, with_scaled
from clusterwatch.operators.features import is_valid, with_parsed
from clusterwatch.operators.splits import with_classes
from clusterwatch.schema import (HELD_OUT_SPLITS, LABEL, NORMAL_LABEL, NUMERIC_FEATURES,
                                 SPLIT_SEED)
from clusterwatch.sources.detector import Detector


def with_verdict(scored: DataFrame, det: Detector) -> DataFrame:
    """Add the cluster's ``threshold`` and ``flagged`` to rows carrying ``cluster`` and ``distance``."""
    return (scored.withColumn("threshold", det.threshold(F.col("cluster")))
            .withColumn("flagged", beyond(F.col("distance"), F.col("threshold"))))


def score_frame(records: DataFrame, det: Detector, keep: Sequence[str],
                features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Leniently parsed records scored: ``keep`` columns plus cluster, distance, threshold, flagged."""
    return with_verdict(score_parsed(with_parsed(records, features, keep=list(keep)), det, features), det)


def held_out(records: DataFrame, seed: int = SPLIT_SEED, normal_label: str = NORMAL_LABEL,
             id_col: str = "conn_id") -> DataFrame:
    """Labelled records in the eval and test buckets, with ``split`` and ``is_normal``."""
    return with_classes(records, id_col, seed, normal_label).where(F.col("split") != F.lit("train"))


def score_anomalies(records: DataFrame, det: Detector, seed: int = SPLIT_SEED,
                    normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Held-out records with split, class, nearest cluster, distance and verdict."""
    scored = score_frame(held_out(records, seed, normal_label), det, ["conn_id", "split", "is_normal"])
    return scored.select("conn_id", "split", "is_normal", "cluster", "distance", "flagged")


def score_connections(records: DataFrame, det: Detector, id_col: str = "conn_id") -> DataFrame:
    """Every record scored: cluster, distance, that cluster's threshold and the flag."""
    return score_frame(records, det, [id_col]).select(id_col, "cluster", "distance", "threshold", "flagged")


def _cells(splits: Sequence[str] = HELD_OUT_SPLITS):
    return [(s, n) for s in splits for n in (True, False)]


def _cell(split: str, normal: bool) -> Column:
    return (F.col("split") == F.lit(split)) & (F.col("is_normal") == F.lit(normal))


def verdict_counts(records: DataFrame, det: Detector, seed: int = SPLIT_SEED,
                   normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Unflagged and flagged held-out records per split and class; always four rows."""
    scored = score_frame(held_out(records, seed, normal_label), det, ["split", "is_normal"])
    cells = _cells()
    aggs = []
    for i, (s, n) in enumerate(cells):
        aggs += [F.count_if(_cell(s, n) & ~F.col("flagged")).alias(f"u{i}"),
                 F.count_if(_cell(s, n) & F.col("flagged")).alias(f"f{i}")]
    rows = F.array(*[F.struct(F.lit(s).alias("split"), F.lit(n).alias("is_normal"),
                              F.col(f"u{i}").alias("unflagged"), F.col(f"f{i}").alias("flagged"))
                     for i, (s, n) in enumerate(cells)])
    return scored.agg(*aggs).select(F.inline(rows))


def rates(scored: DataFrame) -> DataFrame:
    """One row of totals and truncated percentages from rows carrying ``flagged``."""
    agg = scored.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("flagged")).alias("flagged"))
    return rates_from_totals(agg)


def rates_from_totals(agg: DataFrame) -> DataFrame:
    total, flagged = F.col("total"), F.col("flagged")
    return agg.select(total.cast("bigint").alias("total"), flagged.cast("bigint").alias("flagged"),
                      (total - flagged).cast("bigint").alias("unflagged"),
                      pct(flagged, total).alias("flagged_pct"),
                      pct(total - flagged, total).alias("unflagged_pct"))


def verdict_rates(records: DataFrame, det: Detector) -> DataFrame:
    """Flagged and unflagged counts and percentages over one set; labels are not needed."""
    return rates(score_frame(records, det, []))


def report_rows(totals: DataFrame, k: int | Column | None, include_k: bool = True,
                splits: Sequence[str] = HELD_OUT_SPLITS) -> DataFrame:
    """Four report rows from a one-row aggregate of ``t<i>``/``f<i>`` counts (and ``wssse``).

    Correct means unflagged for normal rows and flagged for anomalous rows.
    """
    cells = _cells(splits)
    structs = []
    for i, (s, n) in enumerate(cells):
        total, flagged = F.col(f"t{i}"), F.col(f"f{i}")
        correct = (total - flagged) if n else flagged
        incorrect = flagged if n else (total - flagged)
        fields = []
        if include_k:
            fields += [F.lit(k).cast("int").alias("k") if not isinstance(k, Column) else k.alias("k")]
        fields += [F.lit(s).alias("split"), F.lit(n).alias("is_normal")]
        if include_k:
            fields += [F.col("wssse").alias("wssse")]
        fields += [total.cast("bigint").alias("total"), correct.cast("bigint").alias("correct"),
                   incorrect.cast("bigint").alias("incorrect"),
                   pct(correct, total).alias("correct_pct"), pct(incorrect, total).alias("incorrect_pct")]
        structs.append(F.struct(*fields))
    return totals.select(F.inline(F.array(*structs)))


def held_out_aggs(splits: Sequence[str] = HELD_OUT_SPLITS) -> list[Column]:
    aggs = []
    for i, (s, n) in enumerate(_cells(splits)):
        aggs += [F.count_if(_cell(s, n)).alias(f"t{i}"),
                 F.count_if(_cell(s, n) & F.col("flagged")).alias(f"f{i}")]
    return aggs


def evaluation_report(records: DataFrame, det: Detector, seed: int = SPLIT_SEED,
                      normal_label: str = NORMAL_LABEL, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Correct and incorrect verdicts per held-out split and class, with the training cost.

    One scan: labelled rows are parsed once and scored leniently; the valid
    normal training rows give ``wssse`` (for them lenient parsing changes
    nothing) and the held-out rows give the verdict counts, all in one global
    aggregate.
    """
    classed = with_parsed(with_classes(records, "conn_id", seed, normal_label), features,
                          keep=["split", "is_normal"])
    classed = classed.withColumn("training", (F.col("split") == F.lit("train")) & is_valid(features))
    return scored_report(score_parsed(classed, det, features), det)


def scored_report(scored: DataFrame, det: Detector) -> DataFrame:
    """The report of :func:`evaluation_report` from rows with split, class, cluster, distances and ``training``, true for the rows that the cost counts."""
    totals = with_verdict(scored, det).agg(F.coalesce(F.sum(F.when(F.col("training"), F.col("sq"))), F.lit(0.0)).alias("wssse"),
                                           *held_out_aggs())
    return report_rows(totals, det.k)


def detection_by_label(records: DataFrame, det: Detector, seed: int = SPLIT_SEED,
                       normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Share of held-out records flagged for each distinct label (compared exactly)."""
    scored = score_frame(held_out(records, seed, normal_label), det, [LABEL])
    agg = scored.groupBy(LABEL).agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("flagged")).alias("flagged"))
    return agg.select(LABEL, (F.col(LABEL) == F.lit(normal_label)).alias("is_normal"),
                      F.col("total").cast("bigint").alias("total"), F.col("flagged").cast("bigint").alias("flagged"),
                      pct(F.col("flagged"), F.col("total")).alias("flagged_pct"))


def misjudged_records(records: DataFrame, det: Detector, seed: int = SPLIT_SEED,
                      normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Held-out records judged wrongly: flagged normal rows and unflagged anomalous rows."""
    scored = score_frame(held_out(records, seed, normal_label), det, ["conn_id", "split", "is_normal", LABEL])
    wrong = rows_where(scored, F.col("is_normal") == F.col("flagged"))
    kind = F.when(F.col("is_normal"), F.lit("false_alarm")).otherwise(F.lit("missed"))
    return wrong.select("conn_id", kind.alias("kind"), "split", LABEL, "cluster", "distance", "threshold")


def service_profile(records: DataFrame, det: Detector, normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Per service (trimmed, lower-cased): records, anomalous labels and flagged share.

    A partial aggregate keyed by service, so the service holding the largest
    share of traffic is combined map-side like any other.
    """
    scored = score_frame(records, det, ["service", LABEL])
    svc = F.lower(F.trim(F.col("service")))
    agg = scored.groupBy(svc.alias("service")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(LABEL).isNotNull() & (F.col(LABEL) != F.lit(normal_label))).alias("n_anomalous"),
        F.count_if(F.col("flagged")).alias("flagged"))
    return agg.select("service", F.col("n_rows").cast("bigint"), F.col("n_anomalous").cast("bigint"),
                      F.col("flagged").cast("bigint"), pct(F.col("flagged"), F.col("n_rows")).alias("flagged_pct"))


def drift_by_day(records: DataFrame, det: Detector) -> DataFrame:
    """Per capture day: records, flagged records, flagged share, mean finite distance and records without one."""
    scored = score_frame(records, det, ["captured_at"])
    finite = ~F.isnan("distance") & (F.col("distance") < float("inf"))
    agg = scored.groupBy(F.to_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("flagged")).alias("flagged"),
        F.avg(F.when(finite, F.col("distance"))).alias("mean_distance"),
        F.count_if(~finite).cast("bigint").alias("n_not_finite"))
    return agg.select("day", F.col("n_rows").cast("bigint"), F.col("flagged").cast("bigint"),
                      pct(F.col("flagged"), F.col("n_rows")).alias("flagged_pct"), "mean_distance", "n_not_finite")


def explain_anomalies(records: DataFrame, det: Detector, id_col: str = "conn_id",
                      features: Sequence[str] = NUMERIC_FEATURES, top: int = 3) -> DataFrame:
    """Per flagged record, the ``top`` features that take it furthest from its cluster's centre.

    ``share`` is a feature's part of the squared distance, null if that is 0 or
    infinite.  Equal parts go by the order of the features.
    """
    cells = records.withColumn("cells", F.array(*features))
    scaled = with_scaled(with_parsed(cells, features, keep=[id_col, "cells"]), det.ranges, features)
    scored = with_verdict(with_nearest(scaled, det.clusters, det.centres, keep_scaled=True), det)
    centres = records.sparkSession.createDataFrame(
        list(zip(det.clusters, map(list, det.centres), strict=True)), "cluster int, centre array<double>")

    def part(i: int, name: str, value: str) -> Column:
        apart = F.col(value) - F.col("centre")[i]
        return F.struct((-apart * apart).alias("less"), F.lit(i).alias("pos"), F.lit(name).alias("feature"),
                        F.col("cells")[i].alias("cell"), F.col(value).alias("value"), F.col("centre")[i].alias("center"))

    parts = F.array(*[part(i, *names) for i, names in enumerate(zip(features, scaled_names(len(features)), strict=True))])
    most = F.slice(F.array_sort(parts), 1, top)
    ranked = rows_where(scored, F.col("flagged")).join(centres, "cluster").select(
        id_col, "cluster", "sq", F.posexplode(most).alias("place", "part"))
    share = F.when((F.col("sq") > 0) & (F.col("sq") < float("inf")), -F.col("part.less") / F.col("sq"))
    return ranked.select(id_col, (F.col("place") + 1).alias("rank"), "cluster", "part.feature", "part.cell", "part.value",
                         "part.center", share.alias("share"))
