"""Storing one run's results for a detector as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clusterwatch.operators import features, profiles, scoring
from clusterwatch.operators.clustering import score_parsed
from clusterwatch.operators.splits import with_classes
from clusterwatch.schema import LABEL, NUMERIC_FEATURES
from clusterwatch.sources.detector import Detector
from clusterwatch.sources.tables import write_table

RESULT_TABLES = ("feature_ranges", "cluster_sizes", "cluster_thresholds", "cluster_label_counts",
                 "evaluation_report")


def write_results(records: DataFrame, det: Detector, vocab: DataFrame, out_dir: str) -> DataFrame:
    """Write the five result tables under ``out_dir``; returns ``(table_name, row_count)``.

    The tables are training ranges, cluster sizes, recalibrated thresholds, the
    cluster-by-label histogram and the held-out report.  One pass parses and scores
    the labelled records into the table ``scored``, and observes the training ranges on its way;
    the others are made from what it stores.  Writing again to the same
    folder replaces these six tables (and nothing else there).
    """
    spark = records.sparkSession
    classed = features.with_parsed(with_classes(records, keep_discarded=True), keep=["split", "is_normal", LABEL])
    training = (F.col("split") == "train") & F.col("is_normal") & features.is_valid()
    parsed = classed.withColumn("training", training)
    ranges = Observation("training ranges")
    bounds = [end(F.when(F.col("training"), F.col(features.PREFIX + name))).alias(f"{side}{i}")
              for i, name in enumerate(NUMERIC_FEATURES) for side, end in (("lo", F.min), ("hi", F.max))]
    observed = parsed.observe(ranges, F.count_if("training").alias("n_rows"), *bounds)
    scored = spark.read.parquet(write_table(score_parsed(observed, det), f"{out_dir}/scored.parquet", replace=True))
    schema = ", ".join(["n_rows bigint", *[f"{side}{i} double" for i in range(len(NUMERIC_FEATURES)) for side in ("lo", "hi")]])
    totals = spark.createDataFrame([tuple(ranges.get.values())], schema)
    members = scored.where("training")
    tables = {
        "feature_ranges": features.ranges_long(totals),
        "cluster_sizes": profiles.cluster_sizes(members, det),
        "cluster_thresholds": profiles.cluster_thresholds(members, det),
        "cluster_label_counts": profiles.cluster_label_counts(scored, det, vocab),
        "evaluation_report": scoring.scored_report(scored, det),
    }
    rows = []
    for name in RESULT_TABLES:
        path = write_table(tables[name], f"{out_dir}/{name}.parquet", replace=True)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
