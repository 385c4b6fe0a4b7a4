"""Anomaly detection by random trees: a record is judged by how few cuts part it from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterwatch.operators.isolation import TREES, grow_forest
from clusterwatch.plans.experiment import prepare_training_set


def isolation_scores(records: DataFrame, out_dir: str, trees: int = TREES, id_col: str = "conn_id") -> DataFrame:
    """One row per held-out record: its ``score`` by a forest grown from all normal training rows, higher for unusual ones.

    A record whose features hold NaN has no score; an infinity lies beyond every finite value.
    """
    rows, training = prepare_training_set(records, out_dir, id_col=id_col).table(records.sparkSession), F.col("split") == "train"
    forest = grow_forest(rows.where(training), id_col, trees)
    return rows.where(~training).select(id_col, "split", "is_normal", forest.score(F.col("features")).alias("score"))
