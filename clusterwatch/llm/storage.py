"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clusterwatch.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    This cuts the lineage, survives the loss of executors, and gives the
    planner the table's real size, so that it can choose between a broadcast
    and a shuffled join that splits skewed partitions.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_run_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
