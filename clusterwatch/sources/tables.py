"""Table access by name inside a data folder, and table writes that replace."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``: a parquet file or a folder of parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace: bool = False) -> str:
    """Write ``df`` as parquet at ``path``; returns the path.

    An existing table at ``path`` is an error unless ``replace`` is set, in
    which case the write replaces it (used only for result tables whose
    documented behaviour is to replace their previous contents).
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stream_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source watches folders or glob patterns.  A table stored as a
    single local parquet file is addressed by a pattern that matches only it.
    """
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        head, tail = os.path.split(path)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path
