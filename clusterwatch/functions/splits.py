"""The seeded split of records by a hash of their id.

``bucket = first 8 hex digits of md5(seed || ':' || id)``, read as an
unsigned number, modulo 100.  It depends on the id alone, so it is the same
under any partitioning or row order, and repeated records with different ids
split independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clusterwatch.schema import EVAL_BUCKETS, SPLIT_SEED, TRAIN_BUCKETS


def bucket(id_col: Column, seed: int = SPLIT_SEED) -> Column:
    """The 0-99 bucket of an id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_of(bucket_col: Column, train: int = TRAIN_BUCKETS, eval_: int = EVAL_BUCKETS) -> Column:
    """``train`` below ``train``, ``eval`` for the next ``eval_`` buckets, else ``test``."""
    return (F.when(bucket_col < train, F.lit("train"))
            .when(bucket_col < train + eval_, F.lit("eval"))
            .otherwise(F.lit("test")))


def pct(n: Column, total: Column) -> Column:
    """Whole-number percentage, truncated: ``floor(100 * n / total)``; null when total is 0."""
    return F.when(total > 0, F.floor(n * F.lit(100) / total)).cast("bigint")
