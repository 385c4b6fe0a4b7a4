"""Label predicates and the train / eval / test splits.

A record is *normal* when its label equals the normal label exactly: case,
white space and invisible characters count, and the dot is an ordinary
character.  Any other non-null label is *anomalous*; a null label is neither.
Records split by a seeded hash of their id (see :mod:`clusterwatch.functions.splits`).
Anomalous records in the training buckets are discarded: detectors learn
from normal traffic only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterwatch.functions.splits import bucket, split_of
from clusterwatch.schema import LABEL, NORMAL_LABEL, SPLIT_SEED, SPLITS


def is_normal(label: str = LABEL, normal_label: str = NORMAL_LABEL):
    """Exact, case-sensitive equality with the normal label (null for a null label)."""
    return F.col(label) == F.lit(normal_label)


def filter_normal(records: DataFrame, normal_label: str = NORMAL_LABEL, id_col: str = "conn_id",
                  label: str = LABEL) -> DataFrame:
    """Records whose label is exactly the normal label, with their label."""
    return records.where(F.col(label) == F.lit(normal_label)).select(id_col, label)


def filter_anomalous(records: DataFrame, normal_label: str = NORMAL_LABEL, id_col: str = "conn_id",
                     label: str = LABEL) -> DataFrame:
    """Records with a non-null label that differs from the normal label in any character."""
    return (records.where(F.col(label).isNotNull() & (F.col(label) != F.lit(normal_label)))
            .select(id_col, label))


def with_split(records: DataFrame, id_col: str = "conn_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``bucket`` (0-99) and ``split`` from the seeded hash of the id."""
    b = bucket(F.col(id_col), seed)
    return records.withColumn("bucket", b).withColumn("split", split_of(F.col("bucket")))


def with_classes(records: DataFrame, id_col: str = "conn_id", seed: int = SPLIT_SEED,
                 normal_label: str = NORMAL_LABEL, label: str = LABEL,
                 keep_discarded: bool = False) -> DataFrame:
    """Labelled records with ``bucket``, ``split`` and ``is_normal``.

    Null labels are dropped.  Anomalous training-bucket rows are dropped too
    unless ``keep_discarded``.
    """
    out = (with_split(records.where(F.col(label).isNotNull()), id_col, seed)
           .withColumn("is_normal", F.col(label) == F.lit(normal_label)))
    if not keep_discarded:
        out = out.where(F.col("is_normal") | (F.col("split") != F.lit("train")))
    return out


def weighted_split(records: DataFrame, id_col: str = "conn_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Every record's bucket and split, 65/15/20 by the seeded id hash."""
    return with_split(records, id_col, seed).select(id_col, "bucket", "split")


def one_class_split(records: DataFrame, id_col: str = "conn_id", seed: int = SPLIT_SEED,
                    normal_label: str = NORMAL_LABEL) -> DataFrame:
    """The five working sets: normal train rows, and eval and test rows of each class."""
    return with_classes(records, id_col, seed, normal_label).select(id_col, "split", "is_normal")


def select_labels(records: DataFrame, id_col: str = "conn_id", seed: int = SPLIT_SEED,
                  normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Labels of the normal training rows, one row per record, repeats kept."""
    return (with_split(records.where(F.col(LABEL) == F.lit(normal_label)), id_col, seed)
            .where(F.col("split") == "train").select(id_col, LABEL))


def split_counts(records: DataFrame, id_col: str = "conn_id", seed: int = SPLIT_SEED,
                 normal_label: str = NORMAL_LABEL) -> DataFrame:
    """Rows per split and class (always six rows); ``used`` is false for discarded rows.

    One global aggregate with a conditional count per cell, so missing cells
    are zeros without a join.
    """
    classed = with_classes(records, id_col, seed, normal_label, keep_discarded=True)
    cells = [(s, n) for s in SPLITS for n in (True, False)]
    aggs = [F.count_if((F.col("split") == s) & (F.col("is_normal") == F.lit(n))).alias(f"c{i}")
            for i, (s, n) in enumerate(cells)]
    totals = classed.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(s).alias("split"), F.lit(n).alias("is_normal"),
                 F.col(f"c{i}").alias("n_rows"), F.lit(n or s != "train").alias("used"))
        for i, (s, n) in enumerate(cells)])
    return totals.select(F.inline(rows))


def keyless_split(df: DataFrame, out_dir: str, weights: Sequence[float] = (0.65, 0.15, 0.20),
                  seed: int = SPLIT_SEED, names: Sequence[str] = SPLITS) -> DataFrame:
    """Split a table without a unique key into disjoint parts and write them.

    ``df`` reads stored files.  Each row draws a uniform number from the hash of
    the seed, its file's name and its place there, and falls into the part whose
    cumulative weight range holds it, so every row -- repeats included -- lands
    in exactly one part, however the files are read.  The parts are written in one pass,
    partitioned by ``part`` into ``out_dir``, which must not exist yet; returns
    ``(part, n_rows)`` read back from them.
    """
    if len(weights) != len(names):
        raise ValueError("one weight per part")
    total = float(sum(weights))
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    drawn = df.withColumn("_draw", F.pmod(place, F.lit(1 << 53)) / F.lit(float(1 << 53)))
    r = F.col("_draw")
    part = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        part = F.when(r < acc, F.lit(name)) if part is None else part.when(r < acc, F.lit(name))
    part = part.otherwise(F.lit(names[-1])) if part is not None else F.lit(names[-1])
    drawn.withColumn("part", part).drop("_draw").write.mode("errorifexists").partitionBy("part").parquet(out_dir)
    written = df.sparkSession.read.parquet(out_dir)
    counts = written.groupBy("part").agg(F.count(F.lit(1)).alias("n_rows"))
    grid = df.sparkSession.createDataFrame([(n,) for n in names], "part string")
    return (grid.join(F.broadcast(counts), "part", "left")
            .select("part", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
