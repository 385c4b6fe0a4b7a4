"""Feature preparation: dropping columns, validating and parsing cells, ranges, scaling.

Cells are parsed once per row into ``v_<feature>`` double columns (null when
bad); every later step reads those columns, so the whole preparation is one
narrow projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterwatch.functions.rows import rows_where
from clusterwatch.functions.cells import all_finite, is_nonfinite, lenient, parsed, strict
from clusterwatch.operators.splits import with_split
from clusterwatch.schema import (CATEGORICAL_COLUMNS, LABEL, NORMAL_LABEL, NUMERIC_FEATURES,
                                 SPLIT_SEED, TRAIN_BUCKETS)
from clusterwatch.sources.detector import Ranges

PREFIX = "v_"


def value_cols(features: Sequence[str] = NUMERIC_FEATURES) -> list[Column]:
    """The parsed value columns (null = bad cell)."""
    return [F.col(PREFIX + f) for f in features]


def lenient_cols(features: Sequence[str] = NUMERIC_FEATURES) -> list[Column]:
    """Parsed values with bad cells as 0.0; NaN and infinities kept."""
    return [lenient(c) for c in value_cols(features)]


def with_parsed(records: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                keep: Sequence[str] | None = None) -> DataFrame:
    """Project ``keep`` columns plus one parsed double per feature cell."""
    keep = list(keep) if keep is not None else [c for c in records.columns if c not in features]
    return records.select(*keep, *[parsed(F.col(f)).alias(PREFIX + f) for f in features])


def is_valid(features: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """All parsed cells are finite numbers."""
    return all_finite(value_cols(features))


def drop_features(records: DataFrame, names: Sequence[str] = CATEGORICAL_COLUMNS + (LABEL,)) -> DataFrame:
    """The records without the named columns; the others keep their order."""
    return records.drop(*names)


def numeric_validity(records: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per feature: rows, null cells, bad cells, numeric cells and non-finite numeric cells.

    One global aggregate with three counts per feature (null cells, numeric
    cells, non-finite numeric cells), unpivoted to one row per feature; bad
    cells are the remainder.
    """
    # Null and bad cells both parse to null; count nulls from the raw cells in the same pass.
    p = records.select(*[F.col(f).isNull().alias(f"z{i}") for i, f in enumerate(features)],
                       *[parsed(F.col(f)).alias(PREFIX + f) for f in features])
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(features):
        v = F.col(PREFIX + f)
        aggs += [F.count_if(F.col(f"z{i}")).alias(f"null{i}"), F.count(v).alias(f"num{i}"),
                 F.count_if(is_nonfinite(v)).alias(f"nf{i}")]
    totals = p.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("pos"), F.lit(f).alias("feature"), F.col("n_rows").alias("n_rows"),
                 F.col(f"null{i}").alias("n_null"),
                 (F.col("n_rows") - F.col(f"null{i}") - F.col(f"num{i}")).alias("n_bad"),
                 F.col(f"num{i}").alias("n_numeric"), F.col(f"nf{i}").alias("n_nonfinite"))
        for i, f in enumerate(features)])
    return totals.select(F.inline(rows))


def validate_records(records: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                     id_col: str = "conn_id") -> DataFrame:
    """Records failing validation: bad or non-finite cells, or a null label.

    ``bad_columns`` names every failing feature column in table order.
    """
    p = with_parsed(records, features, keep=[id_col, LABEL])
    n_bad, n_nonfinite, bad_columns = failure_columns(features)
    out = p.select(id_col, n_bad.alias("n_bad"), n_nonfinite.alias("n_nonfinite"),
                   bad_columns.alias("bad_columns"), F.col(LABEL).isNull().alias("label_null"))
    return rows_where(out, (F.col("n_bad") + F.col("n_nonfinite") > 0) | F.col("label_null"))


def count_true(flags: Sequence[Column]) -> Column:
    """Number of true flags, as an int."""
    total = None
    for fl in flags:
        term = fl.cast("int")
        total = term if total is None else total + term
    return total


def failure_columns(features: Sequence[str] = NUMERIC_FEATURES) -> tuple[Column, Column, Column]:
    """``(n_bad, n_nonfinite, bad_columns)`` over the parsed ``v_`` columns."""
    bad = [F.col(PREFIX + f).isNull() for f in features]
    nonfinite = [is_nonfinite(F.col(PREFIX + f)) for f in features]
    names = F.array_compact(F.array(*[F.when(b | nf, F.lit(f)) for b, nf, f in zip(bad, nonfinite, features)]))
    return count_true(bad), count_true(nonfinite), names


def coerce_lenient(records: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                   id_col: str = "conn_id") -> DataFrame:
    """Every record's features as doubles; a bad cell becomes 0.0 in its position."""
    p = with_parsed(records, features, keep=[id_col])
    return p.select(id_col, F.array(*lenient_cols(features)).alias("features"))


def training_candidates(records: DataFrame, seed: int = SPLIT_SEED,
                        normal_label: str = NORMAL_LABEL, id_col: str = "conn_id") -> DataFrame:
    """Normal records in the training buckets, before any cell validation."""
    return (with_split(records.where(F.col(LABEL) == F.lit(normal_label)), id_col, seed)
            .where(F.col("bucket") < F.lit(TRAIN_BUCKETS)))


def coerce_strict(records: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                  seed: int = SPLIT_SEED, normal_label: str = NORMAL_LABEL,
                  id_col: str = "conn_id") -> DataFrame:
    """Training rows' features as doubles; a bad or non-finite cell in any of them is an error that names its column.

    All training rows are checked before a row is returned, so no read of the
    result, however few rows it takes, can pass over a bad cell.
    """
    p = with_parsed(training_candidates(records, seed, normal_label, id_col), features, keep=[id_col])
    _, _, failing = failure_columns(features)
    column = p.select(failing.alias("failing")).agg(F.min(F.get("failing", F.lit(0)))).first()[0]
    if column is not None:
        raise ValueError(f"feature column '{column}' holds a cell that is not a finite number")
    return p.select(id_col, F.array(*[strict(F.col(PREFIX + f), f) for f in features]).alias("features"))


def training_rows(records: DataFrame, seed: int = SPLIT_SEED, normal_label: str = NORMAL_LABEL,
                  features: Sequence[str] = NUMERIC_FEATURES, id_col: str = "conn_id",
                  keep: Sequence[str] = ("conn_id", LABEL)) -> DataFrame:
    """Valid normal training rows with parsed values: every cell a finite number."""
    cand = training_candidates(records, seed, normal_label, id_col)
    return rows_where(with_parsed(cand, features, keep=list(keep)), is_valid(features))


def row_count(records: DataFrame, seed: int = SPLIT_SEED, normal_label: str = NORMAL_LABEL,
              features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Training rows, and how many of them have every cell a finite number."""
    cand = with_parsed(training_candidates(records, seed, normal_label), features, keep=[])
    return cand.agg(F.count(F.lit(1)).alias("n_train"), F.count_if(is_valid(features)).alias("n_valid"))


def range_aggregate(train: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """One row: ``n_rows`` and ``lo<i>``/``hi<i>`` per feature over parsed training rows."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(features):
        aggs += [F.min(PREFIX + f).alias(f"lo{i}"), F.max(PREFIX + f).alias(f"hi{i}")]
    return train.agg(*aggs)


def ranges_long(totals: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """The one-row range aggregate as ``(pos, feature, lo, hi, n_rows)`` rows."""
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("pos"), F.lit(f).alias("feature"), F.col(f"lo{i}").alias("lo"),
                 F.col(f"hi{i}").alias("hi"), F.col("n_rows").alias("n_rows"))
        for i, f in enumerate(features)])
    return totals.select(F.inline(rows))


def feature_ranges(records: DataFrame, seed: int = SPLIT_SEED, normal_label: str = NORMAL_LABEL,
                   features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Min and max of each feature over the valid normal training rows."""
    return ranges_long(range_aggregate(training_rows(records, seed, normal_label, features), features),
                       features)


def fit_ranges(train: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> tuple[Ranges, int]:
    """Ranges from parsed training rows (one small aggregate row) and the row count."""
    row = range_aggregate(train, features).collect()[0]
    n = int(row["n_rows"])
    if n == 0:
        raise ValueError("no valid training rows; ranges cannot be fitted")
    return (Ranges(tuple(features), tuple(float(row[f"lo{i}"]) for i in range(len(features))),
                   tuple(float(row[f"hi{i}"]) for i in range(len(features)))), n)


def scaled_cols(ranges: Ranges, features: Sequence[str] = NUMERIC_FEATURES,
                use_lenient: bool = True) -> list[Column]:
    """Scaled feature expressions over parsed columns, with the given ranges."""
    vals = lenient_cols(features) if use_lenient else value_cols(features)
    return ranges.scaled(vals)


def minmax_scale(records: DataFrame, ranges: Ranges, features: Sequence[str] = NUMERIC_FEATURES,
                 id_col: str = "conn_id") -> DataFrame:
    """Every record's leniently parsed features scaled with ``ranges``, unclamped."""
    if len(ranges.lo) != len(features):
        raise ValueError(f"{len(ranges.lo)} ranges for {len(features)} features")
    p = with_parsed(records, features, keep=[id_col])
    return p.select(id_col, F.array(*scaled_cols(ranges, features)).alias("features"))


def assemble_vectors(records: DataFrame, features: Sequence[str] = NUMERIC_FEATURES,
                     id_col: str = "conn_id") -> DataFrame:
    """Every record's leniently parsed, unscaled features as one dense vector column."""
    p = with_parsed(records, features, keep=[id_col])
    return p.select(id_col, array_to_vector(F.array(*lenient_cols(features))).alias("vector"))


def distinct_records(records: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, normal_label: str = NORMAL_LABEL,
                     id_col: str = "conn_id") -> DataFrame:
    """One row per set of records that agree in all features: the lowest id, the features and how its copies are labelled.

    Numeric cells compare as numbers, bad and null ones equal each other; categories are trimmed and lower-cased.  The
    set is ``conflicting`` if some copies are normal and others anomalous.
    """
    values = [F.lower(F.trim(name)).alias(name) for name in CATEGORICAL_COLUMNS] + [parsed(F.col(name)).alias(name) for name in features]
    normal = F.col(LABEL) == normal_label
    sets = records.select(F.col(id_col).alias("_id"), F.col(LABEL).alias("_label"), normal.alias("_normal"), *values).groupBy(
        *CATEGORICAL_COLUMNS, *features).agg(
        F.min("_id").alias(id_col), F.count("*").alias("copies"), F.count_if("_normal").alias("n_normal"),
        F.count_if(~F.col("_normal")).alias("n_anomalous"), F.count_if(F.col("_label").isNull()).alias("n_unlabelled"))
    return sets.withColumn("conflicting", (F.col("n_normal") > 0) & (F.col("n_anomalous") > 0))
