"""Cell parsing, scaling and the verdict comparison."""

import math

import pytest
from pyspark.sql import functions as F

from clusterwatch.functions.cells import is_finite, lenient, parsed
from clusterwatch.functions.nearest import beyond
from clusterwatch.functions.scaling import scale, scale_all
from clusterwatch.functions.splits import pct


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_lenient_parse_rules(spark):
    cells = ["1.5", " 2 ", "1e3", "", "tcp", "null", "1d", "0x1p3", "1_000", "+7", "-0", "1,5", "N/A",
             "١٢", None, "NaN", "inf", "-Infinity", "1.1f", "\t3\n"]
    got = _one(spark, lenient(parsed(F.col("s"))), "s string", [(c,) for c in cells])
    want = [1.5, 2.0, 1000.0, 0.0, 0.0, 0.0, 1.0, 8.0, 0.0, 7.0, -0.0, 0.0, 0.0,
            0.0, 0.0, math.nan, math.inf, -math.inf, 1.1, 3.0]
    for g, w, c in zip(got, want, cells):
        assert (math.isnan(g) and math.isnan(w)) or g == w, c


def test_finite_check(spark):
    got = _one(spark, is_finite(parsed(F.col("s"))), "s string", [("1",), ("nan",), ("inf",), (None,), ("x",)])
    assert got == [True, False, False, False, False]


def test_scaling_constant_cases(spark):
    rows = [(5.0,), (20.0,), (9.0,), (1.0,)]
    df = spark.createDataFrame(rows, "x double")
    out = df.select(scale(F.col("x"), 0.0, 10.0).alias("a"), scale(F.col("x"), 0.0, 0.0).alias("b"),
                    scale(F.col("x"), 7.0, 7.0).alias("c")).collect()
    assert [r["a"] for r in out] == [0.5, 2.0, 0.9, 0.1]
    assert all(r["b"] == 0.0 and r["c"] == 0.5 for r in out)


def test_width_mismatch_is_an_error():
    with pytest.raises(ValueError):
        scale_all([F.lit(1.0)] * 4, [0.0] * 3, [1.0] * 3)


def test_strict_greater_with_nan_and_null(spark):
    rows = [(1.0, 1.0), (float("nan"), 1.0), (1.0, None), (float("inf"), 1.0), (None, 1.0)]
    got = _one(spark, beyond(F.col("d"), F.col("t")), "d double, t double", rows)
    assert got == [False, False, False, True, False]


def test_truncated_percentages(spark):
    got = _one(spark, pct(F.col("n"), F.col("t")), "n long, t long", [(2, 3), (1, 3), (0, 0), (3, 3)])
    assert got == [66, 33, None, 100]
