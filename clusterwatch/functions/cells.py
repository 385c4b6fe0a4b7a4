"""Parsing of feature cells held as strings.

A cell is *numeric* when, trimmed, it is a decimal or hexadecimal floating
point literal (optional sign and exponent, an optional ``d``/``f`` suffix) or
``nan``/``inf``/``infinity`` in any case.  That is exactly the grammar of
Spark's string-to-double cast, so ``try_cast`` does the parsing inside the
JVM: ``"1d"`` is 1, ``"0x1p3"`` is 8, while ``"1_000"``, ``"1,5"``, ``"N/A"``
or a null are *bad*.

Two policies apply a parse to a feature vector:

* lenient -- a bad cell becomes 0.0 in its own position; NaN and infinities stay;
* strict  -- any bad or non-finite cell fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def parsed(cell: Column) -> Column:
    """The cell's double value, or null when it is null or not numeric."""
    return cell.try_cast("double")


def is_finite(value: Column) -> Column:
    """True for a finite double; false for NaN, infinities and null."""
    return F.coalesce(F.abs(value) < F.lit(INF), F.lit(False))


def is_nonfinite(value: Column) -> Column:
    """True for NaN or an infinity; false for finite values and null."""
    return F.coalesce(~(F.abs(value) < F.lit(INF)), F.lit(False))


def lenient(value: Column) -> Column:
    """A parsed value with bad cells (null) replaced by 0.0."""
    return F.coalesce(value, F.lit(0.0))


def all_finite(values: Sequence[Column]) -> Column:
    """True when every value is a finite number."""
    cond = F.lit(True)
    for v in values:
        cond = cond & is_finite(v)
    return cond


def strict(value: Column, name: str) -> Column:
    """The value, or a job failure naming the column when it is bad or non-finite."""
    return F.when(is_finite(value), value).otherwise(
        F.raise_error(F.lit(f"feature column {name!r} holds a cell that is not a finite number"))
    )
