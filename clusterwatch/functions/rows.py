"""Row selection on computed columns without re-computing them.

Catalyst pushes a ``Filter`` below the projections that define the columns it
tests, replacing each column by its defining expression.  For cheap columns
that is what lets predicates reach the parquet scan; for the parsed cells,
scaled features and centre distances it would evaluate those expressions
again inside the filter -- once per reference, and a distance refers to 38
scaled cells, each of which refers to a parsed cell.

:func:`rows_where` keeps the rows where a condition holds through a
one-element ``inline`` (a ``Generate`` node).  Optimizer rules do not move a
filter on generated columns below the generator, so the expensive columns are
computed once per row.  Filters on stored columns should still be applied
before it, so that they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """The rows of ``df`` where ``cond`` is true, evaluated on ``df``'s computed columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    # A null array generates no rows, so rows failing the condition vanish.
    return df.select(F.inline(F.when(cond, F.array(row))))
