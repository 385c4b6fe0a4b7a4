"""Min-max scaling with fixed training ranges.

``(x - lo) / (hi - lo)`` with no clamping, so held-out values may leave [0, 1]
and NaN or infinities pass through.  A feature that was constant in training
maps to a constant whatever ``x`` is: 0 when ``lo = hi = 0``, else 0.5.  The
ranges are literals, so Catalyst folds each branch away at planning time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale(value: Column, lo: float, hi: float) -> Column:
    """Scale one value with the range [lo, hi]."""
    if lo != hi:
        return (value - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    if lo == 0.0:
        return F.lit(0.0)
    return F.lit(0.5)


def scale_all(values: Sequence[Column], lows: Sequence[float], highs: Sequence[float]) -> list[Column]:
    """Scale each value with its own range; the widths must agree."""
    if not (len(values) == len(lows) == len(highs)):
        raise ValueError(
            f"{len(values)} features against {len(lows)} ranges; widths must agree"
        )
    return [scale(v, lo, hi) for v, lo, hi in zip(values, lows, highs)]
