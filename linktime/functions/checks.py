"""Small reusable predicates.

Spark orders NaN above every number, so ``x > 0`` is true for NaN; the helpers
here spell the finite checks out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_finite(x) -> Column:
    x = _c(x)
    return x.isNotNull() & ~F.isnan(x) & (x < F.lit(INF)) & (x > F.lit(-INF))


def is_positive_finite(x) -> Column:
    x = _c(x)
    return is_finite(x) & (x > F.lit(0.0))


def is_nonfinite(x) -> Column:
    """True for NaN and +-Infinity, false for finite values, null for null."""
    x = _c(x)
    return F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.isnan(x) | (x == F.lit(INF)) | (x == F.lit(-INF)))
