"""Gamma-distribution special functions as Spark Column expressions.

Spark has no log-gamma, digamma or trigamma, so they are written here with the
usual recipe: shift the argument up by six with the recurrence relations, then
apply the asymptotic (Stirling-type) series, which is accurate to about 1e-13
for arguments of six or more.  They stay JVM expressions, so they run inside
whole-stage code generation.  Only the MLE's shape, which takes repeated steps,
is solved with numpy for a batch of rows at a time.

All functions take and return Columns and expect positive arguments; other
inputs give null, NaN or infinities exactly as the underlying arithmetic does.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from . import special

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
_SHIFT = 6


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def lgamma(x) -> Column:
    """Natural log of the Gamma function for x > 0."""
    x = _c(x)
    z = x + F.lit(float(_SHIFT))
    prod = x
    for i in range(1, _SHIFT):
        prod = prod * (x + F.lit(float(i)))
    zi = F.lit(1.0) / z
    zi2 = zi * zi
    series = zi * (
        F.lit(1.0 / 12.0)
        - zi2 * (F.lit(1.0 / 360.0)
                 - zi2 * (F.lit(1.0 / 1260.0)
                          - zi2 * (F.lit(1.0 / 1680.0)
                                   - zi2 * (F.lit(1.0 / 1188.0)
                                            - zi2 * (F.lit(691.0 / 360360.0)
                                                     - zi2 * F.lit(1.0 / 156.0)))))))
    stirling = (z - F.lit(0.5)) * F.log(z) - z + F.lit(_HALF_LOG_2PI) + series
    return stirling - F.log(prod)


def digamma(x) -> Column:
    """Digamma (psi) function for x > 0."""
    x = _c(x)
    z = x + F.lit(float(_SHIFT))
    recur = F.lit(0.0)
    for i in range(_SHIFT):
        recur = recur + F.lit(1.0) / (x + F.lit(float(i)))
    zi = F.lit(1.0) / z
    zi2 = zi * zi
    series = zi2 * (
        F.lit(1.0 / 12.0)
        - zi2 * (F.lit(1.0 / 120.0)
                 - zi2 * (F.lit(1.0 / 252.0)
                          - zi2 * (F.lit(1.0 / 240.0)
                                   - zi2 * (F.lit(1.0 / 132.0)
                                            - zi2 * (F.lit(691.0 / 32760.0)
                                                     - zi2 * F.lit(1.0 / 12.0))))))
    )
    return F.log(z) - F.lit(0.5) * zi - series - recur


def trigamma(x) -> Column:
    """Trigamma (psi') function for x > 0."""
    x = _c(x)
    z = x + F.lit(float(_SHIFT))
    recur = F.lit(0.0)
    for i in range(_SHIFT):
        t = x + F.lit(float(i))
        recur = recur + F.lit(1.0) / (t * t)
    zi = F.lit(1.0) / z
    zi2 = zi * zi
    series = zi * (
        F.lit(1.0)
        + zi * F.lit(0.5)
        + zi2 * (F.lit(1.0 / 6.0)
                 - zi2 * (F.lit(1.0 / 30.0)
                          - zi2 * (F.lit(1.0 / 42.0)
                                   - zi2 * (F.lit(1.0 / 30.0)
                                            - zi2 * (F.lit(5.0 / 66.0)
                                                     - zi2 * F.lit(691.0 / 2730.0))))))
    )
    return series + recur


def gamma_log_pdf(x, k, theta) -> Column:
    """log density of Gamma(shape k, scale theta) at x."""
    x, k, theta = _c(x), _c(k), _c(theta)
    return (k - F.lit(1.0)) * F.log(x) - x / theta - lgamma(k) - k * F.log(theta)


def mean_log(k, theta) -> Column:
    """E[ln X] for X ~ Gamma(k, theta): digamma(k) + ln theta."""
    return digamma(_c(k)) + F.log(_c(theta))


def prior_from_mean(mean, max_variance: float = 3600.0):
    """(k, theta) of the prior with the given mean and variance min(mean^2, cap)."""
    mean = _c(mean)
    var = F.least(mean * mean, F.lit(float(max_variance)))
    return (mean * mean) / var, var / mean


NEWTON_STEPS = 8


def gamma_shape_from_log_gap(c, steps: int = NEWTON_STEPS) -> Column:
    """Solve ln k - digamma(k) = c for k (the Gamma MLE shape) in Newton steps.

    c = ln(mean) - mean of logs must be finite and positive; otherwise the
    result is null.
    """
    @F.pandas_udf("double")
    def shape(gaps: pd.Series) -> pd.Series:
        return pd.Series(special.shape_from_log_gap(gaps, steps))

    return shape(_c(c))
