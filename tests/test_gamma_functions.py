"""Gamma special functions, as Spark columns and as numpy kernels."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linktime.functions import gamma

XS = [0.01, 0.3, 0.5, 1.0, 1.5, 2.7, 6.0, 10.5, 100.0, 5000.0]


def _digamma(x, h=1e-6):
    return (math.lgamma(x + h) - math.lgamma(x - h)) / (2 * h)


def test_column_functions(spark):
    df = spark.createDataFrame([(x,) for x in XS], "x double")
    rows = df.select("x", gamma.lgamma(F.col("x")).alias("lg"), gamma.digamma(F.col("x")).alias("dg"),
                     gamma.trigamma(F.col("x")).alias("tg")).collect()
    for r in rows:
        assert r.lg == pytest.approx(math.lgamma(r.x), rel=1e-12, abs=1e-12)
        if r.x >= 0.3:
            assert r.dg == pytest.approx(_digamma(r.x), rel=1e-6, abs=1e-6)
    # trigamma(1) = pi^2 / 6
    one = [r for r in rows if r.x == 1.0][0]
    assert one.tg == pytest.approx(math.pi ** 2 / 6, rel=1e-12)
    assert one.dg == pytest.approx(-0.5772156649015329, rel=1e-12)


def test_log_pdf_pinned_value(spark):
    # Gamma(3, 1) at 1.
    v = spark.range(1).select(gamma.gamma_log_pdf(F.lit(1.0), F.lit(3.0), F.lit(1.0))).first()[0]
    assert v == pytest.approx(-1.6931471805599454, abs=1e-12)


def test_mle_round_trip(spark):
    # Sufficient statistics of Gamma(3, 50) give back k = 3, theta = 50.
    k, theta = 3.0, 50.0
    c = math.log(k * theta) - (_digamma(k) + math.log(theta))
    df = spark.createDataFrame([(c,), (-1.0,), (None,)], "c double")
    rows = df.select(gamma.gamma_shape_from_log_gap(F.col("c")).alias("k")).collect()
    assert rows[0].k == pytest.approx(k, rel=1e-4)
    assert rows[1].k is None and rows[2].k is None


def test_mle_smoke(spark):
    # n = 5, mean of logs -0.689661, mean 2.834312: a finite positive shape.
    c = math.log(2.834312) + 0.689661
    k = spark.range(1).select(gamma.gamma_shape_from_log_gap(F.lit(c))).first()[0]
    assert k is not None and 0 < k < float("inf")
