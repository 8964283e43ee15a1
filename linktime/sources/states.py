"""Saved per-link Gamma states of learning runs.

A run writes a ``prior`` table (all links, iteration 0 at the run start) and,
per step time and iteration, a ``partial`` table with only the links that
iteration changed.  A key may be written more than once; the latest
``written_at`` is the valid one.  States with k or theta not finite and
positive are unusable and dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.checks import is_positive_finite

STATE_KEY = ["run_name", "kind", "step_time", "iter", "node_id"]


def latest_states(saved: DataFrame, key=None) -> DataFrame:
    """One row per key: latest written_at, ties broken by larger k then theta.

    Adds ``rewritten`` = the key had more than one row.  Aggregates with a
    partial (map-side) max, so a key written many times never gathers its rows
    in one place.
    """
    key = key or STATE_KEY
    best = F.max(F.struct("written_at", "k", "theta")).alias("_best")
    return (saved.groupBy(*key)
            .agg(best, F.count(F.lit(1)).alias("_n"))
            .select(*key,
                    F.col("_best.k").alias("k"),
                    F.col("_best.theta").alias("theta"),
                    F.col("_best.written_at").alias("written_at"),
                    (F.col("_n") > 1).alias("rewritten")))


def usable(df: DataFrame) -> DataFrame:
    return df.filter(is_positive_finite("k") & is_positive_finite("theta"))


def clean_states(saved: DataFrame) -> DataFrame:
    """Latest write per key, unusable states dropped."""
    return usable(latest_states(saved))
