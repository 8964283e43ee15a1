"""Fastest ways through a directed graph, up to a time limit.

Ways grow from all starts at once.  A round lengthens only those that the round
before found or made faster, by up to ``LEAP`` steps, so the number of rounds is
that of the longest way's steps over ``LEAP``.  Each round is written to the
shared folder: a lost executor costs the work of one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize

LEAP = 4


def _longer(ways: DataFrame, steps: DataFrame, limit_s: float) -> DataFrame:
    """``ways`` followed by ``steps``, within the limit and not back at the start."""
    onward = steps.select(F.col("source").alias("target"), F.col("target").alias("_end"), F.col("time_s").alias("_more"))
    time_s = F.col("time_s") + F.col("_more")
    return (ways.select("source", "target", "time_s").join(onward, "target")
            .filter((time_s <= limit_s) & (F.col("source") != F.col("_end")))
            .select("source", F.col("_end").alias("target"), time_s.alias("time_s")))


def _fastest(ways: DataFrame) -> DataFrame:
    return ways.groupBy("source", "target").agg(F.min("time_s").alias("time_s"))


def fastest_ways(steps: DataFrame, limit_s: float) -> DataFrame:
    """(source, target, time_s) of every pair with a way of at most ``limit_s``.

    ``steps``: source, target and time_s > 0; the fastest of repeated ones counts."""
    steps = _fastest(steps.filter((F.col("time_s") <= limit_s) & (F.col("source") != F.col("target"))))
    steps = leaps = materialize(steps, "steps")
    for _ in range(LEAP - 1):
        leaps = _fastest(leaps.unionByName(_longer(leaps, steps, limit_s)))
    leaps = materialize(leaps, "leaps")
    known = leaps.withColumn("is_new", F.lit(True))
    while not known.filter("is_new").isEmpty():
        found = _longer(known.filter("is_new"), leaps, limit_s)
        both = known.select("source", "target", "time_s", F.col("time_s").alias("_before")).unionByName(
            found, allowMissingColumns=True)
        best = both.groupBy("source", "target").agg(F.min("time_s").alias("time_s"), F.min("_before").alias("_before"))
        is_new = F.col("_before").isNull() | (F.col("time_s") < F.col("_before"))
        known = materialize(best.select("source", "target", "time_s", is_new.alias("is_new")), "ways")
    return known.drop("is_new")
