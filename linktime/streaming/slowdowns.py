"""Warnings of links that are much slower than in the same hour of the day before.

The delay of a link in an hour is the time that its observations took over the
time that the priors expect.  Both are sums, so a micro-batch adds the share of
its new rows and keeps nothing in memory: files may come in any order, split in
any way, and either day may come first.  An observation that was filed too long
after it was made is set aside in a table of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeslice import MICROS, add_micros, day_start, micros_between, slice_start
from ..operators.masks import weighted_mean_sum, with_link_states
from ..plans.common import n_links
from ..plans.routetime import prior_states
from ..sources.sinks import fresh_dir, materialize
from .incremental import Ledger, ledger_sums, run_observation_stream

LATE_AFTER_S = 3 * 3600
MIN_RATIO = 1.5


def is_late(late_after_s: float) -> Column:
    """The slice file began more than ``late_after_s`` after the observation."""
    return micros_between("time", slice_start("date", "slice")) > F.lit(int(late_after_s * MICROS))


def late_observations(late_after_s: float = LATE_AFTER_S) -> Ledger:
    """The observations that no hour counts, as they were filed."""
    return Ledger("late_observations", [], lambda rows: rows.filter(is_late(late_after_s)))


def hourly_delays(states: DataFrame, late_after_s: float = LATE_AFTER_S) -> Ledger:
    """Observed and expected seconds per link and hour; ``states``: node, k, theta.

    An observation counts once for every link of its mask, and not at all if one
    of them has no state.
    """
    def contributions(rows: DataFrame) -> DataFrame:
        timely = with_link_states(rows.filter(~is_late(late_after_s)), states).filter(~F.col("missing"))
        of_link = timely.select(F.explode(F.array_distinct("nodes")).alias("node"),
                                F.timestamp_add("HOUR", F.hour("time"), day_start("time")).alias("hour"),
                                "total", weighted_mean_sum().alias("expected"))
        return of_link.groupBy("node", "hour").agg(F.count("*").alias("n_obs"), F.sum("total").alias("total_s"),
                                                   F.sum("expected").alias("expected_s"))
    return Ledger("hourly_delays", ["node", "hour"], contributions)


def slowdowns(delays: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Links and hours whose delay is ``min_ratio`` times that of the day before."""
    now = delays.select("node", "hour", "n_obs", (F.col("total_s") / F.col("expected_s")).alias("delay"))
    before = now.select("node", add_micros("hour", 86400 * MICROS).alias("hour"),
                        F.col("n_obs").alias("n_before"), F.col("delay").alias("delay_before"))
    both = now.join(before, ["node", "hour"]).withColumn("ratio", F.col("delay") / F.col("delay_before"))
    return both.filter(F.col("ratio") >= min_ratio).select(
        "node", "hour", "n_obs", "n_before", "delay", "delay_before", "ratio")


def stream_slowdown_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Links that are at least 1.5 times as slow as in the same hour of the day before.

    Run again with the same ``out_dir``, it goes on where it stopped."""
    out_dir = out_dir or fresh_dir(spark, "stream_slowdown_alerts")
    delays = hourly_delays(materialize(prior_states(spark, base_dir), "prior_states"))
    run_observation_stream(spark, base_dir, out_dir, f"{out_dir}/_checkpoint", n_links(spark, base_dir),
                           [delays, late_observations()], max_files_per_trigger=max_files_per_trigger)
    return slowdowns(ledger_sums(spark, out_dir, delays))
