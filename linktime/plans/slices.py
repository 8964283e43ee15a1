"""Jobs about slice files: listing, bounds, neighbours, ranges and spans.

Observations are filed per (feed, nid, net_type, date, slice).  These jobs
answer layout questions - which slices exist, which a window needs, which
rows sit in the wrong slice - from the slice keys, so at scale they touch
only the key columns (column pruning) and the dates asked for (filter
pushdown / partition pruning on a partitioned layout).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeslice as ts
from ..operators.windows import assign_steps, step_grid, window_filter
from ..sources import tables

FEED_KEY = ["feed", "nid", "net_type"]
SLICE_KEY = FEED_KEY + ["date", "slice"]


def slice_listing(spark: SparkSession, base_dir: str, dates=None) -> DataFrame:
    """Slice files present per feed and network with start time and row count."""
    obs = tables.slice_observations(spark, base_dir).select(*SLICE_KEY)
    if dates is not None:
        obs = obs.filter(F.col("date").isin([dt.date.fromisoformat(str(d)) for d in dates]))
    return (obs.groupBy(*SLICE_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("slice_start", ts.slice_start("date", "slice"))
            .select(*SLICE_KEY, "slice_start", "n_rows")
            .orderBy(*SLICE_KEY))


def feed_slice_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last filed slice of each feed and network."""
    keys = tables.slice_observations(spark, base_dir).select(*SLICE_KEY).distinct()
    agg = keys.groupBy(*FEED_KEY).agg(
        F.min(F.struct("date", "slice")).alias("f"),
        F.max(F.struct("date", "slice")).alias("l"),
        F.count(F.lit(1)).alias("n_slices"),
        F.countDistinct("date").alias("n_dates"))
    return agg.select(
        *FEED_KEY,
        F.col("f.date").alias("first_date"), F.col("f.slice").alias("first_slice"),
        ts.slice_start(F.col("f.date"), F.col("f.slice")).alias("first_start"),
        F.col("l.date").alias("last_date"), F.col("l.slice").alias("last_slice"),
        ts.slice_start(F.col("l.date"), F.col("l.slice")).alias("last_start"),
        "n_slices", "n_dates")


def slice_neighbors(spark: SparkSession, base_dir: str, day_shift: int = -7) -> DataFrame:
    """Next and previous slice (wrapping midnight), day-shifted slice, and
    whether the next slice is present for the same feed and network."""
    keys = (tables.slice_observations(spark, base_dir).select(*SLICE_KEY).distinct()
            .withColumn("_a", ts.absolute_slice("date", "slice")))
    present = keys.select(*FEED_KEY, (F.col("_a") - 1).alias("_a"), F.lit(True).alias("next_present"))
    return (keys.join(present, FEED_KEY + ["_a"], "left")
            .select(*SLICE_KEY,
                    ts.date_of_absolute(F.col("_a") + 1).alias("next_date"),
                    ts.slice_of_absolute(F.col("_a") + 1).alias("next_slice"),
                    ts.date_of_absolute(F.col("_a") - 1).alias("prev_date"),
                    ts.slice_of_absolute(F.col("_a") - 1).alias("prev_slice"),
                    F.date_add("date", int(day_shift)).alias("shifted_date"),
                    F.coalesce("next_present", F.lit(False)).alias("next_present")))


def slice_range(spark: SparkSession, base_dir: str, from_key=("2030-03-24", 140),
                to_key=("2030-03-25", 6)) -> DataFrame:
    """Every slice key in the half-open range [from, to) with its row count."""
    def absolute(key):
        d = dt.date.fromisoformat(str(key[0]))
        return (d - dt.date(1970, 1, 1)).days * ts.SLICES_PER_DAY + int(key[1])

    a_from, a_to = absolute(from_key), absolute(to_key)
    grid = spark.range(a_from, max(a_from, a_to)).select(
        ts.date_of_absolute(F.col("id")).alias("date"), ts.slice_of_absolute(F.col("id")).alias("slice"))
    lo_date = ts.date_lit(dt.date(1970, 1, 1) + dt.timedelta(days=a_from // ts.SLICES_PER_DAY))
    hi_date = ts.date_lit(dt.date(1970, 1, 1) + dt.timedelta(days=max(a_from, a_to) // ts.SLICES_PER_DAY))
    counts = (tables.slice_observations(spark, base_dir).select("date", "slice")
              .filter((F.col("date") >= lo_date) & (F.col("date") <= hi_date))
              .groupBy("date", "slice").agg(F.count(F.lit(1)).alias("n_rows")))
    return (grid.join(counts, ["date", "slice"], "left")
            .select("date", "slice", ts.slice_start("date", "slice").alias("slice_start"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def window_slice_span(spark: SparkSession, base_dir: str, first_step="2030-03-25 06:00:00",
                      n_steps: int = 10, step_s: float = 1200, window_s: float = 2400) -> DataFrame:
    """Slices that can hold records of each step's closed window, for pruning.

    From the slice containing the window start (or the one before it when the
    start falls exactly on a slice start, because the window is closed) through
    the slice containing the step time.
    """
    slice_us = ts.SLICE_SECONDS * ts.MICROS
    epoch = ts.ts_lit("1970-01-01 00:00:00")
    steps = step_grid(spark, first_step, n_steps, step_s)
    start_us = ts.micros_between(epoch, ts.add_micros("step_time", -int(window_s * ts.MICROS)))
    end_us = ts.micros_between(epoch, F.col("step_time"))
    first_a = ts.floor_div(start_us, slice_us) - F.when(F.pmod(start_us, F.lit(slice_us)) == 0, 1).otherwise(0)
    last_a = ts.floor_div(end_us, slice_us)
    spans = steps.select("step", "step_time", F.explode(ts.int_range(first_a, last_a)).alias("_a"))
    spans = spans.select("step", "step_time", ts.date_of_absolute("_a").alias("date"),
                         ts.slice_of_absolute("_a").alias("slice"))
    filed = (tables.slice_observations(spark, base_dir).select("date", "slice").distinct()
             .withColumn("present", F.lit(True)))
    return (spans.join(filed, ["date", "slice"], "left")
            .select("step", "step_time", "date", "slice", F.coalesce("present", F.lit(False)).alias("present")))


def step_times(spark: SparkSession, base_dir: str, first_date="2030-03-25", last_date="2030-03-27",
               start_time="06:00:00", step_s: float = 1200, n_steps: int = 10,
               window_s: float = 2400) -> DataFrame:
    """Step time grid over a date range with the observation count per window."""
    d0, d1 = dt.date.fromisoformat(first_date), dt.date.fromisoformat(last_date)
    n_dates = (d1 - d0).days + 1
    last_first_step = f"{d1.isoformat()} {start_time}"
    held = window_filter(last_first_step, n_steps, step_s, window_s, n_dates, 86400.0)
    obs = tables.slice_observations(spark, base_dir).filter(held).distinct().select("time")
    hits = assign_steps(obs, last_first_step, n_steps, step_s, window_s,
                        n_lookbacks=n_dates, lag_s=86400.0)
    counts = (hits.withColumn("date", F.date_sub(ts.date_lit(d1), F.col("lookback")))
              .groupBy("date", "step").agg(F.count(F.lit(1)).alias("n_obs")))
    grid = spark.range(n_dates).select(
        F.date_add(ts.date_lit(d0), F.col("id").cast("int")).alias("date"),
        F.explode(F.sequence(F.lit(0), F.lit(n_steps - 1))).alias("step"))
    start_us = int(sum(int(x) * m for x, m in zip(start_time.split(":"), (3600, 60, 1))) * ts.MICROS)
    step_us = int(step_s * ts.MICROS)
    return (grid.join(counts, ["date", "step"], "left")
            .select("date", "step",
                    ts.add_micros(F.col("date").cast("timestamp_ntz"),
                                  F.lit(start_us) + F.col("step").cast("bigint") * F.lit(step_us)).alias("step_time"),
                    F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs")))


def misfiled_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows stored in a slice file other than the slice of their event time."""
    obs = tables.slice_observations(spark, base_dir).select(*SLICE_KEY, "time")
    ev = obs.select(*SLICE_KEY, F.to_date("time").alias("event_date"), ts.slice_of_day("time").alias("event_slice"))
    mis = ev.filter((F.col("date") != F.col("event_date")) | (F.col("slice") != F.col("event_slice")))
    return (mis.groupBy(*SLICE_KEY, "event_date", "event_slice").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("lag_slices",
                        (F.datediff("date", "event_date") * ts.SLICES_PER_DAY + F.col("slice") - F.col("event_slice"))
                        .cast("int"))
            .select(*SLICE_KEY, "event_date", "event_slice", "lag_slices", "n_rows"))


def slice_volume_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation volume by feed, weekday and event slice, averaged over dates."""
    obs = tables.slice_observations(spark, base_dir).distinct()
    ev = obs.select("feed", F.to_date("time").alias("day"), ts.slice_of_day("time").alias("slice"), "total")
    return (ev.groupBy("feed", (F.expr("weekday(day)") + 1).alias("weekday"), "slice")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("day").alias("n_dates"),
                 F.avg(F.when(F.col("total") > 0, F.col("total"))).alias("mean_total"))
            .select("feed", F.col("weekday").cast("int"), "slice", "n_rows", "n_dates",
                    (F.col("n_rows") / F.col("n_dates")).alias("avg_per_date"), "mean_total"))
