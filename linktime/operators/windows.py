"""Time-window operators: steps, look-backs, batch-age weights, amplification.

A learning run looks at the data through a grid of step times
``t_i = first_step + i * step``.  Step i sees the records of the closed window
``[t_i - window, t_i]`` and, with look-backs, the same window shifted back by
``j * lag`` (``t_ij = t_i - j * lag``).  Windows overlap, so one record can
belong to several (step, look-back) pairs.

Instead of a range join (which Spark plans as a nested loop), each record
computes the integer range of look-backs and steps whose window holds it and is
exploded over exactly those pairs - the work is proportional to the output and
every row is handled independently, so it partitions freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeslice import (MICROS, add_micros, ceil_div, floor_div, int_range,
                                   micros_between, redate, ts_lit)


def assign_steps(df: DataFrame, first_step, n_steps: int, step_s: float, window_s: float,
                 n_lookbacks: int = 1, lag_s: float = 0.0, time_col: str = "time",
                 step_name: str = "step", lookback_name: str = "lookback",
                 step_time_name: str = "step_time") -> DataFrame:
    """One row per (record, look-back j, step i) with t_ij - window <= time <= t_ij.

    Adds ``step_name`` (INT), ``lookback_name`` (INT), ``step_time_name``
    (t_i), ``ref_time`` (t_ij) and ``age_s`` (t_ij - time in seconds, >= 0).
    """
    step_us, window_us, lag_us = int(round(step_s * MICROS)), int(round(window_s * MICROS)), int(round(lag_s * MICROS))
    t0 = ts_lit(first_step)
    out = df.withColumn("_d0", micros_between(t0, F.col(time_col)))
    if n_lookbacks > 1:
        last_us = (n_steps - 1) * step_us
        j_lo = F.greatest(F.lit(0).cast("bigint"), ceil_div(F.lit(-window_us) - F.col("_d0"), lag_us))
        j_hi = F.least(F.lit(n_lookbacks - 1).cast("bigint"), floor_div(F.lit(last_us) - F.col("_d0"), lag_us))
        out = (out.withColumn(lookback_name, F.explode(int_range(j_lo, j_hi)))
               .withColumn(lookback_name, F.col(lookback_name).cast("int")))
    else:
        out = out.withColumn(lookback_name, F.lit(0))
    dj = F.col("_d0") + F.col(lookback_name).cast("bigint") * F.lit(lag_us)
    out = out.withColumn("_dj", dj)
    i_lo = F.greatest(F.lit(0).cast("bigint"), ceil_div(F.col("_dj"), step_us))
    i_hi = F.least(F.lit(n_steps - 1).cast("bigint"), floor_div(F.col("_dj") + F.lit(window_us), step_us))
    out = (out.withColumn(step_name, F.explode(int_range(i_lo, i_hi)))
           .withColumn(step_name, F.col(step_name).cast("int")))
    step_off = F.col(step_name).cast("bigint") * F.lit(step_us)
    return (out
            .withColumn(step_time_name, add_micros(t0, step_off))
            .withColumn("ref_time", add_micros(t0, step_off - F.col(lookback_name).cast("bigint") * F.lit(lag_us)))
            .withColumn("age_s", (step_off - F.col("_dj")).cast("double") / F.lit(float(MICROS)))
            .drop("_d0", "_dj"))


def window_filter(first_step, n_steps: int, step_s: float, window_s: float, n_lookbacks: int = 1,
                  lag_s: float = 0.0, time_col: str = "time") -> Column:
    """Predicate: time lies in some step window (of some look-back).

    Applied before expensive per-row work and pushed down to the scan, it
    keeps only the rows ``assign_steps`` would use."""
    t0 = ts_lit(first_step)
    span_us = int(round((n_steps - 1) * step_s * MICROS))
    window_us, lag_us = int(round(window_s * MICROS)), int(round(lag_s * MICROS))
    t = F.col(time_col)
    pred = None
    for j in range(n_lookbacks):
        lo = add_micros(t0, -window_us - j * lag_us)
        hi = add_micros(t0, span_us - j * lag_us)
        term = (t >= lo) & (t <= hi)
        pred = term if pred is None else (pred | term)
    return pred


def decay_weight(decay_s: float, age_col: str = "age_s") -> Column:
    """exp(-age / decay): decay is an e-folding time in seconds."""
    return F.exp(-F.col(age_col) / F.lit(float(decay_s)))


def step_grid(spark, first_step, n_steps: int, step_s: float, step_name: str = "step",
              step_time_name: str = "step_time") -> DataFrame:
    """The n step times as a small DataFrame (size fixed by the run settings)."""
    step_us = int(round(step_s * MICROS))
    return (spark.range(n_steps)
            .select(F.col("id").cast("int").alias(step_name),
                    add_micros(ts_lit(first_step), F.col("id") * F.lit(step_us)).alias(step_time_name)))


def batch_age_weights(df: DataFrame, origin, batch_s: float, age_weights, time_col: str = "time") -> DataFrame:
    """Weighted FIFO window over batches.

    A record of batch b = floor((time - origin) / batch) is copied into output
    batches b, b+1, ... with weight ``age_weights[age]``.  Adds ``out_batch``
    (BIGINT), ``out_start``, ``age`` (INT) and ``w``.  Missing input batches
    simply contribute nothing.
    """
    batch_us = int(round(batch_s * MICROS))
    t0 = ts_lit(origin)
    aw = F.array(*[F.lit(float(a)) for a in age_weights])
    b = floor_div(micros_between(t0, F.col(time_col)), batch_us)
    return (df.withColumn("_b", b)
            .select("*", F.posexplode(aw).alias("age", "w"))
            .withColumn("out_batch", F.col("_b") + F.col("age").cast("bigint"))
            .withColumn("out_start", add_micros(t0, F.col("out_batch") * F.lit(batch_us)))
            .withColumn("age", F.col("age").cast("int"))
            .drop("_b"))


def amplify_dates(df: DataFrame, group_cols, horizon: int = 20, date_col: str = "date",
                  time_col: str = "time") -> DataFrame:
    """Give each present date of a group the records of the next dates too.

    Within each group the distinct dates present are ranked r = 1, 2, ...; a
    record of rank r is copied to every target rank q in [max(1, r-horizon+1), r],
    re-dated to the target date with its time of day kept.  ``source_date``
    keeps the original date.  The date ranking works on the small table of
    distinct (group, date) keys; the records meet it through equi-joins.
    """
    group_cols = list(group_cols)
    dates = df.select(*group_cols, date_col).distinct()
    ranked = dates.withColumn("_r", F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(date_col)))
    rows = df.join(ranked, group_cols + [date_col])
    q_lo = F.greatest(F.lit(1), F.col("_r") - F.lit(horizon - 1))
    rows = rows.withColumn("_q", F.explode(F.sequence(q_lo, F.col("_r"))))
    targets = ranked.select(*group_cols, F.col("_r").alias("_q"), F.col(date_col).alias("_target"))
    out = rows.join(targets, group_cols + ["_q"])
    return (out.withColumn("source_date", F.col(date_col))
            .withColumn(time_col, redate(F.col(time_col), F.col("_target")))
            .withColumn(date_col, F.col("_target"))
            .drop("_r", "_q", "_target"))
