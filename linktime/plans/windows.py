"""Jobs that assemble the weighted data of learning steps and batches.

Batch learning (weekly look-back) and streaming learning (daily look-back)
both see each step through a closed window with exponential decay; see
``operators.windows`` for how records are assigned to steps without a range
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import assign_steps, batch_age_weights, decay_weight, step_grid, window_filter
from ..sources.observations import mask_size_between
from .common import observations

# Batch run: steps every 20 min from 06:00, 40-min window, 20-min decay, 80 weekly look-backs x 0.99.
BATCH_FIRST_STEP = "2030-03-25 06:00:00"
BATCH_STEPS = 10
BATCH_STEP_S = 1200.0
BATCH_WINDOW_S = 2400.0
BATCH_DECAY_S = 1200.0
WEEKLY_LOOKBACKS = 80
WEEK_S = 7 * 86400.0
DAY_WEIGHT = 0.99

# Streaming run: 5-s batches from 11:30, 21-min window, 60-min decay, 2 daily look-backs, day i x 0.9^i.
STREAM_FIRST_BATCH = "2030-03-25 11:30:00"
STREAM_BATCHES = 100
STREAM_BATCH_S = 5.0
STREAM_WINDOW_S = 1260.0
STREAM_DECAY_S = 3600.0
DAILY_LOOKBACKS = 2
DAY_S = 86400.0
DAILY_FACTOR = 0.9

OBS_OUT = ["time", "nodes", "weights", "total"]


def in_batch_steps() -> "Column":
    """Rows that some batch-run step window (no look-back) can hold."""
    return window_filter(BATCH_FIRST_STEP, BATCH_STEPS, BATCH_STEP_S, BATCH_WINDOW_S)


def in_stream_batches() -> "Column":
    """Rows that some streaming batch window (with look-backs) can hold."""
    return window_filter(STREAM_FIRST_BATCH, STREAM_BATCHES, STREAM_BATCH_S, STREAM_WINDOW_S,
                         DAILY_LOOKBACKS, DAY_S)


def decayed_steps(obs: DataFrame) -> DataFrame:
    """Observations in every batch-run step window (no look-back), w = decay."""
    rows = assign_steps(obs.filter(in_batch_steps()), BATCH_FIRST_STEP, BATCH_STEPS, BATCH_STEP_S, BATCH_WINDOW_S)
    return rows.withColumn("w", decay_weight(BATCH_DECAY_S))


def weekly_steps(obs: DataFrame, window_s: float = BATCH_WINDOW_S, decay_s: float = BATCH_DECAY_S) -> DataFrame:
    """Observations in every (step, weekly look-back) window, w = 0.99 * decay.

    The day weight is applied once, the same for every look-back including
    the current week, as the batch run does."""
    held = window_filter(BATCH_FIRST_STEP, BATCH_STEPS, BATCH_STEP_S, window_s, WEEKLY_LOOKBACKS, WEEK_S)
    rows = assign_steps(obs.filter(held), BATCH_FIRST_STEP, BATCH_STEPS, BATCH_STEP_S, window_s,
                        n_lookbacks=WEEKLY_LOOKBACKS, lag_s=WEEK_S)
    return rows.withColumn("w", F.lit(DAY_WEIGHT) * decay_weight(decay_s))


def daily_batches(obs: DataFrame) -> DataFrame:
    """Observations in every (stream batch, daily look-back i) window,
    w = 0.9^i * decay."""
    rows = assign_steps(obs.filter(in_stream_batches()), STREAM_FIRST_BATCH, STREAM_BATCHES, STREAM_BATCH_S, STREAM_WINDOW_S,
                        n_lookbacks=DAILY_LOOKBACKS, lag_s=DAY_S, step_name="batch", step_time_name="batch_time")
    return rows.withColumn("w", F.pow(F.lit(DAILY_FACTOR), F.col("lookback")) * decay_weight(STREAM_DECAY_S))


def window_decay_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation in every step whose closed 40-minute window holds it."""
    return decayed_steps(observations(spark, base_dir)).select("step", "step_time", *OBS_OUT, "w")


def weekly_lookback_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each step's window at the step time and on 79 earlier weeks."""
    return weekly_steps(observations(spark, base_dir)).select("step", "lookback", "step_time", *OBS_OUT, "w")


def daily_lookback_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each streaming batch's window at the batch time and one day earlier."""
    obs = observations(spark, base_dir).filter(mask_size_between(2, 5))
    return daily_batches(obs).select("batch", "lookback", "batch_time", *OBS_OUT, "w")


def fifo_batch_weights(spark: SparkSession, base_dir: str, origin="2030-03-04 00:00:00",
                       batch_s: float = 600.0, age_weights=(1.0, 0.5, 0.25)) -> DataFrame:
    """Each 10-minute batch weighted into the next output batches by age."""
    rows = batch_age_weights(observations(spark, base_dir), origin, batch_s, age_weights)
    return rows.select("out_batch", "out_start", "age", *OBS_OUT, "w")


def node_occurrences(df: DataFrame) -> DataFrame:
    """One row per distinct node of each mask with ``m`` = its occurrences."""
    return (df.withColumn("node", F.explode(F.array_distinct("nodes")))
            .withColumn("m", F.size(F.filter("nodes", lambda x: x == F.col("node")))))


def link_observed_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per step and link, the decayed weight of observations covering it."""
    rows = node_occurrences(decayed_steps(observations(spark, base_dir)))
    return (rows.groupBy("step", "node")
            .agg(F.sum(F.col("w") * F.col("m")).alias("count"), F.count(F.lit(1)).alias("n_obs")))


def stream_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per streaming batch, observations held and their summed weight."""
    obs = observations(spark, base_dir).filter(mask_size_between(2, 5))
    counts = daily_batches(obs).groupBy("batch").agg(F.count(F.lit(1)).alias("n_obs"), F.sum("w").alias("weight_sum"))
    grid = step_grid(spark, STREAM_FIRST_BATCH, STREAM_BATCHES, STREAM_BATCH_S, "batch", "batch_time")
    return (grid.join(counts, "batch", "left")
            .select("batch", "batch_time", F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
                    F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum")))
