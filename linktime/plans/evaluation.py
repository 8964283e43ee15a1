"""How well learned link states predict trips: from delivered paths to scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeslice import floor_div, micros_between, ts_lit
from ..operators.em_run import learned_states
from ..operators.masks import mask_states, weighted_mean_sum
from ..operators.routetime import score_route_times
from ..sources.sinks import fresh_dir, read_back, write_partitioned
from .em import ITERATIONS, run_batch_em, weighted_for_steps
from .paths import prepare_slice_observations
from .routetime import prior_states
from .scoring import SEGMENT_KEY, segment_masks_df
from .windows import BATCH_FIRST_STEP, BATCH_STEP_S, BATCH_STEPS

LAST_START = "2030-03-25 09:40:00"
SCORED = "track_id string, start_time timestamp_ntz, tt_obs double, status string, mean_s double, percentile double, prior_mean_s double, band string"


def step_in_force(time: Column) -> Column:
    """The latest step at or before a time."""
    passed = floor_div(micros_between(ts_lit(BATCH_FIRST_STEP), time), int(BATCH_STEP_S * 1e6))
    return F.least(passed, F.lit(BATCH_STEPS - 1)).cast("int")


def score_trips(trips: DataFrame, states: DataFrame, prior: DataFrame) -> DataFrame:
    """Predicted mean and percentile of each trip's time, and the prior's mean.

    ``trips``: SEGMENT_KEY, tt_obs, nodes, weights, status; ``states``: step, node,
    k, theta after each step.  All three are null for a trip without a mask, or
    with a link that has no state.
    """
    trips = trips.withColumn("step", step_in_force(F.col("start_time")))
    known = mask_states(trips, states, keys=["step"]).drop("missing")
    before = mask_states(trips, prior).select("nodes", F.col("ks").alias("ks0"), F.col("thetas").alias("thetas0"))
    rows = trips.join(known, ["step", "nodes"], "left").join(before, "nodes", "left")
    return score_route_times(rows, "tt_obs", log_pdf=False).select(
        *SEGMENT_KEY, "tt_obs", "status", weighted_mean_sum().alias("mean_s"), F.nanvl("percentile", F.lit(None)).alias("percentile"),
        weighted_mean_sum(ks="ks0", thetas="thetas0").alias("prior_mean_s"))


def band_scores(scored: DataFrame) -> DataFrame:
    """Errors and coverage per duration band; null where no trip was scored."""
    ok = F.col("mean_s").isNotNull()
    return scored.groupBy("band").agg(
        F.count("*").alias("n_trips"), F.count("mean_s").alias("n_scored"), F.avg(F.abs(F.col("mean_s") - F.col("tt_obs"))).alias("mae"),
        F.avg(F.when(ok, F.abs(F.col("prior_mean_s") - F.col("tt_obs")))).alias("mae_prior"),
        F.avg(F.when(ok, F.col("percentile").between(0.05, 0.95).cast("double"))).alias("coverage_90"))


def learn_and_score_trips(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn link states from delivered paths, and compare how they and the
    untrained prior predict held-out trips, per duration band.

    ``out_dir`` keeps the prepared observations with those set aside, the
    states after every iteration, and the scored trips of each band."""
    out_dir = out_dir or fresh_dir(spark, "learn_and_score_trips")
    obs = prepare_slice_observations(spark, base_dir, f"{out_dir}/paths", ["date"])
    run_batch_em(spark, base_dir, f"{out_dir}/run", data=weighted_for_steps(obs))
    states = learned_states(spark, f"{out_dir}/run").filter(F.col("iter") == ITERATIONS - 1)
    trips = segment_masks_df(spark, base_dir).filter(F.col("start_time").between(ts_lit(BATCH_FIRST_STEP), ts_lit(LAST_START)))
    scored = score_trips(trips.drop("end_time"), states, prior_states(spark, base_dir))
    write_partitioned(scored, f"{out_dir}/scored", ["band"], ["track_id", "start_time"])
    return band_scores(read_back(spark, f"{out_dir}/scored", SCORED))
