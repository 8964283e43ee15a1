"""Single-link learning jobs: sufficient statistics, smoothed MLE, carry-forward.

A one-link observation allocates its whole total to that link, so EM is exact
for them and each step is a weighted M-step over the step's look-back data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.checks import is_nonfinite
from ..functions.gamma import gamma_log_pdf
from ..operators.mstep import PRIOR_STRENGTH, smoothed_mle, sufficient_stats
from .common import observations, priors
from .windows import BATCH_STEPS, weekly_steps


def single_link_values(obs: DataFrame, max_total: float | None = 600.0) -> DataFrame:
    """One-link observations as (node, x = total / weight)."""
    one = obs.filter(F.size("nodes") == 1)
    if max_total is not None:
        one = one.filter(F.col("total") <= max_total)
    return one.withColumn("node", F.col("nodes")[0]).withColumn("x", F.col("total") / F.col("weights")[0])


def prior_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return priors(spark, base_dir).select("node", F.col("k").alias("k0"), F.col("theta").alias("theta0"))


def link_sufficient_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per step and link, weighted sufficient statistics of single-link times
    over the decayed, weekly look-back windows."""
    vals = weekly_steps(single_link_values(observations(spark, base_dir)))
    return sufficient_stats(vals, ["step", "node"]).select("step", "node", "n", "mean", "meanlog", "n_obs")


def smoothed_gamma_mle(spark: SparkSession, base_dir: str, strength: float = PRIOR_STRENGTH) -> DataFrame:
    """Per step and link, the Gamma MLE smoothed toward the link prior."""
    stats = link_sufficient_stats(spark, base_dir)
    return smoothed_mle(stats, prior_table(spark, base_dir), ["step", "node"], strength).select(
        "step", "node", "k", "theta", "flag")


def carry_forward_over_steps(prior: DataFrame, new: DataFrame, n_steps: int, step_col: str = "step") -> DataFrame:
    """Full state after each step: the step's new state where present, else
    the state after the previous step; the prior before the first step.

    ``prior``: node, k0, theta0.  ``new``: step, node, k, theta (non-null).
    Output: one row per (step, node) of the prior, with ``changed``.
    """
    grid = prior.withColumn(step_col, F.explode(F.sequence(F.lit(0), F.lit(n_steps - 1))))
    j = grid.join(new.select(step_col, "node", F.struct("k", "theta").alias("_s")), [step_col, "node"], "left")
    w = Window.partitionBy("node").orderBy(step_col).rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_f", F.last("_s", ignorenulls=True).over(w))
    return j.select(step_col, "node",
                    F.coalesce(F.col("_f.k"), F.col("k0")).alias("k"),
                    F.coalesce(F.col("_f.theta"), F.col("theta0")).alias("theta"),
                    F.col("_s").isNotNull().alias("changed"))


def single_link_em_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full per-link state after each batch step, learned from single-link
    observations with carry-forward of links without (usable) data."""
    new = smoothed_gamma_mle(spark, base_dir).filter(F.col("flag").isNull())
    return carry_forward_over_steps(prior_table(spark, base_dir), new, BATCH_STEPS)


def complete_loglik(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log density of each single-link observation under its link prior."""
    vals = single_link_values(observations(spark, base_dir), max_total=None)
    j = vals.join(prior_table(spark, base_dir), "node")
    ll = gamma_log_pdf(F.col("x"), F.col("k0"), F.col("theta0"))
    return j.select("time", "node", "x", ll.alias("loglik")).withColumn("flag", F.coalesce(is_nonfinite("loglik"), F.lit(True)))


def link_time_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per link and hour of day, approximate 10th, 50th and 90th percentiles
    of single-link travel time (rank error about n / accuracy).  The
    percentile sketch aggregates map-side, so a busy link costs one sketch
    per task rather than a list of its values."""
    from ..sources import tables
    obs = tables.slice_observations(spark, base_dir).distinct().filter(F.size("nodes") == 1)
    w = F.when(F.col("weights").isNull(), F.lit(1.0)).otherwise(F.try_element_at("weights", F.lit(1)))
    vals = (obs.withColumn("_w", w)
            .filter((F.col("_w") > 0) & (F.col("_w") <= 1) & (F.col("total") > 0) & (F.col("total") <= 600))
            .select(F.col("nodes")[0].alias("node"), F.hour("time").alias("hour"),
                    (F.col("total") / F.col("_w")).alias("x")))
    q = F.percentile_approx("x", [0.1, 0.5, 0.9], accuracy)
    agg = vals.groupBy("node", "hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("node", F.col("hour").cast("int"), "n", F.col("_q")[0].alias("q10"),
                      F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90"))
