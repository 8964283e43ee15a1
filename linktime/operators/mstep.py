"""M-step of the per-link Gamma model as aggregations over a link-value table.

Input rows are (keys..., node, x, w): a completed travel time x on a link with
weight w.  The Gamma MLE needs only three weighted sums per link, so the
M-step is one ``groupBy`` with map-side partial aggregation - a hot link costs
one partial row per task, never a list of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.gamma import gamma_shape_from_log_gap, mean_log

PRIOR_STRENGTH = 3.0


def sufficient_stats(values: DataFrame, keys, x: str = "x", w: str = "w") -> DataFrame:
    """Per key: n = sum w, mean = sum(w x) / n, meanlog = sum(w ln x) / n, n_obs."""
    keys = list(keys)
    agg = values.groupBy(*keys).agg(
        F.sum(w).alias("n"),
        F.sum(F.col(w) * F.col(x)).alias("_swx"),
        F.sum(F.col(w) * F.log(x)).alias("_swl"),
        F.count(F.lit(1)).alias("n_obs"))
    return (agg.withColumn("mean", F.col("_swx") / F.col("n"))
            .withColumn("meanlog", F.col("_swl") / F.col("n"))
            .drop("_swx", "_swl"))


def blended_moments(n: Column, mean: Column, meanlog: Column, k0: Column, theta0: Column,
                    strength: float = PRIOR_STRENGTH):
    """Data statistics blended with ``strength`` pseudo-observations of the prior."""
    s = F.lit(float(strength))
    total = n + s
    m = (n * mean + s * k0 * theta0) / total
    ml = (n * meanlog + s * mean_log(k0, theta0)) / total
    return m, ml


def smoothed_mle(stats: DataFrame, prior: DataFrame, keys, strength: float = PRIOR_STRENGTH,
                 prior_k: str = "k0", prior_theta: str = "theta0") -> DataFrame:
    """Prior-smoothed Gamma MLE per key.

    ``stats`` has keys (including ``node``) and n, mean, meanlog; ``prior`` has
    node, k0, theta0.  Adds k, theta and ``flag`` = 'degenerate' where
    ln(mean') - meanlog' is not finite and positive (k, theta null there).
    """
    j = stats.join(prior.select("node", prior_k, prior_theta), "node")
    m, ml = blended_moments(F.col("n"), F.col("mean"), F.col("meanlog"), F.col(prior_k), F.col(prior_theta), strength)
    j = j.withColumn("_m", m).withColumn("_c", F.log(F.col("_m")) - ml)
    k = gamma_shape_from_log_gap(F.col("_c"))
    j = j.withColumn("k", k)
    return (j.withColumn("theta", F.col("_m") / F.col("k"))
            .withColumn("flag", F.when(F.col("k").isNull(), F.lit("degenerate")))
            .drop("_m", "_c"))
