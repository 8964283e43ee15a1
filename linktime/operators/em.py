"""One weighted EM iteration over DataFrames.

E-step: split each weighted observation's total among its links with samples
drawn under the current states (``operators.sampling``).  M-step: every
sampled link time becomes a (node, x, w) row, the per-link sufficient sums
are aggregated with map-side combining and turned into prior-smoothed Gamma
MLEs (``operators.mstep``).  Links without samples keep their state
(carry-forward).  States are DataFrames ``(node, k, theta)`` - never driver
dictionaries - and each iteration's samples and state are checkpointed to the
shared checkpoint folder, so lineage stays short and a lost executor only
recomputes the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .masks import with_link_states
from .mstep import PRIOR_STRENGTH, smoothed_mle, sufficient_stats
from .sampling import split_totals


def link_values(samples: DataFrame, keys=()) -> DataFrame:
    """(keys..., node, x, w) for every link of every sample."""
    keys = list(keys)
    s = samples.select(*keys, "w", F.explode("samples").alias("parts"), "nodes")
    e = F.explode(F.arrays_zip(F.col("nodes").alias("node"), F.col("parts").alias("x"))).alias("e")
    return s.select(*keys, "w", e).select(*keys, F.col("e.node").alias("node"), F.col("e.x").alias("x"), "w")


def m_step(samples: DataFrame, prior: DataFrame, strength: float = PRIOR_STRENGTH) -> DataFrame:
    """New (node, k, theta, n) for links with samples and a usable MLE."""
    stats = sufficient_stats(link_values(samples), ["node"])
    new = smoothed_mle(stats, prior, ["node"], strength)
    return new.filter(F.col("flag").isNull()).select("node", "k", "theta", "n")


def carry_forward_nodes(state: DataFrame, new: DataFrame) -> DataFrame:
    """Full state: new where present, else the old; ``changed`` marks new."""
    o = state.select("node", F.struct("k", "theta").alias("_o"))
    n = new.select("node", F.struct("k", "theta").alias("_n"))
    j = o.join(n, "node", "full_outer")
    return j.select("node", F.coalesce("_n.k", "_o.k").alias("k"), F.coalesce("_n.theta", "_o.theta").alias("theta"),
                    F.col("_n").isNotNull().alias("changed"))


def e_step(weighted: DataFrame, state: DataFrame, n_samples: int = 100, method: str = "normalised",
           seed_cols=("time", "nodes", "weights", "total", "w")) -> DataFrame:
    """Observations whose links all have a state, with their samples."""
    obs = with_link_states(weighted, state.select("node", "k", "theta")).filter(~F.col("missing")).drop("missing")
    return split_totals(obs, method, n_samples, seed_cols=seed_cols)


def em_iteration(weighted: DataFrame, state: DataFrame, prior: DataFrame, n_samples: int = 100,
                 strength: float = PRIOR_STRENGTH, checkpoint: bool = True):
    """(full_state, samples, new_states) after one iteration.

    ``weighted``: observations with ``w``; ``state``: node, k, theta;
    ``prior``: node, k0, theta0 (smoothing target).  The samples are cached
    for the diagnostics of this iteration (they are reproducible from the
    seeds if a cached block is lost); the new full state is written to the
    checkpoint folder, which also cuts the lineage for the next iteration.
    Callers unpersist the samples when done.
    """
    samples = e_step(weighted, state, n_samples).persist()
    new = m_step(samples, prior, strength)
    full = carry_forward_nodes(state, new)
    if checkpoint:
        full = full.persist()
        full = full.checkpoint()
    return full, samples, new


def step_metrics_row(samples: DataFrame) -> DataFrame:
    """Weighted means of marginal_ll, ecll and entropy and the row count."""
    def wmean(c):
        ok = F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < F.lit(float("inf")))
        return F.sum(F.when(ok, F.col("w") * F.col(c))) / F.sum(F.when(ok, F.col("w")))
    return samples.agg(wmean("marginal_ll").alias("marginal_ll"), wmean("ecll").alias("ecll"),
                       wmean("entropy").alias("entropy"), F.count(F.lit(1)).alias("obs_count"))
