"""A learning run that can stop anywhere and go on.

Every step of a run sees its own weighted observations and repeats the EM
iteration on them; the states carry over from each iteration to the next.  The
E-step takes the exact means of link times and of their logarithms over all
splits of a total (``functions.splits``), so two numbers per link of a route are
all that is shuffled, and a rerun gives the same states.

A run lives in one folder.  An iteration writes its states there, and then, last,
its row of metrics, which also records that it is done.  Started again, the run
takes up the states of its last complete iteration.  What an iteration left
behind when it was interrupted is overwritten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import mixture, splits
from ..functions.gamma import gamma_shape_from_log_gap, mean_log
from ..sources.sinks import materialize
from ..sources.tables import read_if_any
from .em import carry_forward_nodes, step_metrics_row
from .masks import with_link_states
from .mstep import PRIOR_STRENGTH
from .routetime import as_lists, same_size, spread

#: Smallest weight of a link, as for drawn splits.
MIN_WEIGHT = 0.01
#: Draws that an observation stands for when it is held against the prior.
DRAWS = 100

STATES = "node long, k double, theta double, changed boolean, step int, iter int"
METRICS = "marginal_ll double, ecll double, entropy double, obs_count long, step int, iter int"
ADDED = "x array<double>, log_x array<double>, marginal_ll double, ecll double, entropy double"

LAWS = {"normalised": splits.normalised_means, "conditional": splits.conditional_means}


def expected_splits(obs: DataFrame, law: str = "normalised") -> DataFrame:
    """Add the means ``x`` and ``log_x`` of each link's time given the total, and
    the observation's marginal log-likelihood, expected log-likelihood and entropy.

    ``obs``: nodes, weights, total, ks, thetas and others.  Rows of a batch with
    equally many links are worked out together.
    """
    names = [f.name for f in T.StructType.fromDDL(ADDED)]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = {name: np.empty(len(rows), object if name in ("x", "log_x") else float) for name in names}
            totals = rows.total.to_numpy(float)
            for at in same_size(rows.ks):
                ks, thetas, weights = (np.stack(rows[c].to_numpy()[at]) for c in ("ks", "thetas", "weights"))
                weights = np.maximum(weights, MIN_WEIGHT)
                x, log_x = LAWS[law](ks, thetas, weights, totals[at])
                marginal = mixture.log_pdf(ks, weights * thetas, totals[at])
                ecll = splits.expected_loglik(x, log_x, ks, thetas)
                for name, values in zip(names, (x, log_x, marginal, ecll, marginal + np.log(weights).mean(1) - ecll)):
                    out[name][at] = values if values.ndim == 1 else as_lists(values)
            yield rows.assign(**out)
    return spread(obs).mapInPandas(add, T.StructType([*obs.schema, *T.StructType.fromDDL(ADDED)]))


def m_step_columns(strength: float = PRIOR_STRENGTH, draws: int = DRAWS, log0: Column | None = None) -> dict[str, Column]:
    """The new state from a link's sums and its prior, in the order of use.

    ``log0`` is the mean of ln x under the prior, for callers that know it already:
    it is a long expression, which takes Spark longer to plan than to work out."""
    n, s = draws * F.col("w"), F.lit(strength)
    log0 = mean_log(F.col("k0"), F.col("theta0")) if log0 is None else log0
    return {"m": (draws * F.col("wx") + s * F.col("k0") * F.col("theta0")) / (n + s),
            "gap": F.log("m") - (draws * F.col("wl") + s * log0) / (n + s),
            "k": gamma_shape_from_log_gap(F.col("gap")), "theta": F.col("m") / F.col("k")}


def expected_m_step(split: DataFrame, prior: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """New (node, k, theta) of links with data, from rows of :func:`expected_splits` with ``w``."""
    part = F.explode(F.arrays_zip("nodes", "x", "log_x")).alias("p")
    stats = split.select("w", part).groupBy(F.col("p.nodes").alias("node")).agg(
        F.sum("w").alias("w"), F.sum(F.col("w") * F.col("p.x")).alias("wx"), F.sum(F.col("w") * F.col("p.log_x")).alias("wl"))
    new = stats.join(prior, "node")
    for name, column in columns.items():
        new = new.withColumn(name, column)
    return new.filter("k IS NOT NULL").select("node", "k", "theta")


def _done(spark, out_dir: str) -> set[tuple[int, int]]:
    metrics = read_if_any(spark, f"{out_dir}/metrics")
    return set() if metrics is None else {(r.step, r.iter) for r in metrics.select("step", "iter").collect()}


def run_em(data: DataFrame, prior: DataFrame, out_dir: str, n_steps: int, iterations: int,
           strength: float = PRIOR_STRENGTH, law: str = "normalised") -> None:
    """Learn link states from ``data`` (step, nodes, weights, total, w) into ``out_dir``.

    ``prior``: node, k0, theta0.  Observations on a link without a prior don't count.
    Read the results with :func:`learned_states` and :func:`run_metrics`.
    """
    spark = data.sparkSession
    steps = [(step, i) for step in range(n_steps) for i in range(iterations)]
    done = _done(spark, out_dir)
    left = next((n for n, key in enumerate(steps) if key not in done), len(steps))
    if left == len(steps):
        return
    prior = materialize(prior.select("node", "k0", "theta0", mean_log(F.col("k0"), F.col("theta0")).alias("log0")), "em_prior")
    data = materialize(data.select("step", "nodes", "weights", "total", "w").sort("step"), "em_data")
    columns = m_step_columns(strength, log0=F.col("log0"))
    place = [f"{out_dir}/states/step={step}/iter={i}" for step, i in steps]
    for n in range(left, len(steps)):
        step, i = steps[n]
        state = spark.read.parquet(place[n - 1]) if n else prior.select("node", F.col("k0").alias("k"), F.col("theta0").alias("theta"))
        obs = with_link_states(data.filter(F.col("step") == step), state).filter("NOT missing").drop("missing", "step")
        split = expected_splits(obs, law).persist()
        new = carry_forward_nodes(state, expected_m_step(split, prior, columns))
        new.write.mode("overwrite").parquet(place[n])
        step_metrics_row(split).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/metrics/step={step}/iter={i}")
        split.unpersist()


def learned_states(spark, out_dir: str) -> DataFrame:
    """(step, iter, node, k, theta, changed): all links after each complete iteration."""
    states = spark.read.schema(STATES).parquet(f"{out_dir}/states")
    return states.join(F.broadcast(run_metrics(spark, out_dir).select("step", "iter")), ["step", "iter"], "left_semi")


def run_metrics(spark, out_dir: str) -> DataFrame:
    """One row per complete iteration."""
    return spark.read.schema(METRICS).parquet(f"{out_dir}/metrics")
