"""Attach per-link states to link masks, keeping mask order.

Work is done once per *distinct* mask: the masks are exploded with their
positions, joined to the state table on the link, and regrouped per mask.  A
mask is a short array, so each regrouped group is small whatever the data
volume.  Observations then meet the per-mask result through an equi-join on
the mask, where adaptive execution can broadcast it or split a hot mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mask_states(masks: DataFrame, states: DataFrame, mask_col: str = "nodes", keys=()) -> DataFrame:
    """Distinct masks with ``ks``/``thetas`` aligned to the mask.

    ``states``: node, k, theta (plus ``keys``, e.g. a state time, when masks
    are matched to different state tables).  When a link of the mask has no
    state, ks and thetas are null and ``missing`` is true.
    """
    keys = list(keys)
    m = masks.select(*keys, mask_col).distinct()
    ex = m.select(*keys, mask_col, F.posexplode(mask_col).alias("_pos", "node"))
    j = ex.join(states.select(*keys, "node", "k", "theta"), keys + ["node"], "left")
    g = j.groupBy(*keys, mask_col).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "k", "theta"))).alias("_s"),
        F.count("k").alias("_have"))
    missing = F.col("_have") < F.size(mask_col)
    return g.select(
        *keys, mask_col,
        F.when(~missing, F.transform("_s", lambda s: s["k"])).alias("ks"),
        F.when(~missing, F.transform("_s", lambda s: s["theta"])).alias("thetas"),
        missing.alias("missing"))


def with_link_states(obs: DataFrame, states: DataFrame, mask_col: str = "nodes") -> DataFrame:
    """Observations with ks, thetas and missing from ``mask_states``."""
    return obs.join(mask_states(obs, states, mask_col), mask_col, "left")


def weighted_mean_sum(weights: str = "weights", ks: str = "ks", thetas: str = "thetas"):
    """sum_i weight_i * k_i * theta_i (the mean of the weighted route time)."""
    z = F.arrays_zip(F.col(weights).alias("w"), F.col(ks).alias("k"), F.col(thetas).alias("t"))
    return F.aggregate(z, F.lit(0.0), lambda acc, e: acc + e["w"] * e["k"] * e["t"])


def weighted_var_sum(weights: str = "weights", ks: str = "ks", thetas: str = "thetas"):
    """sum_i weight_i^2 * k_i * theta_i^2 (the variance of the weighted route time)."""
    z = F.arrays_zip(F.col(weights).alias("w"), F.col(ks).alias("k"), F.col(thetas).alias("t"))
    return F.aggregate(z, F.lit(0.0), lambda acc, e: acc + e["w"] * e["w"] * e["k"] * e["t"] * e["t"])
