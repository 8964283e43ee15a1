"""Row checks for stored observations.

An observation is a timed weighted link mask: ``nodes`` (dense link indexes in
travel order, repeats allowed), ``weights`` (travelled fraction of each link,
null meaning all 1.0) and ``total`` (travel time in seconds over the mask).

``observation_errors`` names the first failing check of a row:

* ``empty_mask`` - nodes null or empty
* ``unknown_node`` - a node outside 0..n_links-1
* ``weight_length`` - weights present but of another length than nodes
* ``bad_weight`` - a weight null or outside (0, 1]
* ``bad_total`` - total null, NaN, infinite or <= 0
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.checks import is_positive_finite

OBSERVATION_COLUMNS = ["feed", "nid", "net_type", "date", "slice", "time", "nodes", "weights", "total"]


def filled_weights(nodes: Column = None, weights: Column = None) -> Column:
    """weights, or an array of 1.0 as long as nodes when weights is null."""
    nodes = F.col("nodes") if nodes is None else nodes
    weights = F.col("weights") if weights is None else weights
    return F.coalesce(weights, F.transform(nodes, lambda _x: F.lit(1.0)))


def observation_error(n_links: int) -> Column:
    nodes, weights = F.col("nodes"), F.col("weights")
    known = F.forall(nodes, lambda x: x.isNotNull() & (x >= F.lit(0)) & (x < F.lit(int(n_links))))
    good_w = F.forall(weights, lambda w: w.isNotNull() & (w > F.lit(0.0)) & (w <= F.lit(1.0)))
    return (F.when(nodes.isNull() | (F.size(nodes) == 0), F.lit("empty_mask"))
            .when(~known, F.lit("unknown_node"))
            .when(weights.isNotNull() & (F.size(weights) != F.size(nodes)), F.lit("weight_length"))
            .when(weights.isNotNull() & ~good_w, F.lit("bad_weight"))
            .when(~is_positive_finite("total"), F.lit("bad_total")))


def checked_observations(obs: DataFrame, n_links: int) -> DataFrame:
    """Distinct rows with an ``error`` column and null weights filled."""
    return (obs.distinct()
            .withColumn("error", observation_error(n_links))
            .withColumn("weights", filled_weights()))


def valid_observations(obs: DataFrame, n_links: int) -> DataFrame:
    """Distinct rows passing every check, weights filled."""
    return (obs.distinct()
            .filter(observation_error(n_links).isNull())
            .withColumn("weights", filled_weights()))


def mask_size_between(lo: int, hi: int) -> Column:
    return (F.size("nodes") >= F.lit(lo)) & (F.size("nodes") <= F.lit(hi))
