"""Link dimension: dense link index and the per-link Gamma prior.

The dense index ``node`` of a link is its 0-based position in ascending
``link_id`` order; observations and states refer to links by it.

The prior of a link has mean 0.7 * length / speed_limit seconds and variance
min(mean^2, 3600), so k = 1 (an exponential) for means up to a minute and the
standard deviation is capped at an hour.  Links without a positive length and
speed limit get no prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.checks import is_positive_finite
from ..functions.gamma import prior_from_mean
from ..operators.indexing import dense_index

# Prior travel time = PRIOR_TIME_FACTOR * length / speed_limit; variance cap in s^2.
PRIOR_TIME_FACTOR = 0.7
PRIOR_MAX_VARIANCE = 3600.0


def link_index(links: DataFrame) -> DataFrame:
    """Every road link with its dense index ``node``."""
    return dense_index(links, "link_id", "node")


def link_priors(indexed_links: DataFrame) -> DataFrame:
    """(node, link_id, k, theta, mean) for links with length > 0 and speed > 0."""
    ok = indexed_links.filter(is_positive_finite("length") & is_positive_finite("speed_limit"))
    mean = F.lit(PRIOR_TIME_FACTOR) * F.col("length") / F.col("speed_limit")
    k, theta = prior_from_mean(F.col("mean"), PRIOR_MAX_VARIANCE)
    return (ok.select("node", "link_id", mean.alias("mean"))
            .select("node", "link_id", k.alias("k"), theta.alias("theta"), "mean"))
