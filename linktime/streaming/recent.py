"""The current travel time of every link, kept from a live stream.

Observations count for the 10-minute batch of their own time and for the next
few, less with each batch.  A link's time is the weighted mean over what counts
for a batch.  Both its parts are sums over observations, so a micro-batch adds
the share of its new rows, whatever order they arrive in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import batch_age_weights
from ..plans.common import n_links
from ..sources.sinks import fresh_dir
from .incremental import Ledger, ledger_sums, run_observation_stream

ORIGIN = "2030-03-04 00:00:00"
BATCH_S = 600.0
#: Weight of an observation in the batch of its time and in the following ones.
AGE_WEIGHTS = (1.0, 0.5, 0.25)


def by_age(weight: Column) -> Column:
    """The default weighing function: nothing but the batch's age counts."""
    return weight


def recent_times(age_weights: Sequence[float] = AGE_WEIGHTS, weigh: Callable[[Column], Column] = by_age,
                 batch_s: float = BATCH_S, origin: str = ORIGIN) -> Ledger:
    """Sums per output batch and link of single-link travel times.

    ``weigh`` turns the weight of a batch's age into that of an observation.  It
    may use the columns of observations and ``age``, the number of batches since.
    """
    def contributions(rows: DataFrame) -> DataFrame:
        aged = batch_age_weights(rows.filter(F.size("nodes") == 1), origin, batch_s, age_weights)
        aged = aged.withColumn("w", weigh(F.col("w"))).withColumn("x", F.col("total") / F.col("weights")[0])
        return aged.groupBy("out_batch", "out_start", F.col("nodes")[0].alias("node")).agg(
            F.count("*").alias("n_obs"), F.sum("w").alias("weight"), F.sum(F.col("w") * F.col("x")).alias("weighted_s"))
    return Ledger("recent_times", ["out_batch", "out_start", "node"], contributions)


def stream_recent_link_times(spark: SparkSession, base_dir: str, out_dir: str | None = None, ledger: Ledger | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Each link's recent travel time in every batch with data.

    Run again with the same ``out_dir``, it goes on where it stopped."""
    out_dir, ledger = out_dir or fresh_dir(spark, "stream_recent_link_times"), ledger or recent_times()
    run_observation_stream(spark, base_dir, out_dir, f"{out_dir}/_checkpoint", n_links(spark, base_dir), [ledger],
                           max_files_per_trigger=max_files_per_trigger)
    sums = ledger_sums(spark, out_dir, ledger)
    return sums.select("out_batch", "out_start", "node", "n_obs", "weight", F.try_divide("weighted_s", "weight").alias("mean_s"))
