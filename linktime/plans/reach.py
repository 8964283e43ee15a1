"""Where a vehicle can get to in a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reach import fastest_ways
from .common import indexed_links
from .paths import link_turn_shares
from .states import DEFAULT_RUN, latest_full_state, run_states


def reachable_links(spark: SparkSession, base_dir: str, run_name: str = DEFAULT_RUN, limit_s: float = 600.0) -> DataFrame:
    """The fastest way between any two links that are at most ``limit_s`` apart.

    Vehicles take the turns seen in delivered paths, and the latest learned mean
    time over each link; the last link of a way is reached, not travelled."""
    times = (latest_full_state(run_states(spark, base_dir, run_name)).join(indexed_links(spark, base_dir), "node")
             .select("link_id", (F.col("k") * F.col("theta")).alias("time_s")))
    turns = link_turn_shares(spark, base_dir).select(F.col("from_link").alias("source"), F.col("to_link").alias("target"))
    steps = (turns.join(times.withColumnRenamed("link_id", "source"), "source")
             .join(times.select(F.col("link_id").alias("target")), "target", "left_semi"))
    return fastest_ways(steps, limit_s).select(F.col("source").alias("from_link"), F.col("target").alias("to_link"), "time_s")
