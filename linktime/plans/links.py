"""Jobs over the link dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import tables
from ..sources.states import clean_states
from .common import indexed_links, priors


def link_dense_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every link with its dense 0-based index by ascending link id."""
    return indexed_links(spark, base_dir).select("link_id", "node")


def link_prior_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-link Gamma prior (k, theta) from length and speed limit."""
    return priors(spark, base_dir).select("node", "link_id", "k", "theta", "mean")


def link_delay_ranking(spark: SparkSession, base_dir: str, run_name: str = "sliding_3h_80d",
                       top: int = 100) -> DataFrame:
    """Links whose latest learned mean travel time is most above free flow.

    The latest state of a node is its partial row with the largest
    (step_time, iter), else its prior row.  The top-k is the feature here, so
    the result is limited; Spark keeps a per-partition top-k before merging.
    """
    st = clean_states(tables.saved_states(spark, base_dir)).filter(F.col("run_name") == run_name)
    order = F.struct(F.when(F.col("kind") == "partial", 1).otherwise(0).alias("p"),
                     F.col("step_time"), F.col("iter"))
    latest = (st.filter(F.col("kind").isin("prior", "partial"))
              .groupBy("node_id")
              .agg(F.max_by(F.struct("k", "theta"), order).alias("s"))
              .select("node_id", (F.col("s.k") * F.col("s.theta")).alias("mean")))
    links = (indexed_links(spark, base_dir)
             .filter((F.col("length") > 0) & (F.col("speed_limit") > 0))
             .select(F.col("node").alias("node_id"), "link_id",
                     (F.col("length") / F.col("speed_limit")).alias("free_flow")))
    ranked = (latest.join(links, "node_id")
              .withColumn("ratio", F.col("mean") / F.col("free_flow"))
              .orderBy(F.col("ratio").desc(), F.col("node_id").asc())
              .limit(top))
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("ratio").desc(), F.col("node_id").asc()))
        .cast("int").alias("rank"),
        "node_id", "link_id", "mean", "free_flow", "ratio")
