"""Move stored data to the link indexes of a new release of the road map.

A link's index is its place among all links, so one added or removed link shifts
those of all links after it.  Links are matched by their id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import tables
from ..sources.links import link_index, link_priors
from ..sources.observations import OBSERVATION_COLUMNS, valid_observations
from ..sources.sinks import materialize, read_back, write_partitioned


def link_moves(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """(link_id, old_node, new_node): null where a map lacks the link."""
    old = link_index(old_links).select("link_id", F.col("node").alias("old_node"))
    return old.join(link_index(new_links).select("link_id", F.col("node").alias("new_node")), "link_id", "full_outer")


def moved_masks(obs: DataFrame, moves: DataFrame) -> DataFrame:
    """Observations with ``new_nodes``, in the order of ``nodes``: null if a link is gone.

    Every distinct mask is translated once."""
    links = obs.select("nodes").distinct().select("nodes", F.posexplode("nodes").alias("_pos", "old_node"))
    known = links.join(moves.select("old_node", "new_node").dropna(), "old_node")
    masks = known.groupBy("nodes").agg(F.array_sort(F.collect_list(F.struct("_pos", "new_node"))).alias("_m"))
    whole = masks.filter(F.size("_m") == F.size("nodes")).select("nodes", F.col("_m.new_node").alias("new_nodes"))
    return obs.join(whole, "nodes", "left")


def added_priors(saved: DataFrame, moves: DataFrame, new_links: DataFrame) -> DataFrame:
    """The prior of every link new to the map, for every run that has saved priors."""
    added = link_priors(link_index(new_links)).join(moves.filter(F.col("old_node").isNull()).select("link_id"), "link_id")
    last = F.max(F.struct("step_time", "iter", "written_at")).alias("_last")
    runs = saved.filter(F.col("kind") == "prior").groupBy("run_name", "kind").agg(last)
    # One row per run, and every run needs every added link.
    rows = added.select(F.col("node").alias("node_id"), "k", "theta").crossJoin(F.broadcast(runs))
    return rows.select("run_name", "kind", "_last.step_time", "_last.iter", "node_id", "k", "theta", "_last.written_at")


def move_to_new_map(obs: DataFrame, saved: DataFrame, old_links: DataFrame, new_links: DataFrame, out_dir: str) -> DataFrame:
    """Write observations and saved states under the indexes of ``new_links``.

    ``observations`` are filed by date and slice, ``states`` by run.  What refers to
    a link that is gone goes to ``removed_observations`` and ``removed_states``, as
    it was.  Invalid observations are in neither.  Returns the moved observations.
    """
    spark = obs.sparkSession
    moves = materialize(link_moves(old_links, new_links), "link_moves")
    n_old = moves.filter(F.col("old_node").isNotNull()).count()
    moved = materialize(moved_masks(valid_observations(obs, n_old), moves), "moved_masks")
    fits = F.col("new_nodes").isNotNull()
    write_partitioned(moved.filter(fits).withColumn("nodes", F.col("new_nodes")).select(*OBSERVATION_COLUMNS),
                      f"{out_dir}/observations", ["date", "slice"], ["time"])
    moved.filter(~fits).select(*OBSERVATION_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/removed_observations")

    columns = tables.SAVED_STATES.names
    nodes = moves.select(F.col("old_node").alias("node_id"), "new_node").dropna()
    kept = saved.join(nodes, "node_id").withColumn("node_id", F.col("new_node")).select(*columns)
    states = kept.unionByName(added_priors(saved, moves, new_links))
    write_partitioned(states, f"{out_dir}/states", ["run_name"], ["step_time", "node_id"])
    saved.join(nodes, "node_id", "left_anti").select(*columns).write.mode("overwrite").parquet(f"{out_dir}/removed_states")
    return read_back(spark, f"{out_dir}/observations", tables.SLICE_OBSERVATIONS).select(*OBSERVATION_COLUMNS)
