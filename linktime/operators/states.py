"""Operators over per-link state tables.

A state table holds (node, k, theta).  Learning writes only the links an
iteration changed, so full states are rebuilt by *folding* versions in time
order.  ``fold_versions`` does this without a grid of every node at every
step: each version knows the checkpoint index from which it holds and the
index where the next version of the same node takes over (a per-node window),
and is exploded over exactly that index range.  Output size is the size of the
answer, and the only windows are per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(old: DataFrame, new: DataFrame, key: str = "node_id") -> DataFrame:
    """new states over old ones: every key of either side, the new state when
    present, else the old; ``source`` = 'new' or 'old'."""
    o = old.select(key, F.struct("k", "theta").alias("_o"))
    n = new.select(key, F.struct("k", "theta").alias("_n"))
    j = o.join(n, key, "full_outer")
    return j.select(key,
                    F.coalesce("_n.k", "_o.k").alias("k"),
                    F.coalesce("_n.theta", "_o.theta").alias("theta"),
                    F.when(F.col("_n").isNotNull(), F.lit("new")).otherwise(F.lit("old")).alias("source"))


def overlay_existing(current: DataFrame, new: DataFrame, keys) -> DataFrame:
    """new states over current ones, restricted to keys already in current."""
    keys = list(keys)
    n = new.select(*keys, F.struct("k", "theta").alias("_n"))
    j = current.join(n, keys, "left")
    return (j.withColumn("k", F.coalesce("_n.k", "k"))
            .withColumn("theta", F.coalesce("_n.theta", "theta")).drop("_n"))


def checkpoint_index(points: DataFrame, group, order) -> DataFrame:
    """Number the distinct checkpoints of each group 0, 1, ... in ``order``.

    The table has one row per checkpoint (a step or a step and iteration), a
    size set by the length of the runs rather than by the data volume."""
    group, order = list(group), list(order)
    w = Window.partitionBy(*group).orderBy(*order)
    return points.select(*group, *order).distinct().withColumn("idx", (F.dense_rank().over(w) - 1).cast("int"))


def fold_versions(versions: DataFrame, checkpoints: DataFrame, group, node: str = "node_id",
                  value_cols=("k", "theta")) -> DataFrame:
    """State of every node at every checkpoint from its versions.

    ``versions``: group..., node, ``idx`` (first checkpoint it holds at),
    ``prio`` (order among versions at the same idx, later wins) and the value
    columns.  ``checkpoints``: group..., idx plus any descriptive columns.
    A version holds from its idx up to (not including) the idx of the node's
    next version, or through the last checkpoint of the group.
    """
    group = list(group)
    last = checkpoints.groupBy(*group).agg(F.max("idx").alias("_last"))
    w = Window.partitionBy(*group, node).orderBy("idx", "prio")
    v = (versions.join(last, group)
         .withColumn("_next", F.lead("idx").over(w))
         .withColumn("_to", F.coalesce(F.col("_next") - 1, F.col("_last")))
         .filter(F.col("_to") >= F.col("idx")))
    v = v.withColumn("_at", F.explode(F.sequence(F.col("idx"), F.col("_to"))))
    out = v.drop("idx", "_next", "_to", "_last", "prio").withColumnRenamed("_at", "idx")
    return out.join(checkpoints, group + ["idx"])
