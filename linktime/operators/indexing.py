"""Dense 0-based numbering of a table by an ordering key, without a single task.

A plain ``row_number() OVER (ORDER BY key)`` moves every row into one task.
Here the table is range-partitioned by the key, rows are numbered inside each
partition, and each partition's offset is the number of rows in earlier
partitions.  The partition of a row is stored before anything is counted:
range bounds are sampled anew by every exchange, so numbers and offsets must
come from one and the same partitioning.  The offsets table has one row per
partition, so broadcasting it has a fixed size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize


def dense_index(df: DataFrame, key: str, out: str = "node") -> DataFrame:
    """Add ``out`` = number of rows whose ``key`` is smaller (keys unique).

    Strings compare in plain code-point order (Spark's binary string order).
    """
    ranged = materialize(df.repartitionByRange(key).withColumn("_pid", F.spark_partition_id()), "dense_index")
    numbered = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(key)) - F.lit(1))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_off")
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_pid", "_rn", "_off"))
