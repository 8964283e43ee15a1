"""Writers for job outputs and the shared work folder.

Job outputs go to an explicit folder when one is given.  Otherwise they go to
a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach; a machine-local
temporary folder would not survive the loss of that machine.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Without ``spark.checkpoint.dir`` a folder in the session's warehouse is
    used, which a cluster shares as well.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/linktime/{name}/{uuid.uuid4().hex}"


def write_partitioned(df: DataFrame, path: str, partition_cols, sort_cols=None) -> None:
    """Write parquet partitioned by ``partition_cols``; a rerun replaces only
    the partitions it writes (dynamic partition overwrite)."""
    # Range partitioning on the folder key (then the sort columns) gives each
    # writer a contiguous run of folders, so most folders get one file, and a
    # folder holding a large share of the rows is split over several writers
    # by its sort columns instead of landing in one task.  The writer count is
    # explicit so that adaptive execution does not merge all writers into one
    # task that would create every folder in turn.  The input is kept (with
    # spill to disk) while written, because the range bounds are sampled from
    # it in a separate pass.
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    keys = [*partition_cols, *(sort_cols or [])]
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    w = kept.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    (w.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    kept.unpersist()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps neither recompute it nor depend on the executors that made it,
    and Spark knows its true size when it chooses a join.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)
