"""Continuous conversion of delivered paths into slice observations.

Paths arrive in files of any order, some days after the trip, and a path may be
delivered more than once (an exact copy).  Each micro-batch converts its paths
with the batch conversion rules, files valid observations under
``observations/batch_id=N`` partitioned by slice and failing paths under
``quarantine/batch_id=N``.  A path id already filed by an earlier micro-batch is
skipped, however old it is, so late files lose nothing and copies, restarts and
replays add nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.paths import PREPARED_COLUMNS, PREPARED_SCHEMA, convert_paths
from ..sources import tables
from ..sources.sinks import fresh_dir
from .incremental import read_if_any

def convert_micro_batch(spark: SparkSession, base_dir: str, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    new = batch.dropDuplicates(["path_id"])
    for sub in ("observations", "quarantine"):
        filed = read_if_any(spark, f"{out_dir}/{sub}")
        if filed is not None:
            new = new.join(filed.filter(F.col("batch_id") < batch_id).select("path_id"), "path_id", "left_anti")
    conv = convert_paths(spark, base_dir, new)
    good = conv.filter(F.col("reason").isNull()).select(*PREPARED_COLUMNS)
    (good.repartition("slice").write.mode("overwrite").partitionBy("slice")
     .parquet(f"{out_dir}/observations/batch_id={batch_id}"))
    (conv.filter(F.col("reason").isNotNull()).select("path_id", "feed", "date", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))


def run_path_stream(spark: SparkSession, base_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    stream = tables.read_stream(spark, base_dir, "raw_paths", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        convert_micro_batch(spark, base_dir, batch, batch_id, out_dir)

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_path_conversion(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered paths converted into slice observations as they arrive;
    returns every observation filed so far."""
    out_dir = out_dir or fresh_dir(spark, "stream_path_conversion")
    run_path_stream(spark, base_dir, out_dir, f"{out_dir}/_checkpoint")
    return spark.read.schema(PREPARED_SCHEMA).parquet(f"{out_dir}/observations").select(*PREPARED_COLUMNS)
