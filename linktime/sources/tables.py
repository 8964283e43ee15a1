"""Readers for the five input tables, always with an explicit schema.

Reading with a fixed schema skips inference, pins the types (zone-less
timestamps, BIGINT link indexes) and lets Parquet push filters and prune
columns.  ``base_dir`` is any folder (local, HDFS, object store) holding
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

SPOT = T.StructType([
    T.StructField("link_id", T.StringType()),
    T.StructField("offset", T.DoubleType()),
])

ROUTE = T.StructType([
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("spots", T.ArrayType(SPOT)),
])

ROAD_LINKS = T.StructType([
    T.StructField("link_id", T.StringType()),
    T.StructField("nid", T.IntegerType()),
    T.StructField("net_type", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("speed_limit", T.DoubleType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("lanes", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

RAW_PATHS = T.StructType([
    T.StructField("path_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("nid", T.IntegerType()),
    T.StructField("net_type", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("routes", T.ArrayType(ROUTE)),
    T.StructField("received_at", T.TimestampNTZType()),
])

SLICE_OBSERVATIONS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("nid", T.IntegerType()),
    T.StructField("net_type", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("slice", T.IntegerType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("nodes", T.ArrayType(T.LongType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("total", T.DoubleType()),
])

TRACK_PIECES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("route", ROUTE),
])

SAVED_STATES = T.StructType([
    T.StructField("run_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("step_time", T.TimestampNTZType()),
    T.StructField("iter", T.IntegerType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "road_links": ROAD_LINKS,
    "raw_paths": RAW_PATHS,
    "slice_observations": SLICE_OBSERVATIONS,
    "track_pieces": TRACK_PIECES,
    "saved_states": SAVED_STATES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table: ``<name>.parquet`` and
    ``<name>*.parquet`` (later deliveries) under ``base_dir``, each a file or a
    folder of files, are picked up as they land, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(base_dir, f"{name}*"))


def road_links(spark, base_dir):
    return read_table(spark, base_dir, "road_links")


def raw_paths(spark, base_dir):
    return read_table(spark, base_dir, "raw_paths")


def slice_observations(spark, base_dir):
    return read_table(spark, base_dir, "slice_observations")


def track_pieces(spark, base_dir):
    return read_table(spark, base_dir, "track_pieces")


def saved_states(spark, base_dir):
    return read_table(spark, base_dir, "saved_states")
