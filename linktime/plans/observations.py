"""Jobs that read, check, file, select and re-time stored observations."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timeslice as ts
from ..functions.hashing import content_uniform
from ..operators.windows import amplify_dates
from ..sources import tables
from ..sources.observations import OBSERVATION_COLUMNS, checked_observations, mask_size_between
from ..sources.sinks import fresh_dir, read_back, write_partitioned, write_table
from .common import n_links, observations

SLICE_PARTITIONS = ["feed", "nid", "net_type", "date", "slice"]
CHECKED_SCHEMA = T.StructType(list(tables.SLICE_OBSERVATIONS.fields) + [T.StructField("error", T.StringType())])


def check_observation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored rows with their first failing check (``error``)."""
    return checked_observations(tables.slice_observations(spark, base_dir), n_links(spark, base_dir))


def file_checked_observations(checked: DataFrame, out_dir: str) -> None:
    """Valid rows to ``out_dir/observations`` partitioned by slice key, the
    rest to ``out_dir/quarantine``."""
    good = checked.filter(F.col("error").isNull()).drop("error")
    write_partitioned(good, f"{out_dir}/observations", SLICE_PARTITIONS, ["time"])
    write_table(checked.filter(F.col("error").isNotNull()), f"{out_dir}/quarantine")


def read_filed_observations(spark: SparkSession, out_dir: str) -> DataFrame:
    good = read_back(spark, f"{out_dir}/observations", tables.SLICE_OBSERVATIONS).withColumn(
        "error", F.lit(None).cast("string"))
    bad = read_back(spark, f"{out_dir}/quarantine", CHECKED_SCHEMA)
    return good.select(*CHECKED_SCHEMA.names).unionByName(bad.select(*CHECKED_SCHEMA.names))


def ingest_observation_slices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check stored observation rows, file valid ones by slice and quarantine
    the rest; returns the filed and quarantined rows as written."""
    out_dir = out_dir or fresh_dir(spark, "ingest_observation_slices")
    checked = check_observation_rows(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    file_checked_observations(checked, out_dir)
    checked.unpersist()
    return read_filed_observations(spark, out_dir)


def load_observations_local(spark: SparkSession, base_dir: str, max_links: int = 6,
                            max_total: float = 600.0) -> DataFrame:
    """Observations of a learning run: at most ``max_links`` links and total
    time up to ``max_total`` seconds."""
    obs = observations(spark, base_dir)
    return obs.filter((F.size("nodes") <= max_links) & (F.col("total") <= max_total)).select(*OBSERVATION_COLUMNS)


def hash_sample(df: DataFrame, fraction: float, cols=None) -> DataFrame:
    """Keep a reproducible fraction of rows decided by a hash of their values."""
    cols = cols or df.columns
    return df.filter(content_uniform(*[F.col(c) for c in cols]) < F.lit(float(fraction)))


def load_observations_amplified(spark: SparkSession, base_dir: str, min_links: int = 2, max_links: int = 5,
                                fraction: float = 1.0, horizon: int = 20) -> DataFrame:
    """2-to-5-link observations, hash-sampled, each slice file amplified with
    the records of the next ``horizon - 1`` present dates moved onto its date."""
    obs = observations(spark, base_dir).filter(mask_size_between(min_links, max_links))
    if fraction < 1.0:
        obs = hash_sample(obs, fraction, OBSERVATION_COLUMNS)
    amp = amplify_dates(obs, ["feed", "nid", "net_type", "slice"], horizon=horizon)
    return amp.select("feed", "nid", "net_type", "date", "slice", "time", "source_date", "nodes", "weights", "total")


def redate_observations(spark: SparkSession, base_dir: str, source_date="2030-03-11",
                        target_date="2030-03-25") -> DataFrame:
    """Rows whose time falls on the source date, moved onto the target date
    with time of day and slice kept."""
    src, tgt = dt.date.fromisoformat(source_date), dt.date.fromisoformat(target_date)
    obs = tables.slice_observations(spark, base_dir)
    lo, hi = ts.ts_lit(f"{src.isoformat()} 00:00:00"), ts.ts_lit(f"{(src + dt.timedelta(days=1)).isoformat()} 00:00:00")
    day = obs.filter((F.col("time") >= lo) & (F.col("time") < hi))
    return (day.withColumn("time", ts.redate("time", ts.date_lit(tgt)))
            .withColumn("date", ts.date_lit(tgt))
            .select(*OBSERVATION_COLUMNS))


def shift_time(df: DataFrame, shift_s: float) -> DataFrame:
    """Shift event times by a signed interval and refile by the new time."""
    out = df.withColumn("time", ts.add_micros("time", int(round(shift_s * ts.MICROS))))
    return out.withColumn("date", F.to_date("time")).withColumn("slice", ts.slice_of_day("time"))


def shift_observation_time(spark: SparkSession, base_dir: str, shift_s: float = -86400.0) -> DataFrame:
    """All rows with time shifted by ``shift_s`` seconds and date/slice refiled."""
    return shift_time(tables.slice_observations(spark, base_dir), shift_s).select(*OBSERVATION_COLUMNS)


def observation_hash_sample(spark: SparkSession, base_dir: str, fraction: float = 0.25) -> DataFrame:
    """A reproducible pseudo-random fraction of the distinct stored rows."""
    obs = tables.slice_observations(spark, base_dir).distinct()
    return hash_sample(obs, fraction, OBSERVATION_COLUMNS).select(*OBSERVATION_COLUMNS)
