"""Held-out trip scoring: track segments, as-of state matching, error stats.

Vehicle tracks are cut into trips of four duration bands; each trip's route
becomes a weighted mask, is matched to the latest saved state time of a run at
or before its start (within three hours), and is scored against the full link
states in force then: predicted mean and spread, log density and percentile of
the observed duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timeslice as ts
from ..operators.asof import asof_latest
from ..operators.masks import mask_states, weighted_mean_sum, weighted_var_sum
from ..operators.routes import first_offset, last_offset, positive_lengths, resolve_links, scaled_mask, scaled_mask_status
from ..operators.routetime import score_route_times
from ..operators.tracks import cut_segments, track_arrays
from ..sources import tables
from ..sources.sinks import fresh_dir, read_back, write_partitioned
from .common import indexed_links
from .states import DEFAULT_RUN, full_states_by_step, run_states

FIRST_TRACKS = 20_000
MAX_GAP_S = 10800.0
SEGMENT_KEY = ["band", "track_id", "start_time"]


def distinct_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (track_id, time): repeated pieces are exact copies."""
    return tables.track_pieces(spark, base_dir).dropDuplicates(["track_id", "time"])


def track_segments_df(spark: SparkSession, base_dir: str) -> DataFrame:
    return cut_segments(track_arrays(distinct_pieces(spark, base_dir)))


def track_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips of each duration band cut from every vehicle track."""
    return track_segments_df(spark, base_dir).select(
        "band", "track_id", "start_time", "end_time", "n_pieces", "links", "spots")


def first_track_ids(spark: SparkSession, base_dir: str, n: int = FIRST_TRACKS) -> DataFrame:
    """The first n track ids in string order (the limit is the job's purpose;
    Spark keeps a top-n per partition before merging)."""
    return tables.track_pieces(spark, base_dir).select("track_id").distinct().orderBy("track_id").limit(n)


def first_tracks(spark: SparkSession, base_dir: str, n: int = FIRST_TRACKS) -> DataFrame:
    """The first tracks to score with piece counts and time span."""
    ids = first_track_ids(spark, base_dir, n)
    p = distinct_pieces(spark, base_dir).join(ids, "track_id", "left_semi")
    agg = p.groupBy("track_id").agg(F.min("vehicle_id").alias("vehicle_id"), F.count(F.lit(1)).alias("n_pieces"),
                                    F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return agg.withColumn("duration_s", ts.seconds_between("first_time", "last_time"))


def masks_of_segments(segments: DataFrame, links: DataFrame) -> DataFrame:
    """Segments with the weighted mask of their route and its status.

    ``segments``: SEGMENT_KEY, end_time, links, spots; ``links``: link_id, node, length.
    A segment without links has an empty mask.
    """
    r = resolve_links(segments, SEGMENT_KEY, "links", links)
    known = F.col("all_known") & positive_lengths(F.col("link_lengths"))
    o1, o2 = first_offset(F.col("spots")), last_offset(F.col("spots"))
    r = r.withColumn("_known", known).withColumn(
        "mask", F.when(F.col("_known"), scaled_mask(F.col("links"), F.col("link_nodes"), F.col("link_lengths"), o1, o2)))
    status = (F.when(F.coalesce(F.size("links"), F.lit(0)) <= 0, "empty_mask")
              .otherwise(scaled_mask_status(F.lit(True), F.col("_known"), o1, o2, F.col("mask"))))
    ok = status == "ok"
    return r.select(*SEGMENT_KEY, "end_time", F.when(ok, F.col("mask.nodes")).alias("nodes"),
                    F.when(ok, F.col("mask.weights")).alias("weights"),
                    ts.seconds_between("start_time", "end_time").alias("tt_obs"), status.alias("status"))


def segment_masks_df(spark: SparkSession, base_dir: str) -> DataFrame:
    links = indexed_links(spark, base_dir).select("link_id", "node", "length")
    return masks_of_segments(track_segments_df(spark, base_dir), links)


def segment_masks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip's concatenated route as a weighted link mask."""
    return segment_masks_df(spark, base_dir).select(*SEGMENT_KEY, "nodes", "weights", "tt_obs", "status")


def state_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.saved_states(spark, base_dir).select("run_name", F.col("step_time").alias("state_time"))


def match_states(spark: SparkSession, base_dir: str, trips: DataFrame) -> DataFrame:
    """Trips x runs with the latest state time at or before the trip start."""
    m = asof_latest(spark, trips, state_times(spark, base_dir), SEGMENT_KEY, ["run_name"], "start_time",
                    "state_time", out="state_time")
    gap = ts.seconds_between("state_time", "start_time")
    return (m.withColumn("gap_s", gap)
            .withColumn("asof_error", F.when(F.col("state_time").isNull(), "no_state")
                        .when(F.col("gap_s") > MAX_GAP_S, "stale_state")))


def trip_state_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip matched to every run's latest saved state time at or before
    its start, within three hours, with the reason when it fails."""
    trips = track_segments_df(spark, base_dir).select(*SEGMENT_KEY)
    m = match_states(spark, base_dir, trips)
    return m.select("run_name", *SEGMENT_KEY, "state_time", "gap_s", F.col("asof_error").alias("error"))


def trip_error_stats_df(spark: SparkSession, base_dir: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    masks = segment_masks_df(spark, base_dir)
    matched = match_states(spark, base_dir, masks.select(*SEGMENT_KEY)).filter(F.col("run_name") == run_name)
    trips = masks.join(matched.select(*SEGMENT_KEY, "state_time", "asof_error"), SEGMENT_KEY, "left")
    st = run_states(spark, base_dir, run_name)
    full = full_states_by_step(st).select(F.col("step_time").alias("state_time"), F.col("node_id").alias("node"),
                                          "k", "theta")
    prior = st.filter(F.col("kind") == "prior").select(F.col("step_time").alias("state_time"),
                                                       F.col("node_id").alias("node"), "k", "theta")
    states = full.unionByName(prior.join(full.select("state_time").distinct(), "state_time", "left_anti"))
    usable = trips.filter((F.col("status") == "ok") & F.col("asof_error").isNull())
    ms = mask_states(usable, states, keys=["state_time"])
    j = trips.join(ms, ["state_time", "nodes"], "left")
    error = (F.when(F.col("status") != "ok", F.col("status")).when(F.col("asof_error").isNotNull(), F.col("asof_error"))
             .when(F.coalesce(F.col("missing"), F.lit(True)), F.lit("missing_state")))
    j = j.withColumn("error", error)
    ok = F.col("error").isNull()
    j = j.withColumn("ks", F.when(ok, F.col("ks"))).withColumn("thetas", F.when(ok, F.col("thetas")))
    scored = score_route_times(j.select(*SEGMENT_KEY, "end_time", "tt_obs", "nodes", "weights", "ks", "thetas", "error"),
                               value_col="tt_obs")
    return scored.select(*SEGMENT_KEY, "end_time", "tt_obs",
                         F.when(ok, weighted_mean_sum()).alias("tt_mean"),
                         F.when(ok, F.sqrt(weighted_var_sum())).alias("tt_stddev"),
                         F.when(ok, F.col("log_pdf")).alias("log_pdf"),
                         F.when(ok, F.col("percentile")).alias("percentile"), "error")


def trip_error_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip of every track scored against the state in force at its
    start."""
    return trip_error_stats_df(spark, base_dir)


def band_summary(stats: DataFrame) -> DataFrame:
    ok = F.col("error").isNull()
    cov = (F.col("percentile") >= 0.05) & (F.col("percentile") <= 0.95)
    return stats.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(ok.cast("int")).cast("bigint").alias("n_scored"),
        F.sum((~ok).cast("int")).cast("bigint").alias("n_errors"),
        F.avg(F.when(ok, F.abs(F.col("tt_mean") - F.col("tt_obs")))).alias("mae"),
        F.avg(F.when(ok, F.col("tt_mean") - F.col("tt_obs"))).alias("bias"),
        F.avg(F.when(ok, F.col("log_pdf"))).alias("mean_log_pdf"),
        F.avg(F.when(ok, cov.cast("double"))).alias("coverage_90"))


def band_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per duration band: trips scored or failed, mean absolute error, bias,
    mean log density and 90 % interval coverage."""
    return band_summary(trip_error_stats_df(spark, base_dir))


SCORED_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()), T.StructField("tt_obs", T.DoubleType()),
    T.StructField("tt_mean", T.DoubleType()), T.StructField("tt_stddev", T.DoubleType()),
    T.StructField("log_pdf", T.DoubleType()), T.StructField("percentile", T.DoubleType()),
    T.StructField("error", T.StringType()), T.StructField("band", T.StringType()),
])


def score_track_bands(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score held-out trips and write one result set per duration band;
    returns the results as written."""
    out_dir = out_dir or fresh_dir(spark, "score_track_bands")
    write_partitioned(trip_error_stats_df(spark, base_dir), out_dir, ["band"], ["track_id", "start_time"])
    return read_back(spark, out_dir, SCORED_SCHEMA).select(
        "band", "track_id", "start_time", "end_time", "tt_obs", "tt_mean", "tt_stddev", "log_pdf", "percentile", "error")
