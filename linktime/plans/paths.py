"""Jobs over delivered vehicle paths: quality, travel times, masks, filing.

Paths can be delivered more than once; a repeated delivery repeats the whole
row, so every job first keeps one row per ``path_id`` (a shuffle on path_id
with map-side dedupe).  A vehicle may own a large share of all paths, so
per-vehicle results are built from partial aggregates, never from per-vehicle
lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timeslice as ts
from ..operators.routes import (clip_mask, first_offset, last_offset, positive_lengths, resolve_links,
                                scaled_mask, scaled_mask_status)
from ..sources import tables
from ..sources.sinks import fresh_dir, read_back, write_partitioned, write_table
from .common import indexed_links

LONG_TRIP_S = 600.0
LATE_AFTER_S = 3600.0


def distinct_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.raw_paths(spark, base_dir).dropDuplicates(["path_id"])


def travel_seconds(start: str = "start_time", end: str = "end_time"):
    return ts.seconds_between(start, end)


def path_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travel time, start slice and a status per delivered path."""
    p = distinct_paths(spark, base_dir).select("path_id", "start_time", "end_time")
    tt = travel_seconds()
    return p.select("path_id", "start_time", tt.alias("travel_time"),
                    ts.slice_of_day("start_time").alias("start_slice"),
                    F.when(F.col("end_time").isNull(), "missing_end")
                    .when(tt <= 0, "non_positive").when(tt > LONG_TRIP_S, "long").otherwise("ok").alias("status"))


def path_delivery_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and start day: repeats, late arrivals, bad durations, ambiguous
    and empty routes."""
    raw = tables.raw_paths(spark, base_dir).withColumn("date", F.to_date("start_time"))
    rows = raw.groupBy("feed", "date").agg(F.count(F.lit(1)).alias("n_rows"))
    p = raw.dropDuplicates(["path_id"])
    ref = F.coalesce("end_time", "start_time")
    delay = ts.seconds_between(ref, F.col("received_at"))
    n_routes = F.coalesce(F.size("routes"), F.lit(0))
    flags = p.select(
        "feed", "date",
        (delay > LATE_AFTER_S).cast("int").alias("late"),
        F.col("end_time").isNull().cast("int").alias("missing_end"),
        (F.col("end_time") <= F.col("start_time")).cast("int").alias("negative"),
        (n_routes > 1).cast("int").alias("ambiguous"),
        (n_routes == 0).cast("int").alias("no_route"),
        delay.alias("delay"))
    per = flags.groupBy("feed", "date").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.sum("late").cast("bigint").alias("n_late"),
        F.sum("missing_end").cast("bigint").alias("n_missing_end"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("bigint").alias("n_negative"),
        F.sum("ambiguous").cast("bigint").alias("n_ambiguous"),
        F.sum("no_route").cast("bigint").alias("n_no_route"),
        F.max("delay").alias("max_delay_s"))
    return (rows.join(per, ["feed", "date"])
            .select("feed", "date", "n_rows", "n_paths", (F.col("n_rows") - F.col("n_paths")).alias("n_repeats"),
                    "n_late", "n_missing_end", "n_negative", "n_ambiguous", "n_no_route", "max_delay_s"))


def link_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return indexed_links(spark, base_dir).select("link_id", "node", "length")


def path_first_route_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths read as simple observations over their first candidate route."""
    p = (distinct_paths(spark, base_dir)
         .filter(F.col("end_time").isNotNull() & (F.coalesce(F.size("routes"), F.lit(0)) >= 1))
         .withColumn("_links", F.col("routes")[0]["links"]))
    r = resolve_links(p, ["path_id"], "_links", link_dim(spark, base_dir))
    ok = F.col("all_known")
    return r.select("path_id", F.col("start_time").alias("time"),
                    F.when(ok, F.col("link_nodes")).alias("nodes"),
                    F.when(ok, F.transform("link_nodes", lambda _x: F.lit(1.0))).alias("weights"),
                    travel_seconds().alias("total"),
                    F.when(~ok, F.lit("unknown_link")).alias("error"))


def single_route_masks(spark: SparkSession, base_dir: str, paths: DataFrame | None = None) -> DataFrame:
    """Distinct paths with the scaled mask of their single route.

    Adds ``links``, ``spots``, ``o1``, ``o2``, ``mask`` (nodes, weights,
    short_single), ``status`` and ``spots_on_ends``.
    """
    p = paths if paths is not None else distinct_paths(spark, base_dir)
    one = F.coalesce(F.size("routes"), F.lit(0)) == 1
    p = (p.withColumn("_one", one & (F.coalesce(F.size(F.col("routes")[0]["links"]), F.lit(0)) > 0))
         .withColumn("links", F.when(F.col("_one"), F.col("routes")[0]["links"]))
         .withColumn("spots", F.when(F.col("_one"), F.col("routes")[0]["spots"])))
    r = resolve_links(p, ["path_id"], "links", link_dim(spark, base_dir))
    return with_scaled_mask(r, F.col("_one"))


def with_scaled_mask(r: DataFrame, has_route) -> DataFrame:
    o1, o2 = first_offset(F.col("spots")), last_offset(F.col("spots"))
    known = F.col("all_known") & positive_lengths(F.col("link_lengths"))
    r = (r.withColumn("o1", o1).withColumn("o2", o2)
         .withColumn("_known_pos", known))
    mask = F.when(has_route & F.col("_known_pos") & F.col("o1").isNotNull() & F.col("o2").isNotNull(),
                  scaled_mask(F.col("links"), F.col("link_nodes"), F.col("link_lengths"), F.col("o1"), F.col("o2")))
    r = r.withColumn("mask", mask)
    status = scaled_mask_status(has_route, F.col("_known_pos"), F.col("o1"), F.col("o2"), F.col("mask"))
    on_ends = ((F.try_element_at("spots", F.lit(1))["link_id"] == F.try_element_at("links", F.lit(1)))
               & (F.try_element_at("spots", F.lit(-1))["link_id"] == F.try_element_at("links", F.lit(-1))))
    return r.withColumn("status", status).withColumn("spots_on_ends", F.coalesce(on_ends, F.lit(False)))


def route_scaled_masks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each path's single route as a weighted link mask, with a status."""
    r = single_route_masks(spark, base_dir)
    ok = F.col("status") == "ok"
    return r.select("path_id", F.when(ok, F.col("mask.nodes")).alias("nodes"),
                    F.when(ok, F.col("mask.weights")).alias("weights"), "status")


def route_clip_masks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted masks by clipping partly travelled end links."""
    p = distinct_paths(spark, base_dir)
    one = F.coalesce(F.size("routes"), F.lit(0)) == 1
    p = (p.withColumn("_one", one)
         .withColumn("links", F.when(one, F.col("routes")[0]["links"]))
         .withColumn("spots", F.when(one, F.col("routes")[0]["spots"])))
    r = resolve_links(p, ["path_id"], "links", link_dim(spark, base_dir))
    o1, o2 = first_offset(F.col("spots")), last_offset(F.col("spots"))
    valid = (F.col("_one") & (F.coalesce(F.size("links"), F.lit(0)) > 0) & F.col("all_known")
             & o1.isNotNull() & o2.isNotNull())
    mask = clip_mask(F.col("link_nodes"), F.col("link_lengths"), o1, o2)
    r = r.withColumn("_valid", valid).withColumn("_mask", F.when(F.col("_valid"), mask))
    status = F.when(~F.col("_valid"), "invalid").when(F.col("_mask").isNull(), "rejected").otherwise("ok")
    return r.select("path_id", F.col("_mask").alias("nodes"),
                    F.transform("_mask", lambda _x: F.lit(1.0)).alias("weights"), status.alias("status"))


def path_slice_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convertible paths as timed observation records with their slice, and
    the number of converted paths filed in the same (feed, date, slice)."""
    r = single_route_masks(spark, base_dir).filter((F.col("status") == "ok") & F.col("end_time").isNotNull())
    rec = r.select("path_id", "feed", F.to_date("start_time").alias("date"),
                   ts.slice_of_day("start_time").alias("slice"), F.col("start_time").alias("time"),
                   F.col("mask.nodes").alias("nodes"), F.col("mask.weights").alias("weights"),
                   travel_seconds().alias("total"))
    per = rec.groupBy("feed", "date", "slice").agg(F.count(F.lit(1)).alias("n_in_slice"))
    return rec.join(per, ["feed", "date", "slice"]).select(
        "path_id", "feed", "date", "slice", "time", "nodes", "weights", "total", "n_in_slice")


PREPARED_COLUMNS = ["path_id", "feed", "nid", "net_type", "date", "slice", "time", "nodes", "weights", "total"]
PREPARED_SCHEMA = T.StructType([
    T.StructField("path_id", T.LongType()), T.StructField("time", T.TimestampNTZType()),
    T.StructField("nodes", T.ArrayType(T.LongType())), T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("total", T.DoubleType()),
    T.StructField("feed", T.StringType()), T.StructField("nid", T.IntegerType()),
    T.StructField("net_type", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("slice", T.IntegerType()),
])


def convert_paths(spark: SparkSession, base_dir: str, paths: DataFrame) -> DataFrame:
    """Distinct paths with ``reason`` (null when the path converts) and the
    observation columns.  A path converts when it has an end after its start,
    exactly one route whose links are all known with positive length, spots
    on the first and last link with offsets, and a non-empty scaled mask."""
    r = single_route_masks(spark, base_dir, paths)
    reason = (F.when(F.col("end_time").isNull(), "missing_end")
              .when(F.col("end_time") <= F.col("start_time"), "non_positive_time")
              .when(F.col("status") == "no_single_route", "no_single_route")
              .when(F.col("status") == "unknown_link", "unknown_link")
              .when(~F.col("spots_on_ends"), "spot_off_route")
              .when(F.col("status") != "ok", F.col("status")))
    return r.select("path_id", "feed", "nid", "net_type", F.to_date("start_time").alias("date"),
                    ts.slice_of_day("start_time").alias("slice"), F.col("start_time").alias("time"),
                    F.col("mask.nodes").alias("nodes"), F.col("mask.weights").alias("weights"),
                    travel_seconds().alias("total"), reason.alias("reason"))


def prepare_slice_observations(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               folders: Sequence[str] = ("feed", "nid", "net_type", "date", "slice")) -> DataFrame:
    """Convert delivered paths into weighted link observations filed by feed,
    network, date and slice; failing paths go to a quarantine table with a
    reason, and a report counts input, output and rejected paths per feed and
    date.  Returns the filed observations as written.

    With fewer ``folders``, rows are sorted by slice within them, which saves
    thousands of small files."""
    out_dir = out_dir or fresh_dir(spark, "prepare_slice_observations")
    raw = tables.raw_paths(spark, base_dir)
    # The conversion feeds three outputs; keep it once (spilling to disk)
    # instead of recomputing the joins and explodes for each.
    conv = convert_paths(spark, base_dir, raw.dropDuplicates(["path_id"])).persist(StorageLevel.MEMORY_AND_DISK)
    good = conv.filter(F.col("reason").isNull()).select(*PREPARED_COLUMNS)
    write_partitioned(good, f"{out_dir}/observations", folders,
                      [c for c in ("slice", "time") if c not in folders])
    write_table(conv.filter(F.col("reason").isNotNull()).select("path_id", "feed", "date", "reason"),
                f"{out_dir}/quarantine")
    report = (raw.groupBy("feed", F.to_date("start_time").alias("date")).agg(F.count(F.lit(1)).alias("n_input"))
              .join(conv.groupBy("feed", "date").agg(
                  F.count(F.lit(1)).alias("n_paths"),
                  F.sum(F.col("reason").isNull().cast("int")).cast("bigint").alias("n_output"),
                  F.sum(F.col("reason").isNotNull().cast("int")).cast("bigint").alias("n_rejected")),
                  ["feed", "date"], "full_outer"))
    write_table(report, f"{out_dir}/report")
    conv.unpersist()
    return read_back(spark, f"{out_dir}/observations", PREPARED_SCHEMA).select(*PREPARED_COLUMNS)


def first_route_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """(path_id, vehicle_id, start_time, link_id) once per distinct link of
    the first route of every distinct path with a route."""
    p = distinct_paths(spark, base_dir).filter(F.coalesce(F.size("routes"), F.lit(0)) >= 1)
    return p.select("path_id", "vehicle_id", "start_time",
                    F.explode(F.array_distinct(F.col("routes")[0]["links"])).alias("link_id"))


def link_slice_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per link and hour of day: distinct paths, distinct vehicles and the
    share of the busiest vehicle."""
    pl = first_route_links(spark, base_dir).withColumn("hour", F.hour("start_time"))
    per_vehicle = pl.groupBy("link_id", "hour", "vehicle_id").agg(F.count(F.lit(1)).alias("_c"))
    agg = per_vehicle.groupBy("link_id", "hour").agg(
        F.sum("_c").cast("bigint").alias("n_paths"), F.count(F.lit(1)).alias("n_vehicles"),
        F.max("_c").alias("_top"))
    known = tables.road_links(spark, base_dir).select("link_id", F.lit(True).alias("known"))
    return (agg.join(known, "link_id", "left")
            .select("link_id", F.col("hour").cast("int"), F.coalesce("known", F.lit(False)).alias("known"),
                    "n_paths", "n_vehicles", (F.col("_top") / F.col("n_paths")).alias("top_vehicle_share")))


def link_daily_vehicles_approx(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Per link and day: exact distinct paths and an HLL sketch estimate of
    distinct vehicles (exact for small counts, a few percent above)."""
    pl = first_route_links(spark, base_dir).withColumn("day", F.to_date("start_time"))
    agg = pl.groupBy("link_id", "day").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.hll_sketch_agg("vehicle_id", lg_k).alias("_sk"))
    return agg.select("link_id", "day", "n_paths", F.hll_sketch_estimate("_sk").alias("vehicles"))


def vehicle_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle and day: paths, travel time, tracks and share of the day."""
    p = distinct_paths(spark, base_dir).withColumn("day", F.to_date("start_time"))
    tt = travel_seconds()
    paths = p.groupBy("vehicle_id", "day").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.coalesce(F.sum(F.when(F.col("end_time") > F.col("start_time"), tt)), F.lit(0.0)).alias("travel_s"))
    day_paths = p.groupBy("day").agg(F.count(F.lit(1)).alias("_day_paths"))
    pieces = tables.track_pieces(spark, base_dir).select("vehicle_id", "track_id", F.to_date("time").alias("day"))
    tracks = pieces.distinct().groupBy("vehicle_id", "day").agg(F.count(F.lit(1)).alias("n_tracks"))
    j = paths.join(tracks, ["vehicle_id", "day"], "full_outer").join(day_paths, "day", "left")
    n_paths = F.coalesce("n_paths", F.lit(0)).cast("bigint")
    return j.select("vehicle_id", "day", n_paths.alias("n_paths"),
                    F.coalesce("travel_s", F.lit(0.0)).alias("travel_s"),
                    F.coalesce("n_tracks", F.lit(0)).cast("bigint").alias("n_tracks"),
                    F.when(n_paths > 0, n_paths / F.col("_day_paths")).otherwise(F.lit(0.0)).alias("share_of_day"))


def link_turn_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which link vehicles take next after each link, as shares of its turns.

    Turns come from paths with exactly one route.  ``ll_gain`` is the
    log-likelihood of a link's turns under these shares minus that under an
    even choice among the links that follow it.
    """
    links = (distinct_paths(spark, base_dir).filter(F.size("routes") == 1)
             .select(F.col("routes")[0]["links"].alias("links")).filter(F.size("links") > 1))
    rest = F.size("links") - 1
    pairs = F.arrays_zip(F.slice("links", F.lit(1), rest).alias("from_link"), F.slice("links", F.lit(2), rest).alias("to_link"))
    turns = (links.select(F.inline(pairs)).toDF("from_link", "to_link").dropna()
             .groupBy("from_link", "to_link").agg(F.count(F.lit(1)).alias("n")))
    # Turns are counted by now, so a link has one row per link that follows it.
    of_link = Window.partitionBy("from_link")
    shares = turns.withColumn("share", F.col("n") / F.sum("n").over(of_link))
    return (shares.withColumn("_even", F.count(F.lit(1)).over(of_link))
            .withColumn("ll_gain", F.sum(F.col("n") * F.log(F.col("share") * F.col("_even"))).over(of_link))
            .select("from_link", "to_link", "n", "share", "ll_gain"))
