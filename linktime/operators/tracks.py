"""Cut vehicle tracks into trips whose duration falls in a band.

The cut is greedy and sequential along a track: a trip starts at a piece and
closes at the first later piece at least ``lo`` seconds after it; it is kept
when that elapsed time is at most ``hi``, and the next trip starts at the
closing piece.  A track is short (a few hundred pieces at most), so each track
is gathered into one time-sorted array and folded with array functions; tracks
are independent, so the work spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeslice import MICROS

# Duration bands (seconds, inclusive) used to score trips of different lengths.
BANDS = ((50, 70), (230, 250), (650, 670), (1250, 1270))

_SEG = T.ArrayType(T.StructType([T.StructField("s", T.IntegerType()), T.StructField("c", T.IntegerType())]))


def band_label(lo: int, hi: int) -> str:
    return f"{lo}-{hi}"


def track_arrays(pieces: DataFrame) -> DataFrame:
    """(track_id, vehicle_id, p) with p the time-sorted pieces of the track."""
    return pieces.groupBy("track_id").agg(
        F.min("vehicle_id").alias("vehicle_id"),
        F.array_sort(F.collect_list(F.struct("time", "route"))).alias("p"))


def cut_segments(tracks: DataFrame, bands=BANDS) -> DataFrame:
    """One row per emitted trip: band, track_id, start_time, end_time,
    n_pieces, links, spots (routes of the pieces after the start piece through
    the closing piece, concatenated)."""
    band_arr = F.array(*[F.struct(F.lit(band_label(lo, hi)).alias("band"),
                                  F.lit(int(lo * MICROS)).alias("lo"), F.lit(int(hi * MICROS)).alias("hi"))
                         for lo, hi in bands])
    t = tracks.withColumn("b", F.explode(band_arr))
    n = F.size("p")
    init = F.struct(F.lit(0).alias("s"), F.array().cast(_SEG).alias("segs"))

    def fold(acc, i):
        start = F.try_element_at("p", acc["s"] + 1)["time"]
        here = F.try_element_at("p", i + 1)["time"]
        gap = F.timestamp_diff("MICROSECOND", start, here)
        close = gap >= F.col("b.lo")
        seg = F.array(F.struct(acc["s"].alias("s"), i.alias("c")))
        segs = F.when(close & (gap <= F.col("b.hi")), F.concat(acc["segs"], seg)).otherwise(acc["segs"])
        return F.struct(F.when(close, i).otherwise(acc["s"]).alias("s"), segs.alias("segs"))

    cuts = t.withColumn("_cut", F.aggregate(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), init, fold))
    seg = cuts.select("track_id", "vehicle_id", F.col("b.band").alias("band"), "p",
                      F.explode("_cut.segs").alias("g"))
    part = F.slice("p", F.col("g.s") + 2, F.col("g.c") - F.col("g.s"))
    return seg.select(
        "band", "track_id", "vehicle_id",
        F.element_at("p", F.col("g.s") + 1)["time"].alias("start_time"),
        F.element_at("p", F.col("g.c") + 1)["time"].alias("end_time"),
        (F.col("g.c") - F.col("g.s")).cast("int").alias("n_pieces"),
        F.flatten(F.transform(part, lambda x: x["route"]["links"])).alias("links"),
        F.flatten(F.transform(part, lambda x: x["route"]["spots"])).alias("spots"))
