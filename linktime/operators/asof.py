"""As-of matching: the latest right-side time at or before each left time.

Spark has no as-of join, and a range predicate is planned as a nested loop.
Here both sides are cut into time buckets (an hour by default).  A left row
looks for candidates only in its own bucket (an equi-join on the bucket, with
a small fan-out: the right times of one bucket), and otherwise takes the
latest right time of any earlier bucket, read from a per-group table with one
row per bucket.  Only that small bucket table uses an ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeslice import MICROS, floor_div, micros_between, ts_lit

_EPOCH = "1970-01-01 00:00:00"


def _bucket(col: str, bucket_s: float):
    return floor_div(micros_between(ts_lit(_EPOCH), F.col(col)), int(bucket_s * MICROS))


def asof_latest(spark: SparkSession, left: DataFrame, right: DataFrame, key, by, left_time: str,
                right_time: str, out: str = "match_time", bucket_s: float = 3600.0) -> DataFrame:
    """Every left row paired with every ``by`` group of ``right``, with
    ``out`` = the largest right time <= the left time in that group (null if
    none).  ``key`` must identify left rows."""
    key, by = list(key), list(by)
    r = (right.select(*by, F.col(right_time).alias("_rt")).distinct()
         .withColumn("_b", _bucket("_rt", bucket_s)))
    # Left times beyond the first and last right time share one bucket each, so
    # a wrong date among them makes no long row of empty buckets.
    first, last = r.agg(F.min("_b"), F.max("_b")).first()
    if first is None:
        return left.limit(0).select(*left.columns, *[F.lit(None).alias(c) for c in by],
                                             F.lit(None).cast("timestamp_ntz").alias(out))
    lt = left.withColumn("_b", F.greatest(F.least(_bucket(left_time, bucket_s), F.lit(last + 1)), F.lit(first - 1)))
    grid = r.select(*by).distinct().withColumn("_b", F.explode(F.sequence(F.lit(first - 1), F.lit(last + 1))))
    bmax = r.groupBy(*by, "_b").agg(F.max("_rt").alias("_bmax"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prev = grid.join(bmax, by + ["_b"], "left").select(*by, "_b", F.max("_bmax").over(w).alias("_prev"))
    pairs = lt.join(prev, "_b")
    inb = (pairs.select(*key, *by, "_b", left_time).join(r, by + ["_b"])
           .filter(F.col("_rt") <= F.col(left_time))
           .groupBy(*key, *by).agg(F.max("_rt").alias("_in")))
    return (pairs.join(inb, key + by, "left")
            .withColumn(out, F.coalesce("_in", "_prev"))
            .drop("_b", "_prev", "_in"))
