"""Laws of jobs whose output is random or approximate, on the given tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from linktime.plans import links, observations, paths, scoring
from linktime.sources import tables


def test_hash_sample_bound_and_repeatability(spark, sf01):
    n = tables.slice_observations(spark, sf01).distinct().count()
    a = observations.observation_hash_sample(spark, sf01, 0.25)
    kept = a.count()
    assert abs(kept - 0.25 * n) <= 3 * math.sqrt(n * 0.25 * 0.75)
    b = observations.observation_hash_sample(spark, sf01, 0.25).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert observations.observation_hash_sample(spark, sf01, 1.0).count() == n
    assert observations.observation_hash_sample(spark, sf01, 0.0).count() == 0


def test_dense_index_order(spark, sf01):
    rows = links.link_dense_index(spark, sf01).orderBy("node").collect()
    assert [r.node for r in rows] == list(range(len(rows)))
    ids = [r.link_id for r in rows]
    assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))


def test_prepared_observations_are_valid(spark, sf001):
    prep = paths.prepare_slice_observations(spark, sf001)
    n = tables.road_links(spark, sf001).count()
    bad = prep.filter(~F.forall("nodes", lambda x: (x >= 0) & (x < n))
                      | ~F.forall("weights", lambda w: (w >= 0.1) & (w <= 1))
                      | (F.size("nodes") != F.size("weights")) | (F.col("total") <= 0))
    assert bad.count() == 0
    assert prep.select("path_id").distinct().count() == prep.count()


def test_trip_errors_have_no_statistics(spark, sf001):
    t = scoring.trip_error_stats(spark, sf001)
    assert t.filter(F.col("error").isNotNull() & F.col("tt_mean").isNotNull()).count() == 0
    ok = t.filter(F.col("error").isNull()).collect()
    for r in ok:
        assert 0.0 <= r.percentile <= 1.0 and r.tt_stddev > 0


def test_link_numbers_are_ranks_on_a_large_network(spark, tmp_path):
    """Numbers taken through a job that keeps only some columns still rank every link."""
    n = 400_000
    ids = spark.range(n).selectExpr("concat(abs(hash(id)) % 90000, ':', id) AS link_id")
    (ids.selectExpr("link_id", "108 AS nid", "'arterial' AS net_type", "100.0D AS length", "10.0D AS speed_limit",
                    "'' AS street_name", "1 AS lanes", "timestamp_ntz'2030-03-04 00:00:00' AS updated_at")
     .write.parquet(f"{tmp_path}/road_links.parquet"))
    got = links.link_prior_states(spark, str(tmp_path)).select("node", "link_id").toPandas()
    want = sorted(r.link_id for r in ids.collect())
    assert list(got.sort_values("node").link_id) == want
    assert sorted(got.node) == list(range(n))


def test_trips_of_all_tracks_are_scored(spark, sf001, tmp_path):
    """However many tracks come first; theirs are made up, of one piece and so without a trip."""
    for table in ("road_links", "saved_states"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf001}/{table}.parquet")
    pieces = spark.read.parquet(f"{sf001}/track_pieces.parquet")
    earlier = spark.range(20_000).crossJoin(pieces.limit(1)).withColumn("track_id", F.format_string("!%05d", "id"))
    pieces.unionByName(earlier.select(pieces.columns)).write.parquet(f"{tmp_path}/track_pieces.parquet")
    trips = scoring.track_segments(spark, sf001).count()
    assert trips > 0 and scoring.trip_error_stats(spark, str(tmp_path)).count() == trips
