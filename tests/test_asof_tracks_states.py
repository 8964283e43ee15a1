"""As-of matching, track cutting and state folding against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from linktime.operators.asof import asof_latest
from linktime.operators.states import checkpoint_index, fold_versions
from linktime.operators.tracks import band_label, cut_segments, track_arrays

BASE = dt.datetime(2030, 3, 25, 0, 0)


def test_asof_against_brute_force(spark):
    rng = random.Random(3)
    states = [("r1", BASE + dt.timedelta(minutes=20 * i)) for i in range(30)]
    states += [("r2", BASE + dt.timedelta(hours=9, minutes=5))]
    trips = [(i, BASE + dt.timedelta(seconds=rng.uniform(-3600, 16 * 3600))) for i in range(400)]
    trips += [(1000, BASE + dt.timedelta(hours=9, minutes=40)), (1001, BASE + dt.timedelta(hours=12, minutes=5))]
    left = spark.createDataFrame(trips, "id int, start_time timestamp_ntz")
    right = spark.createDataFrame(states, "run_name string, state_time timestamp_ntz")
    got = asof_latest(spark, left, right, ["id"], ["run_name"], "start_time", "state_time", out="m")
    got = {(r.id, r.run_name): r.m for r in got.collect()}
    for i, t in trips:
        for run in ("r1", "r2"):
            cands = [s for (rn, s) in states if rn == run and s <= t]
            assert got[(i, run)] == (max(cands) if cands else None)


def _brute_cut(times, lo, hi):
    out, s = [], 0
    for i in range(1, len(times)):
        gap = (times[i] - times[s]).total_seconds()
        if gap >= lo:
            if gap <= hi:
                out.append((s, i))
            s = i
    return out


def test_track_cut_against_brute_force(spark):
    rng = random.Random(5)
    rows, tracks = [], {}
    for k in range(40):
        t = BASE + dt.timedelta(hours=k)
        times = [t]
        for _ in range(rng.randint(0, 60)):
            t = t + dt.timedelta(seconds=rng.uniform(8, 95))
            times.append(t)
        tracks[f"t{k}"] = times
        for j, x in enumerate(times):
            rows.append((f"t{k}", "v", x, ([f"L{k}_{j}"], [(f"L{k}_{j}", 1.0), (f"L{k}_{j}", 2.0)])))
    df = spark.createDataFrame(rows, "track_id string, vehicle_id string, time timestamp_ntz, "
                                     "route struct<links: array<string>, spots: array<struct<link_id: string, offset: double>>>")
    bands = ((50, 70), (230, 250))
    got = cut_segments(track_arrays(df), bands).collect()
    want = set()
    for tid, times in tracks.items():
        for lo, hi in bands:
            for s, c in _brute_cut(times, lo, hi):
                want.add((band_label(lo, hi), tid, times[s], times[c], c - s,
                          tuple(f"L{tid[1:]}_{j}" for j in range(s + 1, c + 1))))
    assert {(r.band, r.track_id, r.start_time, r.end_time, r.n_pieces, tuple(r.links)) for r in got} == want


def test_fold_versions_against_brute_force(spark):
    rng = random.Random(9)
    steps = [BASE + dt.timedelta(minutes=20 * i) for i in range(6)]
    rows = [("r", "prior", steps[0], 0, n, 1.0 + n, 1.0) for n in range(8)]
    for si, st in enumerate(steps):
        for it in range(2):
            for n in rng.sample(range(10), 3):
                rows.append(("r", "partial", st, it, n, 10.0 * si + it + n / 100, 2.0))
    df = spark.createDataFrame(rows, "run_name string, kind string, step_time timestamp_ntz, iter int, "
                                     "node_id bigint, k double, theta double")
    part = df.filter(F.col("kind") == "partial")
    points = checkpoint_index(part, ["run_name"], ["step_time"])
    prior = df.filter(F.col("kind") == "prior").select("run_name", "node_id", "k", "theta", F.lit(0).alias("idx"),
                                                        F.lit(-1).alias("prio"))
    pv = part.join(points, ["run_name", "step_time"]).select("run_name", "node_id", "k", "theta", "idx",
                                                               F.col("iter").alias("prio"))
    got = {(r.step_time, r.node_id): r.k for r in fold_versions(prior.unionByName(pv), points, ["run_name"]).collect()}
    want, state = {}, {}
    for r in rows:
        if r[1] == "prior":
            state[r[4]] = r[5]
    for st in steps:
        for r in sorted([r for r in rows if r[1] == "partial" and r[2] == st], key=lambda r: r[3]):
            state[r[4]] = r[5]
        for n, k in state.items():
            want[(st, n)] = k
    assert got == want


def test_a_wrong_date_costs_nothing(spark):
    left = spark.sql("SELECT 1 AS id, timestamp_ntz'9999-01-01 00:00:00' AS t UNION ALL SELECT 2, timestamp_ntz'0001-01-01 00:00:00' "
                     "UNION ALL SELECT 3, timestamp_ntz'2030-03-04 10:30:00'")
    right = spark.sql("SELECT 'r' AS run, timestamp_ntz'2030-03-04 10:00:00' AS s UNION ALL SELECT 'r', timestamp_ntz'2030-03-04 12:00:00'")
    got = {r.id: r.match_time and r.match_time.hour for r in asof_latest(spark, left, right, ["id"], ["run"], "t", "s").collect()}
    assert got == {1: 12, 2: None, 3: 10}
