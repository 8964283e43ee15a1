"""Statuses of trip segments.  Links and trips are made up for the test."""

from datetime import datetime

import pytest

from linktime.plans import scoring, slices, windows

SPOTS = "array<struct<link_id:string,offset:double>>"


def test_statuses_of_odd_segments(spark):
    links = spark.createDataFrame([("a", 0, 100.0), ("b", 1, 100.0), ("z", 2, 0.0)], "link_id string, node long, length double")
    t = datetime(2030, 3, 25, 6)
    cases = {"ok": (["a", "b"], [("a", 0.0), ("b", 100.0)]), "first": (["a", "b"], [("a", None), ("b", 100.0)]),
             "last": (["a", "b"], [("a", 0.0), ("b", None)]), "no spots": (["a", "b"], []), "no links": ([], []), "null links": (None, None),
             "unknown": (["a", "x"], [("a", None), ("x", 1.0)]), "flat": (["a", "z"], [("a", 0.0), ("z", 0.0)]),
             "short": (["a", "a"], [("a", 10.0), ("a", 60.0)]), "out": (["a", "b"], [("a", 101.0), ("b", -1.0)])}
    df = spark.createDataFrame([("50-70", name, t, t, *case) for name, case in cases.items()],
                               f"band string, track_id string, start_time timestamp_ntz, end_time timestamp_ntz, links array<string>, spots {SPOTS}")
    got = {r.track_id: (r.status, r.nodes) for r in scoring.masks_of_segments(df, links).collect()}
    assert got == {"ok": ("ok", [0, 1]), "first": ("no_offset", None), "last": ("no_offset", None), "no spots": ("no_offset", None),
                   "no links": ("empty_mask", None), "null links": ("empty_mask", None), "unknown": ("unknown_link", None),
                   "flat": ("unknown_link", None), "short": ("short_single", None), "out": ("empty_mask", None)}


@pytest.mark.parametrize("job", [windows.window_decay_weights, windows.weekly_lookback_weights, windows.daily_lookback_weights,
                                 windows.stream_batch_counts, slices.step_times])
def test_time_filters_reach_every_scan(spark, sf001, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", 50_000)
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line.split("PushedFilters:")[1].split("ReadSchema")[0] for line in plan.splitlines() if "FileScan" in line and "total" in line]
    assert pushed and all("OrEqual(time" in p for p in pushed)
