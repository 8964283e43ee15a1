"""Step windows, look-backs, batch ages and date amplification on small rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from linktime.operators.windows import amplify_dates, assign_steps, batch_age_weights, window_filter

T0 = dt.datetime(2030, 3, 25, 6, 0)


def _brute(times, n_steps, step_s, window_s, n_look, lag_s):
    out = set()
    for t in times:
        for j in range(n_look):
            for i in range(n_steps):
                ref = T0 + dt.timedelta(seconds=i * step_s - j * lag_s)
                if ref - dt.timedelta(seconds=window_s) <= t <= ref:
                    out.add((t, j, i))
    return out


def test_closed_window_ends_and_lookbacks(spark):
    rng = random.Random(1)
    times = [T0, T0 - dt.timedelta(minutes=40), T0 - dt.timedelta(minutes=40, microseconds=1),
             T0 + dt.timedelta(minutes=20), T0 - dt.timedelta(days=7, minutes=40),
             T0 - dt.timedelta(days=7 * 79), T0 - dt.timedelta(days=7 * 80)]
    times += [T0 + dt.timedelta(seconds=rng.uniform(-86400 * 30, 86400)) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in times], "time timestamp_ntz")
    got = assign_steps(df, "2030-03-25 06:00:00", 10, 1200, 2400, n_lookbacks=80, lag_s=7 * 86400)
    rows = {(r.time, r.lookback, r.step) for r in got.collect()}
    assert rows == _brute(times, 10, 1200, 2400, 80, 7 * 86400)
    ages = [r.age_s for r in got.collect()]
    assert min(ages) >= 0 and max(ages) <= 2400
    kept = {r.time for r in df.filter(window_filter("2030-03-25 06:00:00", 10, 1200, 2400, 80, 7 * 86400)).collect()}
    assert kept == {t for (t, _, _) in rows}


def test_batch_age_weights(spark):
    df = spark.createDataFrame([(dt.datetime(2030, 3, 4, 0, 25),)], "time timestamp_ntz")
    rows = batch_age_weights(df, "2030-03-04 00:00:00", 600, (1.0, 0.5, 0.25)).orderBy("age").collect()
    assert [(r.out_batch, r.age, r.w) for r in rows] == [(2, 0, 1.0), (3, 1, 0.5), (4, 2, 0.25)]
    assert rows[1].out_start == dt.datetime(2030, 3, 4, 0, 30)


def test_amplification_matches_brute_force(spark):
    dates = [dt.date(2030, 3, 1) + dt.timedelta(days=d) for d in (0, 1, 3, 4, 9, 10, 11)]
    rows = [("a", 5, d, dt.datetime.combine(d, dt.time(0, 50, 1, 7))) for d in dates]
    rows += [("b", 5, dates[2], dt.datetime.combine(dates[2], dt.time(0, 51)))]
    df = spark.createDataFrame(rows, "feed string, slice int, date date, time timestamp_ntz")
    got = amplify_dates(df, ["feed", "slice"], horizon=3).collect()
    want = set()
    for f, s, d, t in rows:
        present = sorted({r[2] for r in rows if r[0] == f and r[1] == s})
        r = present.index(d) + 1
        for q in range(max(1, r - 2), r + 1):
            tgt = present[q - 1]
            want.add((f, tgt, d, dt.datetime.combine(tgt, t.time())))
    assert {(r.feed, r.date, r.source_date, r.time) for r in got} == want
