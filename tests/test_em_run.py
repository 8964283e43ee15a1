"""Learning runs: stopped and unbroken, and against drawn splits.  Data are made up for the test."""

import random

import pytest

from linktime.operators import em_run
from linktime.operators.em import e_step, m_step
from linktime.plans import evaluation

from .compare import assert_same_rows


@pytest.fixture(scope="module")
def run_data(spark):
    rng = random.Random(4)
    rows = []
    for step in range(2):
        for _ in range(60):
            nodes = [rng.randrange(6) for _ in range(rng.choice([1, 2, 3]))]
            rows.append((step, nodes, [rng.choice([1.0, 0.4])] * len(nodes), 8.0 * len(nodes) * rng.uniform(0.5, 2), rng.uniform(0.1, 1)))
    rows.append((0, [99], [1.0], 5.0, 1.0))
    data = spark.createDataFrame(rows, "step int, nodes array<long>, weights array<double>, total double, w double")
    return data, spark.createDataFrame([(n, 1.5, 4.0 + n) for n in range(8)], "node long, k0 double, theta0 double")


def results(spark, out):
    return [[tuple(r) for r in read(spark, out).select(*cols).collect()] for read, cols in (
        (em_run.learned_states, ["step", "iter", "node", "k", "theta", "changed"]),
        (em_run.run_metrics, ["step", "iter", "marginal_ll", "ecll", "entropy", "obs_count"]))]


def test_a_stopped_run_ends_like_an_unbroken_one(spark, run_data, tmp_path, monkeypatch):
    data, prior = run_data
    em_run.run_em(data, prior, f"{tmp_path}/whole", 2, 2)
    want = results(spark, f"{tmp_path}/whole")
    assert len(want[0]) == 4 * 8 and len(want[1]) == 4

    # The second run breaks off after it has written the states of an iteration, not its metrics.
    calls, row = [], em_run.step_metrics_row

    def breaks(split):
        calls.append(1)
        if len(calls) == 3:
            raise InterruptedError
        return row(split)
    monkeypatch.setattr(em_run, "step_metrics_row", breaks)
    with pytest.raises(InterruptedError):
        em_run.run_em(data, prior, f"{tmp_path}/stopped", 2, 2)
    assert len(results(spark, f"{tmp_path}/stopped")[0]) == 2 * 8
    for _ in range(2):
        em_run.run_em(data, prior, f"{tmp_path}/stopped", 2, 2)
        for got, all_rows in zip(results(spark, f"{tmp_path}/stopped"), want):
            assert_same_rows(got, all_rows, rel=1e-9)
    assert len(calls) == 5


def test_expected_states_equal_those_of_many_draws(spark, run_data):
    data, prior = run_data
    state = prior.selectExpr("node", "k0 AS k", "theta0 AS theta")
    obs = e_step(data.withColumn("time", data.step), state, 2000).cache()
    drawn = {r.node: r for r in m_step(obs, prior, 3.0 * 20).collect()}
    exact = em_run.expected_m_step(em_run.expected_splits(obs.drop("samples", "ecll", "entropy", "marginal_ll")), prior, em_run.m_step_columns()).collect()
    assert len(exact) == len(drawn) == 6
    for r in exact:
        assert (r.k, r.theta) == pytest.approx((drawn[r.node].k, drawn[r.node].theta), rel=0.03)


def test_trips_without_states_are_not_scored(spark):
    trips = spark.sql("""SELECT band, id AS track_id, timestamp_ntz'2030-03-25 06:20:00' AS start_time, 60D AS tt_obs, nodes, weights, 'ok' AS status
                         FROM VALUES ('a', '1', array(1L, 1L), array(1D, 0.5D)), ('a', '2', array(1L, 2L), array(1D, 1D)),
                                     ('b', '3', CAST(NULL AS array<bigint>), CAST(NULL AS array<double>)) AS t(band, id, nodes, weights)""")
    states = spark.sql("SELECT 1 AS step, 1L AS node, 4D AS k, 10D AS theta UNION ALL SELECT 0, 1L, 1D, 1D")
    prior = spark.sql("SELECT id AS node, 1D AS k, 20D AS theta FROM range(5)")
    got = {r.band: tuple(r)[1:] for r in evaluation.band_scores(evaluation.score_trips(trips, states, prior)).collect()}
    assert got == {"a": (2, 1, 0.0, 30.0, 1.0), "b": (1, 0, None, None, None)}
