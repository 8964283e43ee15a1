"""Fastest ways against a plain search from every start."""

import heapq
import random

from linktime.operators.reach import fastest_ways
from linktime.plans import links, paths, reach, states

from .compare import assert_same_rows


def _search(steps, limit):
    onward = {}
    for a, b, t in steps:
        onward.setdefault(a, []).append((b, t))
    found = []
    for start in onward:
        done, queue = {}, [(0.0, start)]
        while queue:
            t, at = heapq.heappop(queue)
            if at in done:
                continue
            done[at] = t
            for b, more in onward.get(at, []):
                if t + more <= limit:
                    heapq.heappush(queue, (t + more, b))
        found += [(start, b, t) for b, t in done.items() if b != start]
    return found


def test_ways_of_any_number_of_steps(spark):
    rng = random.Random(4)
    ring = [(f"r{i}", f"r{(i + 1) % 30}", 1.0) for i in range(30)]
    mesh = [(f"m{rng.randrange(25)}", f"m{rng.randrange(25)}", float(rng.randrange(1, 12))) for _ in range(70)]
    steps = ring + mesh + mesh[:5] + [("r0", "m0", 21.0), ("m1", "far", 22.0)]
    got = fastest_ways(spark.createDataFrame(steps, "source string, target string, time_s double"), 21.0)
    assert_same_rows([tuple(r) for r in got.select("source", "target", "time_s").collect()], _search(steps, 21.0))


def test_no_steps(spark):
    assert fastest_ways(spark.createDataFrame([], "source string, target string, time_s double"), 5.0).count() == 0


def test_reachable_links_use_the_latest_states(spark, sf001):
    full = [r for r in states.full_state_reconstruction(spark, sf001).collect() if r.run_name == states.DEFAULT_RUN]
    last = max(r.step_time for r in full)
    ids = {r.node: r.link_id for r in links.link_dense_index(spark, sf001).collect()}
    times = {ids[r.node_id]: r.k * r.theta for r in full if r.step_time == last and r.node_id in ids}
    turns = paths.link_turn_shares(spark, sf001).collect()
    steps = [(t.from_link, t.to_link, times[t.from_link]) for t in turns if t.from_link in times and t.to_link in times]
    got = [tuple(r) for r in reach.reachable_links(spark, sf001).select("from_link", "to_link", "time_s").collect()]
    assert got
    assert_same_rows(got, _search(steps, 600.0))
