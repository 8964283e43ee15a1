"""Data moved to a new map.  Links, observations and states are made up for the test."""

from linktime.plans.new_map import move_to_new_map
from linktime.sources import tables

from .compare import assert_same_rows


def _links(spark, ids):
    rows = [(i, 1, "osm", 100.0, 10.0, None, 2, None) for i in ids]
    return spark.createDataFrame(rows, tables.ROAD_LINKS)


def test_indexes_follow_link_ids(spark, tmp_path):
    old, new = ["a", "b", "c", "d"], ["a", "a2", "c", "d"]
    obs = spark.sql("""SELECT 'f' AS feed, 1 AS nid, 'osm' AS net_type, date'2030-03-04' AS date, 5 AS slice,
                       timestamp_ntz'2030-03-04 00:51:00' AS time, nodes, weights, total
                       FROM VALUES (array(3L, 0L, 3L), NULL, 10D), (array(3L, 0L, 3L), NULL, 10D), (array(2L), array(0.5D), 4D),
                       (array(0L, 1L), NULL, 7D), (array(9L), NULL, 7D), (NULL, NULL, 7D) AS t(nodes, weights, total)""")
    saved = spark.sql("""SELECT run_name, kind, timestamp_ntz'2030-03-04 06:00:00' AS step_time, 0 AS iter, node_id, k, 2D AS theta,
                         timestamp_ntz'2030-03-04 07:00:00' AS written_at
                         FROM VALUES ('r', 'prior', 0L, 1D), ('r', 'prior', 1L, 2D), ('r', 'partial', 3L, 3D), ('q', 'prior', 2L, 4D)
                         AS t(run_name, kind, node_id, k)""")
    got = move_to_new_map(obs, saved, _links(spark, old), _links(spark, new), str(tmp_path))
    assert_same_rows([tuple(r) for r in got.select("nodes", "weights", "total").collect()],
                     [([3, 0, 3], [1.0] * 3, 10.0), ([2], [0.5], 4.0)])
    gone = spark.read.parquet(f"{tmp_path}/removed_observations")
    assert [tuple(r) for r in gone.select("nodes", "total").collect()] == [([0, 1], 7.0)]

    states = spark.read.schema(tables.SAVED_STATES).parquet(f"{tmp_path}/states")
    assert_same_rows([tuple(r) for r in states.select("run_name", "kind", "node_id", "k").collect()],
                     [("r", "prior", 0, 1.0), ("r", "partial", 3, 3.0), ("q", "prior", 2, 4.0),
                      ("r", "prior", 1, 1.0), ("q", "prior", 1, 1.0)])
    assert [r.node_id for r in spark.read.parquet(f"{tmp_path}/removed_states").collect()] == [1]
