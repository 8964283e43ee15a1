"""Route masks on hand-built routes, including threshold edge cases."""

from pyspark.sql import functions as F

from linktime.operators.routes import clip_mask, resolve_links
from linktime.plans.paths import with_scaled_mask

LINKS = [("a", 0, 100.0), ("b", 1, 200.0), ("c", 2, 50.0), ("z", 3, 0.0)]
ROUTE = "array<struct<links: array<string>, spots: array<struct<link_id: string, offset: double>>>>"


def _masks(spark, routes):
    dim = spark.createDataFrame(LINKS, "link_id string, node bigint, length double")
    df = spark.createDataFrame(routes, f"path_id bigint, routes {ROUTE}")
    one = F.coalesce(F.size("routes"), F.lit(0)) == 1
    df = (df.withColumn("_one", one & (F.coalesce(F.size(F.col("routes")[0]["links"]), F.lit(0)) > 0))
          .withColumn("links", F.when(F.col("_one"), F.col("routes")[0]["links"]))
          .withColumn("spots", F.when(F.col("_one"), F.col("routes")[0]["spots"])))
    r = with_scaled_mask(resolve_links(df, ["path_id"], "links", dim), F.col("_one"))
    return {x.path_id: x for x in r.collect()}


def test_scaled_mask_rules(spark):
    # Offsets are made up for the test: each row probes one rule.
    routes = [
        (1, [(["a"], [("a", 10.0), ("a", 70.0)])]),            # 0.60 exactly: dropped
        (2, [(["a"], [("a", 10.0), ("a", 71.0)])]),            # 0.61: kept
        (3, [(["a", "b", "c"], [("a", 79.0), ("c", 25.0)])]),  # first y = 0.21, weight 0.0962 < 0.1: dropped
        (4, [(["a", "q"], [("a", 1.0), ("q", 5.0)])]),         # unknown link
        (5, [(["a", "b"], [("a", None), ("b", 5.0)])]),        # missing offset
        (6, [(["a"], [("a", 0.0), ("a", 90.0)]), (["b"], [("b", 0.0), ("b", 90.0)])]),  # two routes
        (7, [(["a", "z"], [("a", 1.0), ("z", 0.0)])]),         # zero length counts as unknown
        (8, [(["a", "b"], [("a", 99.0), ("b", 1.0)])]),        # both ends below 0.1
    ]
    m = _masks(spark, routes)
    assert m[1].status == "short_single"
    assert m[2].status == "ok" and m[2].mask.nodes == [0]
    assert abs(m[2].mask.weights[0] - 0.61 ** 1.5) < 1e-12
    assert m[3].status == "ok" and m[3].mask.nodes == [1, 2]
    assert abs(m[3].mask.weights[1] - 0.5 ** 1.5) < 1e-12
    assert m[4].status == "unknown_link"
    assert m[5].status == "no_offset"
    assert m[6].status == "no_single_route"
    assert m[7].status == "unknown_link"
    assert m[8].status == "empty_mask"


def test_clip_rules(spark):
    df = spark.createDataFrame(
        [(1, [0, 1, 2], [100.0, 200.0, 50.0], 10.0, 45.0),    # keep start, keep end
         (2, [0, 1, 2], [100.0, 200.0, 50.0], 90.0, 45.0),    # drop first link
         (3, [0, 1, 2], [100.0, 200.0, 50.0], 50.0, 45.0),    # ambiguous start
         (4, [0, 1], [100.0, 200.0], 10.0, 5.0),              # drop last link, then o1 >= o2 on one link: reject
         (7, [0, 1], [100.0, 200.0], 2.0, 5.0),               # drop last link, o1 < o2: kept
         (5, [0], [100.0], 10.0, 95.0),                       # single link kept
         (6, [0], [100.0], 95.0, 99.0)],                      # single link dropped at start: reject
        "id int, nodes array<bigint>, lengths array<double>, o1 double, o2 double")
    got = {r.id: r.m for r in df.select("id", clip_mask(F.col("nodes"), F.col("lengths"), F.col("o1"),
                                                         F.col("o2")).alias("m")).collect()}
    assert got == {1: [0, 1, 2], 2: [1, 2], 3: None, 4: None, 5: [0], 6: None, 7: [0]}
