"""Source mixing: the law of the counts, target weights, odd rows."""

import math
from collections import Counter

from pyspark.sql import functions as F

from linktime.llm import mixing


def test_steps_are_the_poisson_distribution(spark):
    rates = [0.0, 0.3, 4.0, 900.0]
    rows = spark.createDataFrame([(r,) for r in rates], "rate double").select("rate", mixing.poisson_steps(F.col("rate")).alias("s"))
    for r in rows.collect():
        want = [sum(math.exp(k * math.log(r.rate) - r.rate - math.lgamma(k + 1)) for k in range(n + 1)) if r.rate else 1.0
                for n in range(0, len(r.s), max(1, len(r.s) // 20))]
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(r.s[::max(1, len(r.s) // 20)], want))
        assert r.s[-1] > 1 - 1e-9


def test_sources_meet_their_weights(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "if(id % 10 = 0, 'small', 'large') AS source", "7 AS _rate")
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    out = mixing.mix(docs, weights, seed=3)
    assert out.columns == docs.columns
    got = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert all(abs(n - 15_000) < 5 * math.sqrt(15_000 * 5) for n in got.values())
    again = mixing.mix(docs, weights, seed=3)
    assert Counter(r.doc_id for r in out.collect()) == Counter(r.doc_id for r in again.collect())
    ids = [r.doc_id for r in out.limit(2000).collect()]
    assert abs(sum(a < b for a, b in zip(ids, ids[1:])) - 1000) < 150


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "", "a"), (2, "b", "b"), (2, "b", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.source for r in mixing.mix(docs, epochs=30.0).collect()} == {None, "a", "b"}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_columns_may_have_any_names(spark):
    names = ["_at", "_copy", "_copies", "_order", "_source", "_steps", "row", "order", "at", "hash"]
    df = spark.range(200).selectExpr("id AS doc_id", "'text' AS text", "id % 2 AS source", *[f"id AS {n}" for n in names])
    got = mixing.mix(df)
    assert got.columns == df.columns
    assert all(len({*r} - {r.source, "text"}) <= 1 or r[3:] == (r.doc_id,) * len(names) for r in got.collect())
