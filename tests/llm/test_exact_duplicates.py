"""Groups of equal texts against a plain grouping.  Texts are made up for the test."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linktime.llm import exact_duplicates as ed
from linktime.llm import tables


def plain(docs):
    groups = {}
    for i, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    out = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        kept = [False] * len(ids)
        kept[ids.index(first)] = True
        out += [(i, first, len(ids), k, sha256(text.encode()).hexdigest()) for i, k in zip(ids, kept)]
    return sorted(out, key=str)


DOCS = [(7, "a b"), (3, "a \t\n b"), (5, "a  b"), (4, "a b "), (8, None), (2, ""), (9, " "), (None, "a b"), (None, "x"), (None, "x"),
        (3, "a b"), (1, "é\x85b"), (6, "é b"), (11, "long " * 50_000), (10, "long\n" * 50_000)]


@pytest.mark.parametrize("hashes", ["own", "clashing"])
@pytest.mark.parametrize("large", [0.001, 0.2, 1])
def test_groups_equal_plain_ones(spark, hashes, large, monkeypatch):
    monkeypatch.setattr(tables, "LARGE", large)
    if hashes == "clashing":
        monkeypatch.setattr(ed, "content_hash", lambda digest: F.lit("same"))
    df = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 AS hash", "2 AS row", "3 AS size")
    assert sorted(map(tuple, ed.exact_duplicates(df).collect()), key=str) == plain(DOCS)


def test_no_documents_and_the_whole_table(spark, sf001):
    assert ed.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, ed.grouped_documents(spark, sf001).collect()), key=str) == plain(docs)
