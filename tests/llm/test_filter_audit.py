"""Filter steps against filters that are really run in every order.  Texts are made up for the test."""

import re
from itertools import permutations

from linktime.llm import filter_audit as fa


def fails(text, smaller):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in smaller}


def plain(docs, labels):
    rows = [(lang or "", labels.get(i, (0, 0)), fails(text or "", {t or "" for j, t, _ in docs if None not in (i, j) and j < i}))
            for i, text, lang in docs]
    out = {}
    for part in {r[0] for r in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for n, f in enumerate(order):
                gone = [r for r in left if r[2][f]]
                failing = [r for r in rows if r[0] == part and r[2][f]]
                left = [r for r in left if not r[2][f]]
                shapley[f] += len(gone)
                out[part, order, n + 1] = [len(left), len(gone), len(failing) - len(gone), sum(sum(r[2].values()) == 1 for r in failing),
                                           sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)]
        for key in out:
            if key[0] == part:
                out[key].append(shapley[key[1][key[2] - 1]])
    return {k: tuple(v) for k, v in out.items()}


def made_up():
    long = " ".join(f"word{i}" for i in range(220))
    texts = [long, long, long + " #", "a b " * 150, "a b " * 150, "A B C " * 80, None, "", " \n\x0b", "é" * 30 + "A", "\x1cx\x85y " * 200, long, "a|b", None]
    return [(i + 3, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)] + [(None, long, "en"), (3, long, "en")]


def test_steps_equal_filters_run_in_order(spark):
    docs = made_up()
    labels = {3: (1, 0), 4: (1, 1), 5: (0, 1), 7: (1, 0), 99: (1, 1)}
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 AS part", "'x' AS digest")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(3, None, 0), (5, 0, None)], "doc_id long, quality int, toxic int")
    got = fa.interactions(fa.failures(df, marks)).collect()
    want = plain(docs, labels)
    assert len(got) == len(want) == 120 * 5 * 3
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_no_documents_give_no_steps(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fa.interactions(fa.failures(df, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0


def test_job_covers_all_documents(spark, sf001):
    rows = fa.audited_filters(spark, sf001).filter("step = 1").collect()
    n = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert sum(r.kept + r.removed for r in rows) == 120 * n
