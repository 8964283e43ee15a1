"""Near-duplicates against all pairs.  Texts are made up for the test."""

import random

import pytest

from linktime.llm import near_duplicates as nd


def plain(docs, width, similarity=80):
    sets = {}
    for i, text in docs:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= similarity * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    out = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 8, 60, 200]))]
        for _ in range(30):
            rate = rng.choice([0, 0.01, 0.02, 0.03, 0.05])
            out.append(" ".join(word() if rng.random() < rate else w for w in base))
    out += [None, "", " \n", None, "One", "one", "ONE\ttwo", "one two", "É a b c", "é a b c"]
    rng.shuffle(out)
    return [(3 * i + 5, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("block", [1000, 7])
def test_components_equal_all_pairs(spark, docs, block, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", block)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(df, 4).collect()}
    assert got == plain(docs, 4)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(9, text, 1), (4, text + " more", 1), (4, text + " more", 1), (7, "other", 1), (None, text, 1), (8, None, 1), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = nd.keep_one_each(df)
    assert got.columns == df.columns
    assert sorted(str(r.doc_id) for r in got.collect()) == ["4", "7", "8", "None", "None"]
    assert nd.keep_one_each(df.limit(0)).count() == 0


def test_pruning_keeps_what_may_reach_the_threshold():
    need = nd.least_matches(0.8)
    assert need == sorted(need) and 0.5 * 240 < need[-1] < 0.8 * 240
