"""Manifests against trees built level by level.  Texts are made up for the test."""

from hashlib import sha256

import pytest

from linktime.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return H(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes):
    """The top of a tree, and the siblings (before, after) of each leaf, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, i in enumerate(at):
            first = i // 3 * 3
            ways[n].append((nodes[first:i], nodes[i + 1:first + 3]))
            at[n] = i // 3
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def plain(docs):
    trees = {}
    for d in sorted(docs, key=lambda d: ((d[1] or "").encode(), d[1] is not None, d[0] is not None, d[0] or 0, leaf(*d[:5]))):
        trees.setdefault(d[1], []).append(d)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf(*d[:5]) for d in trees[s]]) for s in order}
    root, above = climb([tops[s][0] for s in order])
    out = []
    for s, up in zip(order, above):
        for d, way in zip(trees[s], tops[s][1]):
            folded = leaf(*d[:4], d[5])
            for before, after in way + up:
                folded = H(*before, folded, *after)
            out.append((d[0], leaf(*d[:5]), tops[s][0], root, H(*[x for b, a in way + up for x in b + a]), folded))
    return sorted(out, key=str)


def got(spark, docs):
    df = spark.createDataFrame(docs, COLUMNS).selectExpr("*", "1 AS tree", "2 AS at", "3 AS nodes", "4 AS root")
    rows = merkle.manifest(df, "received").selectExpr("doc_id", "leaf", "subroot", "root", "sha2(translate(proof, '*/', ''), 256)", "folded_root")
    return sorted(map(tuple, rows.collect()), key=str)


def made_up(sizes):
    docs = []
    for source, n in sizes.items():
        for i in range(n):
            text = [f"text\n{i}", None, "é", ""][i % 4]
            docs.append((7 * i + 2 ** 60, source, [None, "en"][i % 2], i, text, text.replace("\n", "") if text else text))
    return docs


@pytest.mark.parametrize("depth", [1, 2, 7])
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 28, None: 4, "": 9, "é": 1, "z": 10}, {f"s{i}": 1 for i in range(11)}])
def test_manifest_equals_plain_trees(spark, depth, sizes, monkeypatch):
    monkeypatch.setattr(merkle, "DEPTH", depth)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** depth)
    docs = made_up(sizes)
    assert got(spark, docs) == plain(docs)


def test_repeated_and_missing_ids(spark):
    docs = [(1, "a", "en", 1, "x", "x"), (1, "a", "en", 1, "x", "x"), (1, "a", "en", 1, "y", "z"), (None, "a", "en", None, "x", "x"),
            (None, None, None, None, None, None)]
    assert got(spark, docs) == plain(docs)
    assert merkle.manifest(spark.createDataFrame([], COLUMNS)).count() == 0
