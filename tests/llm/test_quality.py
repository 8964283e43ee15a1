"""Document statistics against a plain count, and outliers against planted ones.  Texts are made up for the test."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from linktime.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    held = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(held), len(lines))


@pytest.mark.parametrize("text", [
    None, "", "  \n\t", "a b c a b c", "a a a a a", "x y z w x y z\nx y z w\nx y z w\r\n", "é b c # | <b>\x1c\x85",
    "a b c d a b c e f a b", "\n".join(["same line here", ""] * 30)])
def test_stats_equal_a_plain_count(text):
    assert quality.text_stats(text) == plain(text)


def test_estimate_ignores_a_far_quarter():
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, (4000, quality.SIZE))
    x[:900] += 40
    d = (x ** 2).sum(1)
    rows = [{"lang": "a", "group": "b", "bin": int(b), "n": int(m.sum()), "sums": x[m].sum(0), "products": (x[m].T @ x[m]).ravel()}
            for b in np.unique(np.floor(np.log2(d) * 32)) for m in [np.floor(np.log2(d) * 32) == b]]
    got = quality.concentrate(pd.DataFrame(rows)).iloc[0]
    assert np.abs(got.centre).max() < 0.1


def test_outliers_go_and_clean_rows_stay(spark, tmp_path):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    clean = [" ".join(word() for _ in range(rng.randint(60, 300))) for _ in range(600)]
    junk = [" ".join(word() + "###$$$" for _ in range(100)) for _ in range(40)]
    rows = [(i, t, "en", "web", "x") for i, t in enumerate(clean + junk)]
    rows += [(-1, None, None, None, None), (-2, "few words", "en", "web", "x"), (-3, clean[0], None, None, None), (0, clean[0], "en", "web", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, `group` string")
    kept = quality.keep_sound(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(600), -3, 0])
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert quality.document_quality(spark, str(tmp_path)).count() == 0


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n)]


def test_menus_go(spark):
    rng = random.Random(6)
    clean = [" ".join(words(rng, rng.randint(60, 300))) for _ in range(300)]
    menus = [" | ".join(words(rng, rng.randint(60, 300))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(clean + menus)], "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in quality.keep_sound(docs).collect()) == list(range(300))


def test_verdicts_dont_jump_with_the_size_of_a_source(spark):
    """A small source in a style of its own, with a symbol after every fifth word."""
    rng = random.Random(7)
    styled = lambda: " ".join(w + "$" * (i % 5 == 0) for i, w in enumerate(words(rng, 200)))
    rows = [(" ".join(words(rng, 200)), "en", "web") for _ in range(600)]
    rows += [(" ".join(words(rng, 200)), "en", f"news {n}") for n in range(5) for _ in range(150)]
    rows += [(styled(), "en", f"code {n}") for n in (199, 200) for _ in range(n)]
    kept = quality.keep_sound(spark.createDataFrame(rows, "text string, lang string, source string"))
    assert {r.source: r["count"] for r in kept.groupBy("source").count().collect()} == {
        "web": 600, "code 199": 199, "code 200": 200} | {f"news {n}": 150 for n in range(5)}


def test_distances_are_those_of_a_normal_kind(spark):
    rng = np.random.default_rng(8)
    x = rng.normal([3, 2, 5, 2], 0.5, (3000, quality.SIZE))
    points = spark.createDataFrame([("en", "web", row) for row in x.tolist()], "lang string, group string, _x array<double>")
    narrow = spark.createDataFrame([("en", "web", [3.0, 2.0, 5.0, 2.0], (np.eye(4) / 0.15).ravel().tolist())], quality.PARAMS)
    got = quality.scaled(points, narrow).first()
    d = x - got.centre
    median = np.median(np.einsum("ni,ij,nj->n", d, np.reshape(got.inverse, (4, 4)), d))
    assert abs(median / quality.quantile(0.5) - 1) < 0.02
