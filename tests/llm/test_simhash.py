"""Fingerprints: against a plain vote over the same hashes, and near search against all pairs."""

import random

from pyspark.sql import functions as F

from linktime.llm import simhash


def test_fingerprint_is_the_sign_of_the_votes(spark):
    texts = ["a b c", "one", "", None, "a  b\tc ", "ä ö " * 3000, "a b c"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r.fingerprint for r in simhash.fingerprints(df, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        words = __import__("re").split("[ \t-\r]+", text or "")
        pairs = list(zip([""] + words, words + [""]))
        rows = spark.createDataFrame(pairs, "a string, b string").select(F.xxhash64("a", "b").alias("h")).collect()
        votes = [sum(len(a) + len(b) if r.h >> n & 1 else -len(a) - len(b) for r, (a, b) in zip(rows, pairs)) for n in range(64)]
        assert got[i] % 2 ** 64 == sum(1 << n for n, v in enumerate(votes) if v > 0), text
    assert got[0] == got[6] and got[2] == got[3]


def test_near_finds_every_pair_within_the_radius(spark):
    rng = random.Random(7)
    signed = lambda x: x - 2 ** 64 if x >> 63 else x
    base = [rng.getrandbits(64) for _ in range(40)]
    some = base + [b ^ sum(1 << n for n in rng.sample(range(64), k)) for b in base for k in (1, 2, 3, 4)]
    df = spark.createDataFrame([(signed(x),) for x in some + some[:5]] + [(None,)], "fingerprint long")
    got = {(r.query, r.match, r.distance) for r in simhash.near(df, df).collect()}
    want = {(signed(a), signed(b), (a ^ b).bit_count()) for a in some for b in some if (a ^ b).bit_count() <= 3}
    assert got == want
    assert simhash.near(df.limit(0), df).count() == 0
