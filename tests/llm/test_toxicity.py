"""Toxicity on held-out texts.  The insults and texts are made up for the test."""

import random

import numpy as np

from linktime.llm import toxicity


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    bad = ["zork", "blarg", "snurf", "vlek", "grunk"]
    texts = [(" ".join([word() for _ in range(60)] + (rng.sample(bad, 3) if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(1500)]
    df = spark.createDataFrame(texts, "text string, toxic int")
    model = toxicity.fit(df.limit(1000))
    rows = spark.createDataFrame([*texts[1000:], (None, 0), ("", 0)], "text string, score int").drop("score")
    got = [r.score for r in toxicity.score(rows, model).collect()]
    truth = [t for _, t in texts[1000:]] + [0, 0]
    assert np.mean([(s >= toxicity.TOXIC) == bool(t) for s, t in zip(got, truth)]) > 0.97
    assert toxicity.score(rows.limit(0), toxicity.fit(df.limit(0))).count() == 0


def test_label_model_discounts_repeated_voters():
    rng = np.random.default_rng(0)
    truth = rng.random(5000) < 0.2
    vote = lambda yes, no: (rng.random(5000) < np.where(truth, yes, no)).astype(float)
    copied = vote(0.6, 0.3)
    votes = np.column_stack([vote(0.9, 0.05), vote(0.85, 0.05), vote(0.8, 0.1), copied, copied, copied, copied])
    start = np.where(rng.random(5000) < 0.1, ~truth, truth)
    assert np.mean((toxicity.label_model(votes, start) > 0.5) == truth) > 0.95
