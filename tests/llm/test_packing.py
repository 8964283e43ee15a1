"""Packing: tightest fit against a plain search, and nothing lost."""

import os
import random

import numpy as np

from linktime.llm import packing


def test_best_fit_equals_a_plain_search():
    rng = random.Random(2)
    for most in (1, 7, 64, 100):
        lengths = [rng.randint(1, most) for _ in range(300)]
        left = []
        for n in sorted(lengths, reverse=True):
            fits = [x for x in left if x >= n]
            if fits:
                left.remove(min(fits))
            left.append((min(fits) if fits else most) - n)
        rows = packing.best_fit(lengths, most)
        assert sorted(i for r in rows for i in r) == list(range(300))
        assert sorted(most - sum(lengths[i] for i in r) for r in rows) == sorted(left)


def test_documents_come_back_whole(spark, monkeypatch):
    import tiktoken

    monkeypatch.setattr(packing, "WINDOW", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    texts = ["one two three", "", None, "long text " * 400, "é 😀", "one two three"]
    df = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    found = {}
    for r in packing.pack(df, path, length=64).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(positions) == r.cu_seqlens[-1] <= 64
        for p, a, b in zip(r.pieces, r.cu_seqlens, r.cu_seqlens[1:]):
            assert list(positions[a:b]) == list(range(b - a))
            found.setdefault(p.doc_id, {})[p.start] = ids[a:b]
    tokenizer = tiktoken.Encoding("t", pat_str=packing.PATTERN, mergeable_ranks=packing.load(path), special_tokens={})
    for i, text in enumerate(texts):
        ids = np.concatenate([x for _, x in sorted(found[i or None].items())])
        assert ids[-1] == packing.END and tokenizer.decode(list(ids[:-1])) == (text or "")
    assert packing.pack(df.limit(0), path).count() == 0
