"""Segmentation against all segmentations, and exact round trips."""

import hashlib
import itertools
import math
import random
import time

import numpy as np
import pytest

from linktime.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.load(pieces.model_path())


def every(word, model):
    """All segmentations of a short word, best first."""
    out = []
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        parts = [model["scores"].get(word[a:b]) for a, b in zip(edges, edges[1:])]
        if all(parts):
            out.append((sum(p[0] for p in parts), [p[1] for p in parts]))
    return sorted(out, reverse=True)


@pytest.mark.parametrize("word", [" ", " the", " hello", " aaaaaa", " thation", " été"])
def test_n_best_are_the_best_of_all(model, word):
    want, got = every(word, model)[:6], pieces.n_best(word, model, 6)
    assert len(got) == len(want)
    assert all(math.isclose(a[0], b[0]) for a, b in zip(got, want)) and sorted(map(str, got[:1])) == sorted(map(str, want[:1]))


def test_n_best_of_a_text(model):
    text = "ab the cd"
    whole = sorted((sum(w[0] for w in ways) for ways in itertools.product(*(every(" " + w, model) for w in text.split(" ")))), reverse=True)
    encoder = pieces.Encoder(model, 5)
    _, score, others = encoder.text(*encoder.meet([text]))
    assert all(math.isclose(a, b) for a, b in zip([score, *(o["score"] for o in others)], whole[:5]))


def test_words_together_and_alone(model):
    words = [" ", " the", " aaaaaa", " thation", " ét\n😀é", " \x00", " a.b,c\r\n", " " + "ab" * 25]
    for word, (ids, score, loss) in zip(words, pieces.best_of(words, model)):
        alone = next(pieces.segmentations(word, model))
        assert np.frombuffer(ids, np.int32).tolist() == alone[1]
        assert math.isclose(score, alone[0]) and math.isclose(loss, alone[2], abs_tol=1e-5)


def test_round_trip(spark):
    texts = ["Hello world", "", " ", "  two  spaces ", "tab\tand\nline\r\n", "▁ mark ▁", "日本語 😀 \x00", None, "x" * 5000, "Hello world"]
    df = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    back = pieces.decode(pieces.encode(df, pieces.model_path()), pieces.model_path()).collect()
    assert {r.doc_id: r.text for r in back} == {(i or None): t for i, t in enumerate(texts)}
    assert pieces.encode(df.limit(0), pieces.model_path()).count() == 0


def test_runs_of_spaces_have_pieces_of_their_own(model):
    """Of the text's own mark, an indented line and a table."""
    text = "if x:\n        return  y    " + " " * 100
    encoder = pieces.Encoder(model, 3)
    ids, score, _ = encoder.text(*encoder.meet([text]))
    parts = [model["raw"][i].decode() for i in ids]
    assert "".join(parts) == " " + text and max(len(p) for p in parts if not p.strip()) == 16
    assert math.isclose(every("    b", model)[0][0], pieces.n_best("    b", model, 1)[0][0])
    words = ["   b", " " * 9, " " * 40 + "x"]
    for word, (ids, score, loss) in zip(words, pieces.best_of(words, model)):
        alone = next(pieces.segmentations(word, model))
        assert np.frombuffer(ids, np.int32).tolist() == alone[1] and math.isclose(score, alone[0])


def test_job_gives_the_hash_of_the_decoded_text(spark, tmp_path):
    texts = ["Hello  world\n", "", None, "日本語 😀"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.decoded_sha256 for r in pieces.encoded_documents(spark, str(tmp_path)).collect()}
    assert got == {i: None if t is None else hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}


def test_long_words_are_cut_where_no_piece_reaches_over(model):
    rng = random.Random(5)
    for word in (" " + "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(300)), " " + "".join(rng.choices("etaoin日本é", k=120)), " " * 90, " " + "x" * 70):
        parts = pieces.cut(word, model)
        found = [next(pieces.segmentations(p, model)) for p in parts]
        whole = next(pieces.segmentations(word, model))
        assert "".join(parts) == word and [i for f in found for i in f[1]] == whole[1]
        assert math.isclose(sum(f[0] for f in found), whole[0])


def test_text_without_spaces_is_fast_and_not_kept(model):
    rng = random.Random(6)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(2000)) for _ in range(100)]
    encoder, start = pieces.Encoder(model, 3), time.process_time()
    for words in encoder.meet(texts):
        encoder.text(words)
    # 0.6 MB.
    assert time.process_time() - start < 1.5
    assert max(map(len, encoder.known)) < pieces.SHORT and len(encoder.known) < 25_000
