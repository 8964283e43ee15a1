"""Encode text into the pieces of a SentencePiece model, and decode it again.

A word is a run of spaces with what follows up to the next space.  A long one,
such as a text in a script without spaces, is cut further wherever no piece
reaches over.  The possible segmentations of a word form a lattice.  A forward
Viterbi pass finds the best score of every prefix; searching backward from the
end, these scores are exact estimates of what is still to come, so A* takes
segmentations off its queue from best to worst and stops after the wanted number.

No piece has a space after another character, so words are segmented on their
own, and the best segmentations of a text follow from those of its words.  Scores are log
probabilities: the model ranks its pieces, and Zipf's law turns ranks into
frequencies.  Characters without a piece become bytes, so decoding gives back
every text exactly.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

MODEL = "piece_bpe_32k.model"
#: Segmentations returned of each text, the best included.
N_BEST = 3
#: Words whose segmentations a task keeps.
KEPT_WORDS = 500_000
#: Words of up to so many characters are segmented together, so many at a time.
SHORT, TOGETHER = 64, 2000
#: Texts are split into words about so many characters at a time.
PORTION = 2_000_000
#: Losses below this are rounding errors.
EQUAL = 5e-7
BYTE_SCORE = -12.0

ALTERNATIVES = "array<struct<score:double,changes:array<struct<word:int,ids:array<int>>>>>"


def load(path: str) -> dict:
    """The model's pieces: score and id by text, id by byte, and bytes by id.
    A space stands for the model's own word mark."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores, single, raw = {}, [0] * 256, []
    spread = math.log(math.log(model.get_piece_size()) + 0.5772)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[3:5], 16)] = i
            raw.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            raw.append(b"")
        else:
            text = piece.replace("▁", " ")
            raw.append(text.encode())
            if " " not in text.lstrip(" "):
                scores[text] = (-math.log(2 - model.get_score(i)) - spread, i)
    texts = sorted(scores, key=len)
    keys = np.concatenate([list(hashes(code_points(list(same), size)))[-1][0] for size, same in groupby(texts, len)])
    order = np.argsort(keys)
    # Most substrings are no piece; a bit for the start of each hash tells so fast.
    maybe = np.zeros(1 << 20, bool)
    maybe[keys >> np.uint64(44)] = True
    table = [maybe, keys[order], *(np.array([scores[texts[i]][k] for i in order]) for k in (0, 1))]
    return {"scores": scores, "bytes": single, "raw": raw, "longest": len(texts[-1]), "table": table}


def code_points(words: list[str], size: int) -> np.ndarray:
    """A column of ``size`` characters for each word, zeros after its end."""
    whole = "".join([w.ljust(size, "\0") for w in words])
    return np.frombuffer(whole.encode("utf-32-le"), np.uint32).reshape(-1, size).T


def hashes(chars: np.ndarray) -> Iterator[np.ndarray]:
    """For each length from 1, the hashes of all substrings by their start."""
    found = np.zeros(chars.shape, np.uint64)
    for size in range(1, len(chars) + 1):
        found = (found[:len(chars) - size + 1] + chars[size - 1:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        yield found


def best_of(words: list[str], model: dict) -> list[tuple[bytes, float, float]]:
    """(ids, score, loss of the second best) for words of similar length.

    The same passes as in ``segmentations``, over all words at once: forward for
    the best scores, then backward along the pieces that lose nothing.
    """
    maybe, keys, key_scores, key_ids = model["table"]
    chars = code_points(words, max(map(len, words)))
    size, n = chars.shape
    reach = min(size, model["longest"])
    # By end and length of a piece.
    scores, ids = np.full((size + 1, reach, n), -np.inf), np.zeros((size + 1, reach, n), np.int32)
    for k, found in zip(range(reach), hashes(chars)):
        hit = maybe[found >> np.uint64(44)]
        at = np.minimum(np.searchsorted(keys, found[hit]), len(keys) - 1)
        scores[k + 1:, k][hit] = np.where(keys[at] == found[hit], key_scores[at], -np.inf)
        ids[k + 1:, k][hit] = key_ids[at]
    # A character without a piece stands as a negative id until the end.
    bare = np.isinf(scores[1:, 0])
    n_bytes = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF).astype(int)
    scores[1:, 0] = np.where(bare, BYTE_SCORE * n_bytes, scores[1:, 0])
    ids[1:, 0] = np.where(bare, -1 - chars.astype(np.int32), ids[1:, 0])

    every = np.arange(n)
    best, step, second = np.zeros((size + 1, n)), np.zeros((size + 1, n), int), np.full((size + 1, n), np.inf)
    for end in range(1, size + 1):
        k = min(end, reach)
        ways = best[end - k:end][::-1] + scores[end, :k]
        best[end] = ways.max(0)
        loss = best[end] - ways
        step[end] = k - (loss < EQUAL)[::-1].argmax(0)
        loss[step[end] - 1, every] = np.inf
        second[end] = loss.min(0)
    at = np.array([len(w) for w in words])
    total, least, path = best[at, every], np.full(n, np.inf), []
    while at.any():
        least = np.minimum(least, second[at, every])
        path.append(np.where(at > 0, ids[at, step[at, every] - 1, every], np.iinfo(np.int32).min))
        at = at - step[at, every]
    path = np.array(path[::-1]).T
    used = path > np.iinfo(np.int32).min
    flat, ends = path[used].tobytes(), 4 * used.sum(1).cumsum()
    out = [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
    for i in np.flatnonzero((used & (path < 0)).any(1)):
        whole = [[k] if k >= 0 else [model["bytes"][b] for b in chr(-1 - k).encode()] for k in array("i", out[i])]
        out[i] = array("i", chain.from_iterable(whole)).tobytes()
    return list(zip(out, total.tolist(), least.tolist()))


def segmentations(word: str, model: dict) -> Iterator[tuple[float, list[int], float]]:
    """All segmentations of a word, best first, as (score, ids, what the next
    one loses against the best)."""
    scores, longest, size = model["scores"], model["longest"], len(word)
    best = [0.0] + [-math.inf] * size
    into: list[list] = [[] for _ in range(size + 1)]
    for start in range(size):
        reached = best[start]
        for end in range(start + 1, min(start + longest, size) + 1):
            if found := scores.get(word[start:end]):
                score = found[0]
                into[end].append((start, score, found))
                if reached + score > best[end]:
                    best[end] = reached + score
        if word[start] not in scores:
            ids = [model["bytes"][b] for b in word[start].encode()]
            score = BYTE_SCORE * len(ids)
            into[start + 1].append((start, score, (score, *ids)))
            best[start + 1] = max(best[start + 1], reached + score)
    # Among equal scores the one nearest to the start goes first; else all the
    # orders of a run's pieces would be followed side by side.
    queue, count, top = [(0.0, size, 0, 0.0, None)], 0, best[-1]
    while queue:
        _, at, _, behind, tail = heapq.heappop(queue)
        if not at:
            ids = []
            while tail:
                ids += tail[0][1:]
                tail = tail[1]
            yield behind, ids, queue[0][0] if queue else math.inf
            continue
        for start, score, piece in into[at]:
            count += 1
            loss = round(top - best[start] - score - behind, 6)
            heapq.heappush(queue, (loss, start, count, score + behind, (piece, tail)))


def n_best(word: str, model: dict, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of a word as (score, ids), best first."""
    return [found[:2] for found in islice(segmentations(word, model), n)]


def split(text: str) -> list[str]:
    """The words of a text, which starts with a word mark of its own."""
    return re.findall(" +[^ ]*", " " + text)


def cut(word: str, model: dict) -> list[str]:
    """``word`` in parts between which no piece of the model lies.

    Segmentations of the parts, put together, are those of the word."""
    maybe, keys = model["table"][:2]
    open_at = np.zeros(len(word) + 1, int)
    for k, found in enumerate(islice(hashes(code_points([word], len(word))), model["longest"])):
        at = np.flatnonzero(maybe[found[:, 0] >> np.uint64(44)])
        key = found[at, 0]
        at = at[keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key]
        open_at += np.bincount(at + 1, minlength=len(open_at))[:len(open_at)] - np.bincount(at + k + 1, minlength=len(open_at))[:len(open_at)]
    ends = [*np.flatnonzero(open_at[:-1].cumsum()[1:] == 0) + 1, len(word)]
    return [word[a:b] for a, b in zip([0, *ends], ends)]


class Segmented(dict):
    """Segmentations by word.  Those of long words stay apart, to be dropped soon."""

    def __init__(self):
        super().__init__()
        self.long = {}

    def __missing__(self, word: str):
        return self.long[word]


class Encoder:
    """Segments texts and remembers the words it has met, but for long ones."""

    def __init__(self, model: dict, n: int):
        self.model, self.n, self.known = model, n, Segmented()
        self.short_ways = lru_cache(KEPT_WORDS // 10)(lambda word: n_best(word, model, n))

    def words(self, text: str) -> list[str]:
        words = split(text)
        if max(map(len, words)) < SHORT:
            return words
        return [part for w in words for part in ([w] if len(w) < SHORT else cut(w, self.model))]

    def ways(self, word: str) -> list[tuple[float, list[int]]]:
        return self.short_ways(word) if len(word) < SHORT else n_best(word, self.model, self.n)

    def meet(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, once those that are new are segmented."""
        if len(self.known) >= KEPT_WORDS:
            self.known.clear()
        self.known.long.clear()
        split_texts = [self.words(t) for t in texts]
        new = sorted(set(chain.from_iterable(split_texts)) - self.known.keys(), key=len)
        short = bisect_left(new, SHORT, key=len)
        for k in range(0, short, TOGETHER):
            part = new[k:min(k + TOGETHER, short)]
            self.known.update(zip(part, best_of(part, self.model)))
        for word in new[short:]:
            score, ids, loss = next(segmentations(word, self.model))
            self.known.long[word] = (array("i", ids).tobytes(), score, loss)
        return split_texts

    def text(self, words: list[str]) -> tuple[np.ndarray, float, list]:
        """(ids, score, alternatives) of the words of a text that was met: the best
        segmentation, and the next ones as the words that they segment otherwise."""
        ids, scores, losses = zip(*map(self.known.__getitem__, words))
        total = sum(scores)
        # The next best n - 1 only change words whose own loss is among the n - 1 smallest.
        mixes = [(0.0, ())]
        for i in heapq.nsmallest(self.n - 1, range(len(words)), key=losses.__getitem__):
            ways = [(loss + scores[i] - score, (*changes, (i, other)) if k else changes)
                    for k, (score, other) in enumerate(self.ways(words[i])) for loss, changes in mixes]
            mixes = heapq.nsmallest(self.n, ways, key=lambda way: way[0])
        return np.frombuffer(b"".join(ids), np.int32), total, [
            {"score": total - loss, "changes": [{"word": i, "ids": other} for i, other in sorted(changes)]}
            for loss, changes in mixes[1:]]


def encode(docs: DataFrame, path: str, n: int = N_BEST) -> DataFrame:
    """(doc_id, ids, score, alternatives) for each row of ``docs`` (doc_id, text).

    Null text has null ids; empty text is a single word mark.
    """
    model = load(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(model, n)
        for rows in batches:
            sizes = rows.text.str.len().fillna(0).astype("int64")
            for _, part in rows.groupby(sizes.cumsum() // PORTION):
                words = iter(encoder.meet([t for t in part.text if t is not None]))
                out = [encoder.text(next(words)) if t is not None else (None, None, None) for t in part.text]
                yield pd.DataFrame({"doc_id": part.doc_id.astype("Int64").array, "ids": [o[0] for o in out],
                                    "score": [o[1] for o in out], "alternatives": [o[2] for o in out]})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, f"doc_id long, ids array<int>, score double, alternatives {ALTERNATIVES}")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``text`` to rows with ``ids``; null ids give null."""
    raw = load(path)["raw"]

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else b"".join([raw[k] for k in i.tolist()]).decode("utf-8", "replace")[1:] for i in ids], dtype=object)
    return encoded.withColumn("text", text("ids"))


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Piece ids of each document, with the next best segmentations.

    ``decoded_sha256`` is the hash of the text that the ids give back, to be
    compared with that of the document.
    """
    path = path or model_path()
    found = decode(encode(tables.read(spark, base_dir, "documents"), path), path)
    return found.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")
