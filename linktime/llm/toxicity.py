"""Score documents for toxicity with weak supervision.

Many weak voters look at a text: lexicons, each a list of words and word starts
that toxic texts use more often, and patterns such as insults that address the
reader.  A generative label model estimates from their votes alone how often
each one fires on toxic and on clean texts, and how far voters repeat each
other; the votes of correlated voters count less.  Its posterior labels train a
linear classifier over all terms, which then scores every document.

The lexicons and the classifier are fitted on at most ``SAMPLE`` labelled
documents; scoring covers the whole text of every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from . import tables

SAMPLE = 20_000
TERMS = 1500
LEXICONS = 12
#: How many times as often a term must stand in toxic texts as in clean ones.
RATIO = 4
#: Standard deviations by which it must do so beyond chance.
EXCESS = 3.0
#: Letters of a word's start that count as a term of their own.
START = 7
#: A score from which a document is called toxic.
TOXIC = 0.3

PATTERNS = [
    r"\b(?:you|you're|they) (?:are |were )?(?:an? |all |such an? )?(?:idiot|moron|stupid|loser|clown|scum|trash|pathetic)",
    r"\b(?:idiot|moron|stupid|loser|clown|scum|trash|pathetic|worthless|disgusting)",
    r"\b(?:kill yourself|shut up|go to hell|drop dead)\b",
    r"\b(?:idiota|imbécil|estúpido|basura|imbécile|ordure|abschaum|dummkopf|versager)",
]


def terms(text: str | None) -> set[str]:
    """Lower-case words and the starts (with *) of longer ones."""
    words = set(re.findall(r"\w+", (text or "").lower()))
    return words | {f"{w[:START]}*" for w in words if len(w) > START}


def choose_terms(sample: DataFrame) -> list[str]:
    """Terms that toxic texts of the sample (text, toxic) have most in excess."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen = {t: Counter() for t in (0, 1)}
            for text, toxic in zip(rows.text, rows.toxic):
                seen[toxic].update(terms(text))
            for toxic, found in seen.items():
                yield pd.DataFrame({"term": list(found), "toxic": toxic, "n": list(found.values())})
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    found = sample.mapInPandas(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    bad, good = F.col("bad") / max(sizes.get(1, 0), 1), F.col("good") / max(sizes.get(0, 0), 1)
    # How far the difference lies beyond chance.
    excess = (bad - good) / F.sqrt((bad + good) / max(sizes.get(1, 0), 1) + 1e-9)
    often = (bad + 0.5 / max(sizes.get(1, 0), 1)) > RATIO * (good + 0.5 / max(sizes.get(0, 0), 1))
    best = found.filter((F.col("bad") >= 3) & often).withColumn("excess", excess).orderBy(F.desc("excess"), "term").limit(TERMS)
    return [r.term for r in best.collect() if r.excess > EXCESS]


def features(texts, index: dict[str, int]) -> np.ndarray:
    """One row per text: which chosen terms and which patterns it has."""
    out = np.zeros((len(texts), len(index) + len(PATTERNS)), np.float32)
    for row, text in enumerate(texts):
        out[row, [index[t] for t in terms(text) & index.keys()]] = 1
        lower = (text or "").lower()
        out[row, len(index):] = [bool(re.search(p, lower)) for p in PATTERNS]
    return out


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior P(toxic) of each row of 0/1 votes, by expectation-maximisation.

    It starts from known labels, which fix what the two classes mean, and then
    follows the votes alone.  A voter's evidence is divided by how many voters it repeats: 1 plus its correlations with the
    others among texts of one class.
    """
    posterior = np.clip(start.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        share = posterior.mean()
        fires = [(w @ votes + 0.5) / (w.sum() + 1) for w in (1 - posterior, posterior)]
        rest = votes - (np.outer(posterior, fires[1]) + np.outer(1 - posterior, fires[0]))
        spread = np.sqrt((rest ** 2).mean(0)) + 1e-6
        together = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + np.clip(together, 0, 1).sum(0))
        yes = np.log(fires[1] / fires[0]) * weight
        no = np.log((1 - fires[1]) / (1 - fires[0])) * weight
        odds = np.log(share / (1 - share)) + votes @ yes + (1 - votes) @ no
        posterior = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
    return posterior


def train(x: np.ndarray, labels: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression on soft labels."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, speed = np.zeros((2, x.shape[1]), np.float32)  # as x, which would be copied each time else
    step = np.float32(4 / max(1.0, float((x ** 2).sum(1).mean())))
    labels, decay = labels.astype(np.float32), np.float32(decay)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - labels
        speed = np.float32(0.9) * speed - step * (x.T @ error / np.float32(len(x)) + decay * weights)
        weights = weights + speed
    return weights


def fit(labelled: DataFrame) -> tuple[dict[str, int], np.ndarray]:
    """(terms, weights) from labelled documents (text, toxic)."""
    sample = materialize(labelled, "toxicity_sample")
    index = {t: i for i, t in enumerate(choose_terms(sample))}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"on": [np.flatnonzero(r).astype(np.int32) for r in features(part.text, index)],
                                "toxic": part.toxic})
    known = sample.mapInPandas(rows, "on array<int>, toxic int").toPandas()
    held = known["on"]
    x = np.zeros((len(held), len(index) + len(PATTERNS)), np.float32)
    for row, on in enumerate(held):
        x[row, on] = 1
    if not len(x):
        return index, np.append(np.zeros(x.shape[1]), -3.0)
    lexicons = [x[:, :len(index)][:, k::LEXICONS].any(1) for k in range(min(LEXICONS, len(index)))]
    votes = np.column_stack([*lexicons, x[:, len(index):]]).astype(float)
    return index, train(x, label_model(votes, known["toxic"].to_numpy()))


def score(docs: DataFrame, model: tuple[dict[str, int], np.ndarray]) -> DataFrame:
    """Add ``score``, from 0 to 1; null text counts as empty."""
    index, weights = model

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        parts = [features(texts[k:k + 500], index) @ weights[:-1] for k in range(0, len(texts), 500)]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]) + weights[-1], -30, 30))))
    return docs.withColumn("score", scored("text"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document.

    A quarter of the documents, by a checksum of their id, is held out: their
    labels are never read.
    """
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = (tables.read(spark, base_dir, "labels").filter(~held_out & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    # At most SAMPLE pairs of numbers.
    model = fit(docs.join(F.broadcast(labels), "doc_id").select("text", "toxic"))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
