"""Reject documents whose statistics lie far from those of their kind.

Two plain rules come first: a document needs ``MIN_WORDS`` words, and at most
half of them may stand in repeated three-word windows.  For the rest, each
document is a vector of transformed statistics.  For every language and source
the minimum covariance determinant gives a centre and a covariance that
outliers don't move: those of the ``CORE`` share of documents that lie closest
together.  Documents beyond a Mahalanobis distance are rejected.  Each source's
estimate also counts ``PRIOR`` documents typical of its language, so one with few
documents is judged nearly as its language is, and one with many by its own.

The closest share is found by concentration steps: take the distances under the
last estimate, keep the smallest, and estimate again.  Distances are counted in
narrow bins that hold sums and products, so a step is one aggregation over all
documents, and a group of any size ends as a bounded number of rows.
"""

from __future__ import annotations

import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from . import tables

MIN_WORDS = 50
CORE = 0.75
STEPS = 4
#: Share of clean documents of a normal kind that the distance lets pass: it may
#: cost one in ten thousand.
PASS = 0.9999
#: Smallest spread of each statistic that counts, as many don't vary at all: what one
#: symbol changes in some 200 words, one repeated line in ten, one window in 130 words.
FLOORS = [0.1, 0.03, 0.1, 0.15]
SIZE = len(FLOORS)
#: Documents typical of the language that count in the estimate of each source.
PRIOR = 100

STATS = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,n_lines:long>"
CORES = "lang string, group string, n double, centre array<double>, moments array<double>"
PARAMS = "lang string, group string, centre array<double>, inverse array<double>"


def text_stats(text: str | None) -> tuple[int, ...]:
    """The fields of ``STATS``; words lie between spaces and \\t to \\r."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = end = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeated, len(lines))


def with_stats(docs: DataFrame) -> DataFrame:
    """Add the column ``_stats``; null text counts as empty."""
    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
        return pd.DataFrame([text_stats(t) for t in texts], columns=names, dtype="int64")
    return docs.withColumn("_stats", stats("text"))


def base_failed() -> Column:
    return (F.col("_stats.n_words") < MIN_WORDS) | (2 * F.col("_stats.n_repeat_words") > F.col("_stats.n_words"))


def _vector() -> Column:
    s = {k: F.col(f"_stats.{k}").cast("double") for k in
         ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")}
    share = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    return F.array(F.log1p(share(s["word_chars"], s["n_words"])), F.sqrt(share(s["n_symbols"], s["word_chars"])),
                   share(s["n_dup_lines"], s["n_lines"]), F.sqrt(share(s["n_repeat_words"], s["n_words"])))


def _distance() -> Column:
    """Squared distance of ``_x`` under the joined ``centre`` and ``inverse``."""
    d = [F.col("_x")[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum((d[i] * d[j] * F.col("inverse")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def concentrate(bins: pd.DataFrame) -> pd.DataFrame:
    """One group's core from its distance bins: size, centre and mean products."""
    bins = bins.sort_values("bin")
    n = bins.n.to_numpy(float)
    inner = np.searchsorted(np.cumsum(n), CORE * n.sum()) + 1
    count = n[:inner].sum()
    return pd.DataFrame({"lang": bins.lang[:1], "group": bins.group[:1], "n": count,
                         "centre": [np.stack(bins.sums[:inner]).sum(0) / count],
                         "moments": [np.stack(bins.products[:inner]).sum(0) / count]})


def shrink(cores: pd.DataFrame) -> pd.DataFrame:
    """The estimates of one language's groups from their cores."""
    n = cores.n.to_numpy()[:, None]
    centre, moments = (((n * x + PRIOR * (n * x).sum(0) / n.sum()) / (n + PRIOR)) for x in (np.stack(cores.centre), np.stack(cores.moments)))
    spread = moments.reshape(-1, SIZE, SIZE) - centre[:, :, None] * centre[:, None, :]
    inverse = np.linalg.inv(spread + np.diag(np.square(FLOORS)))
    return pd.DataFrame({"lang": cores.lang, "group": cores.group, "centre": list(centre), "inverse": list(inverse.reshape(-1, SIZE * SIZE))})


def _keys() -> list[Column]:
    return [F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("group")]


def fit(stats: DataFrame) -> DataFrame:
    """Estimates (``PARAMS``) from rows with lang, source and ``_stats``.

    Rows that fail the plain rules don't take part.
    """
    points = materialize(stats.filter(~base_failed()).select(*_keys(), _vector().alias("_x")), "quality_points")
    medians = points.groupBy("lang").agg(F.array(*(F.percentile_approx(F.col("_x")[i], 0.5) for i in range(SIZE))).alias("centre"))
    start = [1 / FLOORS[i] ** 2 if i == j else 0.0 for i in range(SIZE) for j in range(SIZE)]
    found = (points.select("lang", "group").distinct().join(medians, "lang")
             .select("lang", "group", "centre", F.array(*map(F.lit, start)).alias("inverse")))
    at = F.floor(32 * F.log2(_distance() + 1e-6)).alias("bin")
    sums = [F.sum(F.col("_x")[i]) for i in range(SIZE)]
    products = [F.sum(F.col("_x")[i] * F.col("_x")[j]) for i in range(SIZE) for j in range(SIZE)]
    for _ in range(STEPS):
        found = materialize(found, "quality_estimates")
        bins = (points.join(found, ["lang", "group"]).select("lang", "group", "_x", at).groupBy("lang", "group", "bin")
                .agg(F.count("*").alias("n"), F.array(*sums).alias("sums"), F.array(*products).alias("products")))
        found = bins.groupBy("lang", "group").applyInPandas(concentrate, CORES).groupBy("lang").applyInPandas(shrink, PARAMS)
    return materialize(scaled(points, materialize(found, "quality_estimates")), "quality_estimates")


def scaled(points: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with inverses scaled so that the median squared distance of a
    group is at most that of a normal kind.

    The closest documents alone spread too little.  Where the floors already make
    distances smaller, they stay as they are.
    """
    own = (points.join(found, ["lang", "group"]).withColumn("_d", _distance()).groupBy("lang", "group")
           .agg(F.count("*").alias("n"), F.percentile_approx("_d", 0.5).alias("median")))
    typical = own.groupBy("lang").agg((F.sum(F.col("n") * F.col("median")) / F.sum("n")).alias("typical"))
    median = (F.col("n") * F.col("median") + PRIOR * F.col("typical")) / (F.col("n") + PRIOR)
    widths = own.join(typical, "lang").select("lang", "group", F.greatest(F.lit(1.0), median / quantile(0.5)).alias("width"))
    return found.join(widths, ["lang", "group"]).select(
        "lang", "group", "centre", F.transform("inverse", lambda x: x / F.col("width")).alias("inverse"))


def quantile(share: float) -> float:
    """Quantile of the squared distance of a normal kind (Wilson and Hilferty)."""
    part = 2 / (9 * SIZE)
    return SIZE * (1 - part + NormalDist().inv_cdf(share) * math.sqrt(part)) ** 3


def judged(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``_base_failed`` and ``_kept`` to rows with ``_stats``.

    A row whose group has no estimate passes on the plain rules alone.
    """
    estimates = found.select(F.col("lang").alias("_l"), F.col("group").alias("_g"), "centre", "inverse")
    lang, group = _keys()
    far = F.coalesce(_distance() > quantile(PASS), F.lit(False))
    return (docs.withColumn("_x", _vector()).join(estimates, (lang == F.col("_l")) & (group == F.col("_g")), "left")
            .withColumn("_base_failed", base_failed()).withColumn("_kept", ~F.col("_base_failed") & ~far)
            .drop("_l", "_g", "centre", "inverse", "_x"))


def keep_sound(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any others) that pass.

    Null and empty texts have too few words.  Equal rows are judged alike.
    """
    rows = with_stats(docs.select("lang", "source", "text")).drop("text")
    model = fit(materialize(rows, "quality_stats"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    inner = docs.select(F.struct(*columns).alias("_row"), "lang", "source", "text")
    return judged(with_stats(inner), model).filter("_kept").select("_row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of each document."""
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "lang", "source", "text")
    stats = materialize(with_stats(docs).drop("text"), "quality_stats")
    return judged(stats, fit(stats)).select(
        "doc_id", *(f"_stats.{k}" for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))
