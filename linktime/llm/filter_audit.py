"""How document filters interact: what each removes, by the order in which they run.

Every document fails some of five filters.  Counts of documents by part and by
the set of filters they fail are all that is needed to tell, for any order of
the filters, what each step removes.  The counts of a part form a tensor with
one axis of length two (pass, fail) per filter.  A step is a contraction that
takes "pass" on the axes of earlier filters, "fail" on its own, and both on
those that follow.

The documents are read once.  What comes after works on at most 32 counts a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from . import tables

FILTERS = "ABCDE"
#: How a contraction weighs the passing and the failing half of an axis.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
#: Parts whose tensors are contracted together.
PARTS = 200

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails the filters that need no other text: few words (A),
    repeated words (B), capitals (C), symbols (D)."""
    words = F.filter(F.split(text, f"{tables.BLANK}+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, A to E, good, toxic) for each row of ``docs``.

    A document fails E when one with a smaller id has the same text.  Rows that
    repeat both an id and its text pass or fail together, and a row without an
    id passes.  A document counts as good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
                       *[c.alias(name) for name, c in text_failures(text).items()])
    rows = materialize(rows, "filter_failures")
    # Joined by id and text together, a text that many documents share is no hot key.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .select("part", *FILTERS[:4], (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def contract(counts: np.ndarray, chosen: list[list[tuple[int, int]]]) -> np.ndarray:
    """Sums of ``counts`` [part, measure, A, B, C, D, E] for each choice of halves."""
    return np.einsum("pmabcde,ra,rb,rc,rd,re->pmr", counts, *np.moveaxis(np.array(chosen, np.int64), 1, 0))


def steps_of(parts: list[str], counts: np.ndarray) -> pd.DataFrame:
    """The rows of ``STEPS``; measures are all, good and toxic documents."""
    steps = [(order, i, f) for order in map("".join, permutations(FILTERS)) for i, f in enumerate(order)]

    def choose(earlier: tuple[int, int], own: tuple[int, int], later: tuple[int, int]) -> np.ndarray:
        return contract(counts, [[own if f == mine else earlier if f in order[:i] else later for f in FILTERS]
                                 for order, i, mine in steps])
    removed = choose(PASS, FAIL, ALL)
    own = np.array([[mine == f for order, i, mine in steps] for f in FILTERS], np.int64)
    columns = {"kept": choose(PASS, PASS, ALL)[:, 0], "removed": removed[:, 0],
               "redundant": (choose(ALL, FAIL, ALL) - removed)[:, 0], "unique_fails": choose(PASS, FAIL, PASS)[:, 0],
               "good_lost": removed[:, 1], "toxic_lost": removed[:, 2], "shapley": removed[:, 0] @ own.T @ own}
    return pd.DataFrame({"part": np.repeat(np.array(parts, object), len(steps)),
                         "filter_order": [order for order, i, f in steps] * len(parts),
                         "step": [i + 1 for order, i, f in steps] * len(parts),
                         **{name: values.ravel() for name, values in columns.items()}})


def interactions(failed: DataFrame) -> DataFrame:
    """``STEPS`` for every part and order of the filters, from rows of :func:`failures`.

    No rows give no parts.
    """
    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), PARTS):
                some = rows[at:at + PARTS]
                counts = np.zeros((len(some), 3, 2 ** len(FILTERS)), np.int64)
                for part, cells in enumerate(some.cells):
                    for cell in cells:
                        counts[part, :, cell["cell"]] = cell["n"], cell["good"], cell["toxic"]
                yield steps_of(list(some.part), counts.reshape(-1, 3, *[2] * len(FILTERS)))
    cell = sum(F.col(f).cast("int") * 2 ** i for i, f in enumerate(reversed(FILTERS)))
    cells = failed.groupBy("part", cell.alias("cell")).agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("int")).alias("good"), F.sum(F.col("toxic").cast("int")).alias("toxic"))
    return cells.groupBy("part").agg(F.collect_list(F.struct("cell", "n", "good", "toxic")).alias("cells")).mapInPandas(steps, STEPS)


def audited_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each filter removes from the documents of each language, in every order."""
    return interactions(failures(tables.read(spark, base_dir, "documents"), tables.read(spark, base_dir, "labels")))
