"""SimHash fingerprints of documents, and the search for near fingerprints.

A text's terms are its pairs of neighbouring words.  Each term's 64-bit hash
votes on the 64 bits of the fingerprint, for a set bit and against a clear one,
with the term's length as its weight, as short pairs are mostly function words.
The share of bits in which two fingerprints agree then estimates the cosine of
their texts' weighted terms.

To find fingerprints within a Hamming radius r, the 64 bits are cut into more
than r blocks.  Two fingerprints that differ in at most r bits agree on all but
r blocks, so one table per choice of the remaining blocks, keyed by their bits,
holds each such pair under a common key.

Everything is built from column functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import BLANK

BITS = 64


def fingerprints(df: DataFrame, keys: list[str], text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``keys`` and the fingerprint ``out`` (bigint) of each row's text.

    Equal texts have equal fingerprints.  Null counts as empty, and empty texts
    share one fingerprint.  Rows that repeat in ``keys`` give one row, with all
    their terms, so equal rows change nothing.
    """
    words = F.split(F.coalesce(F.col(text), F.lit("")), f"{BLANK}+")
    edge = F.array(F.lit(""))
    pairs = F.arrays_zip(F.concat(edge, "_words").alias("_a"), F.concat("_words", edge).alias("_b"))
    # There is always a pair; the outer form keeps Spark from building the
    # pairs a second time to filter out rows without any.
    terms = df.select(*keys, words.alias("_words")).select(*keys, F.inline_outer(pairs)).select(
        *keys, F.xxhash64("_a", "_b").alias("_hash"),
        F.coalesce(F.length("_a") + F.length("_b"), F.lit(0)).cast("long").alias("_weight"))
    # Two bits are counted in one sum, 32 bits apart.
    votes = [F.sum(F.expr(f"_weight * (shiftrightunsigned(_hash, {i}) & {1 + (1 << 32)}L)")).alias(f"_{i}")
             for i in range(32)]
    counts = [F.col(f"_{i}").bitwiseAND(F.lit((1 << 32) - 1)) for i in range(32)]
    counts += [F.shiftrightunsigned(f"_{i}", 32) for i in range(32)]
    bits = [F.when(2 * n > F.col("_total"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0).cast("long"))
            for i, n in enumerate(counts)]
    return (terms.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *votes)
            .select(*keys, reduce(Column.bitwiseOR, bits).alias(out)))


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' weighted terms, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)))


def _tables(fingerprint: Column, radius: int, blocks: int) -> Column:
    """The fingerprint's key in each of the permuted tables."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for n, kept in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in kept)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(n).alias("table"), fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def near(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(query, match, distance): all stored fingerprints within ``radius`` bits.

    Both inputs have a column ``fingerprint``.  Repeated and null ones count
    once and not at all, so a large group of copies is a single row here.
    """
    def keyed(df: DataFrame, name: str) -> DataFrame:
        each = df.select(F.col("fingerprint").alias(name)).distinct().filter(F.col(name).isNotNull())
        return each.select(name, F.explode(_tables(F.col(name), radius, blocks)).alias("key"))
    apart = distance(F.col("query"), F.col("match")).alias("distance")
    return (keyed(queries, "query").join(keyed(stored, "match"), "key")
            .select("query", "match", apart).filter(F.col("distance") <= radius).distinct())
