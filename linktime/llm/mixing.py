"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mix over its share
of the corpus.  A document is repeated as often as a Poisson variable with that
mean says, drawn by inverting its distribution at a uniform number hashed from
the document and a seed.  Every document is drawn on its own, so nothing has to
be counted out, and the same input and seed give the same mix.  Copies are then
shuffled over the whole output.

Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from . import tables

#: Shares of the mix grow as shares of the corpus to this power: small sources
#: are repeated, large ones thinned out.
FLATTEN = 0.7


def uniform(seed: int, *cols: Column) -> Column:
    """A number in (0, 1) hashed from the columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) + 0.5) * F.lit(2.0 ** -53)


def poisson_steps(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... as far as doubles can tell it from 1.

    Built from logarithms, so that large rates don't underflow.
    """
    last = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")

    def step(seen: Column, k: Column) -> Column:
        log = seen["log"] + F.log(rate) - F.log(k.cast("double"))
        total = seen["total"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("total"), F.concat(seen["steps"], F.array(total)).alias("steps"))
    first = F.struct((-rate).alias("log"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), first, step, lambda seen: seen["steps"])
                  ).otherwise(F.array(F.lit(1.0)))


def flattened_weights(sizes: DataFrame, power: float = FLATTEN) -> DataFrame:
    """(source, weight): weights that grow as ``size`` to a power."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), power).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, epochs: float = 1.0) -> DataFrame:
    """``docs`` with each row repeated or left out so that sources meet their weights.

    ``weights`` (source, weight) need not sum to 1; by default they follow
    ``flattened_weights``.  Sizes count code points, and ``epochs`` is the size
    of the mix over that of the corpus.  Sources without a weight are left out;
    null is a source like any other.  Null and empty texts have size 0 and are
    repeated like the rest of their source; equal rows are drawn alike.
    """
    size = F.sum(F.length(F.coalesce(F.col("text"), F.lit("")))).alias("size")
    sizes = materialize(docs.groupBy("source").agg(size), "source_sizes")
    weights = (weights if weights is not None else flattened_weights(sizes)).select(
        F.col("source").alias("_source"), F.col("weight").alias("_weight"))
    shares = sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")))
    total = shares.agg(F.sum("size").alias("size"), F.sum("_weight").alias("weight")).first()
    whole, scale = float(total["size"] or 0), float(total["weight"] or 0)
    rate = F.when(F.col("size") > 0, F.col("_weight") / F.lit(scale or 1.0) * F.lit(epochs * whole) / F.col("size")
                  ).otherwise(F.lit(float(epochs)))
    drawn = materialize(shares.select("_source", rate.alias("_rate")).select("_source", poisson_steps(F.col("_rate")).alias("_steps")),
                        "source_rates")
    # Each row stays in a struct, so its columns may have any names.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "source", "doc_id", F.xxhash64("text").alias("hash"))
    at = uniform(seed, F.col("doc_id"), F.col("hash"))
    copies = F.size(F.filter("_steps", lambda p: p < F.col("at")))
    repeated = (rows.withColumn("at", at).join(drawn, F.col("source").eqNullSafe(F.col("_source")))
                .withColumn("copies", copies).filter(F.col("copies") > 0)
                .select("row", "doc_id", "hash", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    order = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("hash"), F.col("copy"))
    return repeated.select("row", order.alias("order")).repartition("order").sortWithinPartitions("order").select("row.*")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with its sources brought closer together in size."""
    return mix(tables.read(spark, base_dir, "documents"))
