"""Find documents whose texts are the same but for white space.

Texts are normalised (every run of white space is one space) and grouped by 128
bits of their hash.  Texts with equal hashes are compared byte by byte; if a
hash stands for several texts, these become groups of their own.  The document
with the smallest id stays for its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from . import tables


def normal(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{tables.BLANK}+", " ")


def content_hash(sha256: Column) -> Column:
    """The first 128 bits."""
    return F.left(sha256, F.lit(32))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of ``docs`` (doc_id, text).

    One row of each group is kept: that with the smallest id, and any one of
    those that repeat this id.  A row without an id stays only if its whole
    group has none; ``keep_id`` is then null.  Null texts count as empty.
    ``docs.join(found.filter("kept"), "doc_id", "left_semi")`` drops the copies
    where ids are unique.
    """
    texts = docs.select("doc_id", normal(F.col("text")).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256)).withColumn("hash", content_hash(F.col("text_sha256")))
    # Equal texts meet within each task first, so a text with many copies is shuffled once a task.
    clashing = materialize(texts.select("hash", "text").distinct().groupBy("hash").agg(F.count("*").alias("n_texts"))
                           .filter("n_texts > 1"), "clashing_hashes")
    # Stored, as the numbers of rows must not change when a task runs again.
    rows = materialize(texts.join(clashing, "hash", "left").select(
        "doc_id", "text_sha256", "hash", F.when(F.col("n_texts").isNotNull(), F.col("text")).otherwise("").alias("of_hash"),
        F.monotonically_increasing_id().alias("row")), "text_hashes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    groups = materialize(rows.groupBy("hash", "of_hash").agg(F.count("*").alias("size"), first), "text_groups")
    return tables.join_groups(rows, groups, ["hash", "of_hash"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def grouped_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with the same text."""
    return exact_duplicates(tables.read(spark, base_dir, "documents"))
