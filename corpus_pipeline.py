"""Prepare a corpus for training: clean it, mix its sources and encode it.

Each stage takes (spark, docs, base_dir) and works on what the one before kept.
Every stage's result is written before the next one reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from linktime.llm import mixing, near_duplicates, pieces, pii, quality, tables
from linktime.sources.sinks import materialize


def sound_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of poor quality."""
    return quality.keep_sound(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_each(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask personal data."""
    return pii.mask_pii(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights."""
    return mixing.mix(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Turn texts into piece ids."""
    return pieces.encode(docs, pieces.model_path())


STAGES = [
    ("quality rules", sound_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", masked_documents),
    ("source mix", mixed_documents),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = tables.read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
