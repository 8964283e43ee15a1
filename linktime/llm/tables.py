"""Reading and joining the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


#: White space between words, as a character class: space, tab, line ends, vertical tab, form feed.
BLANK = r"[\x20\x09-\x0D]"

#: A group with more than this share of all rows is large; there are fewer than 1000 such.
LARGE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per key, with its ``size``.

    Both are stored tables whose keys are never null, and sizes add up to the
    number of rows.  Large groups are fewer than 1 / ``LARGE``, so they are
    broadcast, and their rows stay where they are.
    """
    least = rows.count() * LARGE
    large = F.broadcast(groups.filter(F.col("size") > least))
    rest = rows.join(large.select(*keys), keys, "left_anti").join(groups.filter(F.col("size") <= least), keys)
    return rows.join(large, keys).unionByName(rest)
