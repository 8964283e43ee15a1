"""Inputs shared by many jobs, built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables
from ..sources.links import link_index, link_priors
from ..sources.observations import valid_observations


def n_links(spark: SparkSession, base_dir: str) -> int:
    """Number of road links; valid node indexes are 0..n-1."""
    return tables.road_links(spark, base_dir).count()


def indexed_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_index(tables.road_links(spark, base_dir))


def priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """(node, link_id, k, theta, mean) prior per link."""
    return link_priors(indexed_links(spark, base_dir))


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid observations with weights filled."""
    return valid_observations(tables.slice_observations(spark, base_dir), n_links(spark, base_dir))
