"""Estimates over the clickstream: distinct pages, rank quantiles, heavy pairs and
PageRank by random surfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgraph.operators import cleaning, estimates, pagerank
from clickgraph.plans.clickstream import edges, records


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct target pages per wiki and month (within a few percent)."""
    valid = cleaning.valid_rows(records(spark, data_dir))
    return estimates.approx_distinct(valid, ["lang", "period"], "curr_page")


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 0.999 of the textbook PageRank."""
    ranks = pagerank.rank_graph(edges(spark, data_dir), pagerank.TEXTBOOK)
    return estimates.rank_quantiles(ranks)


def approx_top_pairs(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Page pairs carrying at least ``share`` of all clicks."""
    return estimates.heavy_pairs(edges(spark, data_dir), share)


def random_walk_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank with redistributed dangling rank, estimated by simulated surfers."""
    return estimates.random_walk_ranks(edges(spark, data_dir))
