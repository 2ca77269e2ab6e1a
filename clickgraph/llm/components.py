"""Connected components of a graph whose links fill a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of
    ``links`` (``a``, ``b``).

    In each round every node links its neighbours to the smallest of them, first the larger
    and then the smaller ones, until each component is a star.  Aggregations alone decide the
    smallest neighbour, so a node with very many links never fills a task.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "components")
    links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{path}/0")
    links, before, turn = spark.read.parquet(f"{path}/0"), None, 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.union(least.select("a", "least")).filter("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = smaller.union(least.select("a", "least")).filter("a != b").distinct()
        turn += 1
        smaller.write.parquet(f"{path}/{turn}")
        links = spark.read.parquet(f"{path}/{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
        before = state
