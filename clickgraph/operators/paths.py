"""Estimated two-click navigation paths a→b→c, and the fewest clicks from a page to all others.

The clickstream only counts single hops, so a path's traffic is estimated under a
first-order (Markov) assumption: of the clicks arriving at b from a, the share that
continues to c is b's share of outgoing clicks towards c,

    est(a, b, c) = T(a, b) * T(b, c) / W(b),

with T the summed clicks of a pair over all months and W(b) the clicks leaving b.

Joining every in-edge of b with every out-edge of b would emit all pairs around a hub
page.  Instead, for a top-k report, only b's k heaviest in-edges and k heaviest
out-edges can take part: if a were not among them, k other paths through b would be
at least as heavy.  Nor can b's i-th in-edge with its j-th out-edge where i * j > k, for
the same reason, which leaves about k ln k paths per page.  Spark keeps k rows per group
and task before the shuffle, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgraph.operators.graph import all_pages
from clickgraph.session import scratch_path


def two_step_paths(edges: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` estimated paths: ``position, src, mid, dst, est_clicks``.

    Ties are broken by (src, mid, dst) ascending.
    """
    pairs = edges.groupBy("src", "dst").agg(F.sum("weight").alias("t"))
    out_total = pairs.groupBy(F.col("src").alias("mid")).agg(F.sum("t").alias("w_out"))
    incoming = pairs.select(F.col("src").alias("a"), F.col("dst").alias("mid"), F.col("t").alias("t_in"))
    outgoing = pairs.select(F.col("src").alias("mid"), F.col("dst").alias("c"), F.col("t").alias("t_out"))
    w_in = Window.partitionBy("mid").orderBy(F.col("t_in").desc(), F.col("a").asc())
    w_out = Window.partitionBy("mid").orderBy(F.col("t_out").desc(), F.col("c").asc())
    top_in = incoming.withColumn("r_in", F.row_number().over(w_in)).where(F.col("r_in") <= k)
    top_out = outgoing.withColumn("r_out", F.row_number().over(w_out)).where(F.col("r_out") <= k)
    paths = top_in.join(top_out, "mid").where(F.col("r_in") * F.col("r_out") <= k)
    candidates = paths.join(out_total, "mid").select(
        F.col("a").alias("src"),
        "mid",
        F.col("c").alias("dst"),
        # Null for a page that no click leaves, so it is on no path.
        F.try_divide(F.col("t_in") * F.col("t_out"), "w_out").alias("est_clicks"),
    ).where(F.col("est_clicks") > 0)
    order = [F.col("est_clicks").desc(), F.col("src"), F.col("mid"), F.col("dst")]
    top = candidates.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "src", "mid", "dst", "est_clicks"
    )


def click_distance(edges: DataFrame, start: str) -> DataFrame:
    """Fewest clicks from ``start`` to every page: ``page, distance, via``.

    ``via`` is the page before it on a shortest path, the smallest if several are.  Pages
    out of reach, and all pages if ``start`` isn't one, have nulls.

    The search goes outwards one click at a time and stores the pages found at each
    distance in a folder of their own, so that a step reads all earlier ones by one scan.
    """
    spark = edges.sparkSession
    root = scratch_path(spark, "click-distance")
    edges.select("src", "dst").distinct().write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    pages = all_pages(links)

    def level(distance: int) -> str:
        return f"{root}/levels/distance={distance}"

    def reached() -> DataFrame:
        return spark.read.schema("page string, via string, distance int").parquet(f"{root}/levels")

    pages.where(F.col("page") == start).withColumn("via", F.lit(None).cast("string")).write.parquet(level(0))
    distance = 0
    while not spark.read.parquet(level(distance)).isEmpty():
        latest = spark.read.parquet(level(distance)).select(F.col("page").alias("src"))
        found = links.join(latest, "src").groupBy(F.col("dst").alias("page")).agg(F.min("src").alias("via"))
        distance += 1
        found.join(reached(), "page", "left_anti").write.parquet(level(distance))
    return pages.join(reached(), "page", "left").select("page", "distance", "via")
