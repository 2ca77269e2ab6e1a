"""Aggregates over the edge table ``(src, dst, weight)``.

The link graph is a directed, weighted multigraph: repeated pairs stay separate edge
rows.  Every aggregate here is a hash aggregation with a map-side partial step, so a
hub page that sources a large share of all rows is pre-combined in every task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjacency_lists(edges: DataFrame, *keys: str) -> DataFrame:
    """Each source's out-links as (dst, weight) structs, repeats kept, sorted by dst then weight."""
    return edges.groupBy(*keys, "src").agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("links")
    ).withColumnRenamed("src", "page")


def link_targets(edges: DataFrame, *keys: str) -> DataFrame:
    """Each source's link targets, repeats kept, sorted by code point."""
    return edges.groupBy(*keys, "src").agg(
        F.sort_array(F.collect_list("dst")).alias("links")
    ).withColumnRenamed("src", "page")


def out_degree(edges: DataFrame) -> DataFrame:
    """Number of edge rows leaving each source."""
    return edges.groupBy(F.col("src").alias("page")).agg(F.count(F.lit(1)).alias("out_degree"))


def out_weight(edges: DataFrame) -> DataFrame:
    """Summed clicks leaving each source."""
    return edges.groupBy(F.col("src").alias("page")).agg(F.sum("weight").alias("out_weight"))


def in_weight(edges: DataFrame) -> DataFrame:
    """Summed clicks arriving at each target."""
    return edges.groupBy(F.col("dst").alias("page")).agg(F.sum("weight").alias("in_weight"))


def in_links(edges: DataFrame) -> DataFrame:
    """The distinct sources linking to each target, sorted by code point.

    Pairs are de-duplicated first (a partially aggregated shuffle), so the final
    collection per target only sees one row per distinct source.
    """
    pairs = edges.select("src", "dst").distinct()
    return pairs.groupBy(F.col("dst").alias("page")).agg(
        F.sort_array(F.collect_list("src")).alias("sources")
    )


def all_pages(edges: DataFrame, *keys: str) -> DataFrame:
    """Every title that is a source or a target (N pages)."""
    return (
        edges.select(*keys, F.col("src").alias("page"))
        .union(edges.select(*keys, F.col("dst").alias("page")))
        .distinct()
    )


def page_roles(edges: DataFrame, *keys: str) -> DataFrame:
    """One row per page with flags ``is_src`` and ``is_dst``."""
    stacked = edges.select(*keys, F.col("src").alias("page"), F.lit(True).alias("s"), F.lit(False).alias("d")).union(
        edges.select(*keys, F.col("dst").alias("page"), F.lit(False).alias("s"), F.lit(True).alias("d"))
    )
    return stacked.groupBy(*keys, "page").agg(F.max("s").alias("is_src"), F.max("d").alias("is_dst"))


def page_link_summary(edges: DataFrame) -> DataFrame:
    """Per page: out/in edge rows, distinct out/in neighbours and out/in click weight.

    Each edge is stacked once per direction and combined per (page, direction,
    neighbour) before the per-page totals, so no page's neighbour list is ever held
    in one place.
    """
    stacked = edges.select(
        F.col("src").alias("page"), F.lit(True).alias("out"), F.col("dst").alias("other"), "weight"
    ).union(edges.select(F.col("dst").alias("page"), F.lit(False).alias("out"), F.col("src").alias("other"), "weight"))
    per_neighbour = stacked.groupBy("page", "out", "other").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("w")
    )
    out = F.col("out")
    return per_neighbour.groupBy("page").agg(
        F.coalesce(F.sum(F.when(out, F.col("rows"))), F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce(F.sum(F.when(~out, F.col("rows"))), F.lit(0)).cast("bigint").alias("in_degree"),
        F.count_if(out).alias("out_pages"),
        F.count_if(~out).alias("in_pages"),
        F.coalesce(F.sum(F.when(out, F.col("w"))), F.lit(0.0)).alias("out_weight"),
        F.coalesce(F.sum(F.when(~out, F.col("w"))), F.lit(0.0)).alias("in_weight"),
    )


def dangling_pages(edges: DataFrame) -> DataFrame:
    """Targets that are never a source, with their incoming rows and weight."""
    incoming = edges.groupBy(F.col("dst").alias("page")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("weight").alias("in_weight")
    )
    sources = edges.select(F.col("src").alias("page")).distinct()
    return incoming.join(sources, "page", "left_anti")


def orphan_pages(edges: DataFrame) -> DataFrame:
    """Sources that are never a target, with their outgoing rows and weight."""
    outgoing = edges.groupBy(F.col("src").alias("page")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("weight").alias("out_weight")
    )
    targets = edges.select(F.col("dst").alias("page")).distinct()
    return outgoing.join(targets, "page", "left_anti")


def pair_totals(edges: DataFrame, *keys: str) -> DataFrame:
    """Summed weight and row count per (src, dst)."""
    return edges.groupBy(*keys, "src", "dst").agg(
        F.sum("weight").alias("clicks"), F.count(F.lit(1)).alias("rows")
    )


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs {a, b} with edges both ways, with the clicks each way.

    Each edge is keyed by its unordered pair (smaller title first), so one aggregation
    finds both directions; no self-join of the edge table is needed.
    """
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    forward = F.col("src") == a
    keyed = edges.where(F.col("src") != F.col("dst")).select(
        a.alias("page_a"), b.alias("page_b"), forward.alias("forward"), "weight"
    )
    return (
        keyed.groupBy("page_a", "page_b")
        .agg(
            F.sum(F.when(F.col("forward"), F.col("weight"))).alias("clicks_ab"),
            F.sum(F.when(~F.col("forward"), F.col("weight"))).alias("clicks_ba"),
            F.count_if(F.col("forward")).alias("n_ab"),
            F.count_if(~F.col("forward")).alias("n_ba"),
        )
        .where((F.col("n_ab") > 0) & (F.col("n_ba") > 0))
        .select("page_a", "page_b", "clicks_ab", "clicks_ba")
    )


def duplicate_pairs(edges_with_period: DataFrame) -> DataFrame:
    """(period, src, dst) groups held by two or more edge rows."""
    return (
        edges_with_period.groupBy("period", "src", "dst")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("weight").alias("distinct_counts"),
            F.min("weight").alias("min_clicks"),
            F.max("weight").alias("max_clicks"),
            F.sum("weight").alias("total_clicks"),
        )
        .where(F.col("copies") >= 2)
    )


def graph_size_summary(edges_by_lang: DataFrame, langs: DataFrame) -> DataFrame:
    """Per wiki: edge rows, distinct pairs, pages, sources, dangling and orphan pages.

    ``langs`` lists every wiki to report, so a wiki whose cleaned graph is empty gets
    zeros rather than no row.
    """
    counts = edges_by_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("edge_rows"))
    pairs = (
        edges_by_lang.select("lang", "src", "dst").distinct().groupBy("lang")
        .agg(F.count(F.lit(1)).alias("distinct_pairs"))
    )
    roles = page_roles(edges_by_lang, "lang").groupBy("lang").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("is_src")).alias("sources"),
        F.count_if(~F.col("is_src")).alias("dangling"),
        F.count_if(~F.col("is_dst")).alias("orphans"),
    )
    cols = ["edge_rows", "distinct_pairs", "pages", "sources", "dangling", "orphans"]
    joined = langs.join(counts, "lang", "left").join(pairs, "lang", "left").join(roles, "lang", "left")
    return joined.select("lang", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
