"""Link-graph reports over one wiki's cleaned clickstream (default ``lang='zh'``).

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the graph is the
edge table ``(src, dst, weight)`` of the cleaned rows over all months, repeated rows
kept as separate edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgraph.operators import cleaning, graph, paths
from clickgraph.operators.ranking import top_k, top_k_per_group
from clickgraph.plans.clickstream import DEFAULT_LANG, edges, records
from clickgraph.plans.sql import CLEAN_EDGES_PREFIX, CLEANED_ROWS, VALID_ROWS


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's out-links as (dst, weight), repeats kept, sorted."""
    return graph.adjacency_lists(edges(spark, data_dir))


ADJACENCY_LISTS_SQL = CLEAN_EDGES_PREFIX + """
SELECT src AS page, list_sort(list({'dst': dst, 'weight': weight})) AS links
FROM edges GROUP BY src"""


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of edge rows leaving each source page (repeats counted)."""
    return graph.out_degree(edges(spark, data_dir))


OUT_DEGREE_SQL = CLEAN_EDGES_PREFIX + """
SELECT src AS page, count(*) AS out_degree FROM edges GROUP BY src"""


def out_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed clicks leaving each source page."""
    return graph.out_weight(edges(spark, data_dir))


OUT_WEIGHT_SQL = CLEAN_EDGES_PREFIX + """
SELECT src AS page, sum(weight) AS out_weight FROM edges GROUP BY src"""


def source_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct source pages per wiki (0 for a wiki without edges)."""
    recs = records(spark, data_dir)
    langs = recs.select("lang").distinct()
    clean = cleaning.clean_clickstream(recs, None)
    counts = clean.groupBy("lang").agg(F.count_distinct("prev_page").alias("sources"))
    return langs.join(counts, "lang", "left").select(
        "lang", F.coalesce(F.col("sources"), F.lit(0)).cast("bigint").alias("sources")
    )


SOURCE_PAGE_COUNT_SQL = "WITH " + VALID_ROWS + ",\n" + CLEANED_ROWS + """
SELECT l.lang, coalesce(c.sources, 0) AS sources
FROM (SELECT DISTINCT lang FROM click_records) l
LEFT JOIN (SELECT lang, count(DISTINCT prev_page) AS sources FROM cleaned GROUP BY lang) c USING (lang)"""


def in_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed clicks arriving at each target page."""
    return graph.in_weight(edges(spark, data_dir))


IN_WEIGHT_SQL = CLEAN_EDGES_PREFIX + """
SELECT dst AS page, sum(weight) AS in_weight FROM edges GROUP BY dst"""


def in_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every target page, the sorted distinct pages linking to it."""
    return graph.in_links(edges(spark, data_dir))


IN_LINKS_SQL = CLEAN_EDGES_PREFIX + """
SELECT dst AS page, list_sort(list(DISTINCT src)) AS sources FROM edges GROUP BY dst"""


def all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of the cleaned graph, sources and targets alike."""
    return graph.all_pages(edges(spark, data_dir))


ALL_PAGES_SQL = CLEAN_EDGES_PREFIX + """
SELECT src AS page FROM edges UNION SELECT dst FROM edges"""


def page_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: edge rows, distinct neighbours and click weight in each direction."""
    return graph.page_link_summary(edges(spark, data_dir))


PAGE_LINK_SUMMARY_SQL = CLEAN_EDGES_PREFIX + """,
pages AS (SELECT src AS page FROM edges UNION SELECT dst FROM edges),
o AS (SELECT src AS page, count(*) AS n, count(DISTINCT dst) AS d, sum(weight) AS w FROM edges GROUP BY src),
i AS (SELECT dst AS page, count(*) AS n, count(DISTINCT src) AS d, sum(weight) AS w FROM edges GROUP BY dst)
SELECT p.page, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree,
       coalesce(o.d, 0) AS out_pages, coalesce(i.d, 0) AS in_pages,
       coalesce(o.w, 0.0) AS out_weight, coalesce(i.w, 0.0) AS in_weight
FROM pages p LEFT JOIN o USING (page) LEFT JOIN i USING (page)"""


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that receive clicks but have no out-links."""
    return graph.dangling_pages(edges(spark, data_dir))


DANGLING_PAGES_SQL = CLEAN_EDGES_PREFIX + """
SELECT dst AS page, count(*) AS in_degree, sum(weight) AS in_weight FROM edges
WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst"""


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that link out but are never linked to."""
    return graph.orphan_pages(edges(spark, data_dir))


ORPHAN_PAGES_SQL = CLEAN_EDGES_PREFIX + """
SELECT src AS page, count(*) AS out_degree, sum(weight) AS out_weight FROM edges
WHERE src NOT IN (SELECT dst FROM edges) GROUP BY src"""


def graph_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki: edge rows, distinct pairs, pages, sources, dangling and orphan pages."""
    recs = records(spark, data_dir)
    langs = recs.select("lang").distinct()
    by_lang = cleaning.to_edges(cleaning.clean_clickstream(recs, None), "lang")
    return graph.graph_size_summary(by_lang, langs)


GRAPH_SIZE_SUMMARY_SQL = "WITH " + VALID_ROWS + ",\n" + CLEANED_ROWS + """,
e AS (SELECT lang, prev_page AS src, curr_page AS dst FROM cleaned),
roles AS (SELECT lang, page, bool_or(s) AS is_src, bool_or(d) AS is_dst FROM (
            SELECT lang, src AS page, true AS s, false AS d FROM e
            UNION ALL SELECT lang, dst, false, true FROM e) GROUP BY lang, page),
r AS (SELECT lang, count(*) AS pages, count(*) FILTER (WHERE is_src) AS sources,
             count(*) FILTER (WHERE NOT is_src) AS dangling, count(*) FILTER (WHERE NOT is_dst) AS orphans
      FROM roles GROUP BY lang),
c AS (SELECT lang, count(*) AS edge_rows, count(DISTINCT (src, dst)) AS distinct_pairs FROM e GROUP BY lang)
SELECT l.lang, coalesce(edge_rows, 0) AS edge_rows, coalesce(distinct_pairs, 0) AS distinct_pairs,
       coalesce(pages, 0) AS pages, coalesce(sources, 0) AS sources,
       coalesce(dangling, 0) AS dangling, coalesce(orphans, 0) AS orphans
FROM (SELECT DISTINCT lang FROM click_records) l LEFT JOIN c USING (lang) LEFT JOIN r USING (lang)"""


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page pairs with clicks in both directions, with the clicks each way."""
    return graph.reciprocal_links(edges(spark, data_dir))


RECIPROCAL_LINKS_SQL = CLEAN_EDGES_PREFIX + """,
t AS (SELECT src, dst, sum(weight) AS w FROM edges GROUP BY src, dst)
SELECT a.src AS page_a, a.dst AS page_b, a.w AS clicks_ab, b.w AS clicks_ba
FROM t a JOIN t b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, source, target) groups delivered more than once."""
    return graph.duplicate_pairs(edges(spark, data_dir, DEFAULT_LANG, "period"))


DUPLICATE_PAIRS_SQL = CLEAN_EDGES_PREFIX + """
SELECT period, src, dst, count(*) AS copies, count(DISTINCT weight) AS distinct_counts,
       min(weight) AS min_clicks, max(weight) AS max_clicks, sum(weight) AS total_clicks
FROM edges GROUP BY period, src, dst HAVING count(*) >= 2"""


def top_page_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k (src, dst) pairs with the most clicks."""
    totals = graph.pair_totals(edges(spark, data_dir)).select("src", "dst", "clicks")
    return top_k(totals, "clicks", ["src", "dst"], k).select("position", "src", "dst", "clicks")


TOP_PAGE_PAIRS_SQL = CLEAN_EDGES_PREFIX + """,
t AS (SELECT src, dst, sum(weight) AS clicks FROM edges GROUP BY src, dst)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, src, dst) AS INT) AS position, src, dst, clicks
FROM t ORDER BY clicks DESC, src, dst LIMIT 10"""


def top_targets_per_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per month, the k pages receiving the most clicks."""
    e = edges(spark, data_dir, DEFAULT_LANG, "period")
    totals = e.groupBy("period", F.col("dst").alias("page")).agg(F.sum("weight").alias("clicks"))
    return top_k_per_group(totals, ["period"], "clicks", "page", k).select("period", "position", "page", "clicks")


TOP_TARGETS_PER_MONTH_SQL = CLEAN_EDGES_PREFIX + """,
t AS (SELECT period, dst AS page, sum(weight) AS clicks FROM edges GROUP BY period, dst),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY clicks DESC, page) AS INT) AS position FROM t)
SELECT period, position, page, clicks FROM r WHERE position <= 10"""


def page_click_trend(spark: SparkSession, data_dir: str, first_period: int = 202304) -> DataFrame:
    """Month-by-month incoming clicks per page with the change from the month before.

    The previous calendar month is found with an equi-join on (page, month index) of
    the per-month totals, not with a window over all months of a page.
    """
    e = edges(spark, data_dir, DEFAULT_LANG, "period")
    month_index = (F.floor(F.col("period") / 100) * 12 + F.col("period") % 100).cast("int")
    monthly = e.groupBy(F.col("dst").alias("page"), "period").agg(F.sum("weight").alias("clicks"))
    monthly = monthly.withColumn("m", month_index)
    before = monthly.select("page", (F.col("m") + 1).alias("m"), F.col("clicks").alias("before"))
    joined = monthly.join(before, ["page", "m"], "left")
    first = F.col("period") == F.lit(first_period)
    prev = F.when(first, F.lit(None).cast("double")).otherwise(F.coalesce(F.col("before"), F.lit(0.0)))
    return joined.select(
        "page", "period", "clicks", prev.alias("prev_clicks"), (F.col("clicks") - prev).alias("change")
    )


PAGE_CLICK_TREND_SQL = CLEAN_EDGES_PREFIX + """,
m AS (SELECT dst AS page, period, sum(weight) AS clicks,
             (period // 100) * 12 + period % 100 AS mi FROM edges GROUP BY dst, period)
SELECT a.page, a.period, a.clicks,
       CASE WHEN a.period = 202304 THEN NULL ELSE coalesce(b.clicks, 0.0) END AS prev_clicks,
       a.clicks - CASE WHEN a.period = 202304 THEN NULL ELSE coalesce(b.clicks, 0.0) END AS change
FROM m a LEFT JOIN m b ON a.page = b.page AND b.mi = a.mi - 1"""


def two_step_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most travelled two-click paths a→b→c estimated from monthly pair counts."""
    return paths.two_step_paths(edges(spark, data_dir, DEFAULT_LANG, "period"), k)


def click_distance(spark: SparkSession, data_dir: str, start: str = "Start_Page") -> DataFrame:
    """The fewest clicks that lead from ``start`` to every page, and the page to come through."""
    return paths.click_distance(edges(spark, data_dir), start)
