"""The single steps of the ranking jobs, each runnable on its own over the stored tables.

The jobs in ``plans.jobs`` and ``plans.ranking`` chain these steps; exposing them one
by one lets a user inspect any stage of a run: the parsed lines with headers
dropped, the typed records, the edges, the starting ranks, one round's contributions
and sums, the damped update, the joins with out-links, and the text files the jobs
write.  Each function takes ``(spark, data_dir)``; graph steps use the Chinese wiki.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.operators import pagerank
from clickgraph.operators.views import views_to_clickstream
from clickgraph.plans import jobs
from clickgraph.plans.clickstream import edges
from clickgraph.plans.ranking import uniform_with_links
from clickgraph.session import read_table, scratch_path
from clickgraph.sources import dumps, sinks


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.classify_lines(read_table(spark, data_dir, "click_lines"))


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dump lines that are not header lines, wherever the header occurs."""
    return _classified(spark, data_dir).where(F.col("outcome") != dumps.HEADER).select("file_name", "line_no", "line")


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the lines that are neither headers nor refused."""
    return dumps.accepted_records(_classified(spark, data_dir))


def project_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows as edges ``src, dst, weight`` (link type dropped)."""
    return edges(spark, data_dir)


def clicks_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered page views turned into counted monthly page pairs."""
    return views_to_clickstream(read_table(spark, data_dir, "page_views"))


def _graph(spark: SparkSession, data_dir: str, share: str = pagerank.UNIFORM) -> pagerank.LinkGraph:
    return pagerank.prepare_graph(edges(spark, data_dir), share)


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 1.0 for every source page."""
    g = _graph(spark, data_dir)
    return pagerank.start_ranks(g, pagerank.UNIFORM).select("page", "rank")


def join_edges_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge row with its clicks and its source's starting rank."""
    e = edges(spark, data_dir)
    ranks = e.select("src").distinct().withColumn("rank", F.lit(1.0))
    return e.join(ranks, "src").select("src", "dst", "weight", "rank")


def _contributions(spark: SparkSession, data_dir: str, share: str) -> DataFrame:
    g = _graph(spark, data_dir, share)
    variant = pagerank.WEIGHTED if share == pagerank.WEIGHTED else pagerank.UNIFORM
    ranks = pagerank.start_ranks(g, variant).withColumnRenamed("page", "src")
    return g.shares.join(ranks, [*g.keys, "src"]).select(
        "src", F.col("dst").alias("page"), (F.col("rank") * F.col("share")).alias("contribution")
    )


def contributions_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round contributions, each source's rank split equally over its edge rows
    (repeated pairs merged, with their share multiplied)."""
    return _contributions(spark, data_dir, pagerank.UNIFORM)


def contributions_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round contributions, each source's rank split in proportion to clicks."""
    return _contributions(spark, data_dir, pagerank.WEIGHTED)


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round rank received per target (combined map-side before the shuffle)."""
    g = _graph(spark, data_dir)
    totals = pagerank.received_totals(g, pagerank.start_ranks(g, pagerank.UNIFORM))
    return totals.select("page", F.col("received").alias("total"))


def damped_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after one uniform round: (1 - d) + d × received."""
    g = _graph(spark, data_dir)
    return pagerank.one_round(g, pagerank.start_ranks(g, pagerank.UNIFORM), pagerank.UNIFORM).select("page", "rank")


def broadcast_teleport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted variant's teleport term (1 - d) / S beside each starting rank.

    S is one number per graph, so it is carried as a literal; no join is needed.
    """
    return teleport_terms(edges(spark, data_dir))


def teleport_terms(link_edges: DataFrame) -> DataFrame:
    """``page, rank, teleport`` for every source; a graph without edges has none."""
    pages = link_edges.select(F.col("src").alias("page")).distinct()
    term = F.try_divide(F.lit(1 - pagerank.DAMPING), F.lit(pages.count()))
    return pages.select("page", F.lit(1.0).alias("rank"), term.alias("teleport"))


def join_ranks_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final uniform ranks joined with out-links; pages without out-links drop out."""
    return uniform_with_links(edges(spark, data_dir))


def join_in_out_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its incoming click weight and its weighted out-links (full join)."""
    e = edges(spark, data_dir)
    incoming = e.groupBy(F.col("dst").alias("page")).agg(F.sum("weight").alias("in_weight"))
    outgoing = e.groupBy(F.col("src").alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("links")
    )
    empty = F.array().cast("array<struct<dst:string,weight:double>>")
    return incoming.join(outgoing, "page", "full").select(
        "page", F.coalesce(F.col("in_weight"), F.lit(0.0)).alias("in_weight"), F.coalesce("links", empty).alias("links")
    )


def sink_rank_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uniform ranks as ``page⇥rank⇥links`` text and read the lines back."""
    path = scratch_path(spark, "rank-links")
    sinks.write_rank_links(uniform_with_links(edges(spark, data_dir)), path)
    return spark.read.text(path)


def sink_sorted_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weighted ranks as ``('page', rank)`` lines in rank order; read them back."""
    path = scratch_path(spark, "sorted-ranks")
    sinks.write_sorted_ranks(pagerank.rank_graph(edges(spark, data_dir), pagerank.WEIGHTED), path)
    return spark.read.text(path)


def sink_score_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write in-weight scores as ``page⇥score⇥dst:weight,…`` in page order; read them back."""
    path = scratch_path(spark, "score-links")
    sinks.write_score_links(pagerank.in_weight_score(edges(spark, data_dir)), path)
    return spark.read.text(path)


def rank_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every round of a uniform run and read all complete snapshots back, by round."""
    return jobs.rank_snapshot_history(spark, data_dir).select("round_no", "page", "rank")


def _sql():
    from clickgraph.plans.clickstream import VIEWS_TO_CLICKSTREAM_SQL
    from clickgraph.plans.rank_sql import D, graph_rank_sql
    from clickgraph.plans.ranking import ALL_EDGES, PAGERANK_UNIFORM_SQL
    from clickgraph.plans.sql import CLEAN_EDGES_PREFIX, PARSED_LINES

    uniform_one = graph_rank_sql(CLEAN_EDGES_PREFIX, ALL_EDGES, "uniform", rounds=1)
    return {
        "drop_headers": "WITH " + PARSED_LINES + "\nSELECT file_name, line_no, line FROM parsed WHERE outcome <> 'header'",
        "drop_malformed": "WITH " + PARSED_LINES + """
SELECT file_name, line_no, prev_page, curr_page, link_type, clicks, period, lang FROM parsed WHERE outcome = 'accepted'""",
        "project_edges": CLEAN_EDGES_PREFIX + "\nSELECT src, dst, weight FROM edges",
        "clicks_to_pairs": VIEWS_TO_CLICKSTREAM_SQL,
        "initial_ranks": CLEAN_EDGES_PREFIX + "\nSELECT DISTINCT src AS page, CAST(1.0 AS DOUBLE) AS rank FROM edges",
        "sum_contributions": uniform_one + f"\nSELECT page, (rank - (1 - {D})) / {D} AS total FROM r1",
        "damped_update": uniform_one + "\nSELECT page, rank FROM r1",
        "broadcast_teleport": CLEAN_EDGES_PREFIX + f"""
SELECT DISTINCT src AS page, CAST(1.0 AS DOUBLE) AS rank,
       (1 - {D}) / (SELECT count(DISTINCT src) FROM edges) AS teleport FROM edges""",
        "join_ranks_links": PAGERANK_UNIFORM_SQL,
        "join_in_out_links": CLEAN_EDGES_PREFIX + """,
pages AS (SELECT src AS page FROM edges UNION SELECT dst FROM edges),
i AS (SELECT dst AS page, sum(weight) AS w FROM edges GROUP BY dst),
o AS (SELECT src AS page, list_sort(list({'dst': dst, 'weight': weight})) AS links FROM edges GROUP BY src)
SELECT p.page, coalesce(i.w, 0.0) AS in_weight, coalesce(o.links, []) AS links
FROM pages p LEFT JOIN i USING (page) LEFT JOIN o USING (page)""",
    }


_STEP_SQL = _sql()
DROP_HEADERS_SQL = _STEP_SQL["drop_headers"]
DROP_MALFORMED_SQL = _STEP_SQL["drop_malformed"]
PROJECT_EDGES_SQL = _STEP_SQL["project_edges"]
CLICKS_TO_PAIRS_SQL = _STEP_SQL["clicks_to_pairs"]
INITIAL_RANKS_SQL = _STEP_SQL["initial_ranks"]
SUM_CONTRIBUTIONS_SQL = _STEP_SQL["sum_contributions"]
DAMPED_UPDATE_SQL = _STEP_SQL["damped_update"]
BROADCAST_TELEPORT_SQL = _STEP_SQL["broadcast_teleport"]
JOIN_RANKS_LINKS_SQL = _STEP_SQL["join_ranks_links"]
JOIN_IN_OUT_LINKS_SQL = _STEP_SQL["join_in_out_links"]
