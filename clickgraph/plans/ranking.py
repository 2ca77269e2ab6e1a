"""PageRank reports over one wiki's cleaned clickstream (default ``lang='zh'``).

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The variants
(uniform, weighted, textbook, in-weight) are described in
``clickgraph.operators.pagerank``; d = 0.85 and ten rounds unless stated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.operators import cleaning, pagerank, periods, ranking
from clickgraph.operators.indexing import named_pages, number_pages
from clickgraph.operators.joint_ranking import Ranking, joint_rounds, prepare_joint
from clickgraph.operators.views import views_to_clickstream
from clickgraph.plans.clickstream import DEFAULT_LANG, edges
from clickgraph.plans.rank_sql import D, graph_rank_sql, rank_rounds, rank_support
from clickgraph.plans.sql import CLEAN_EDGES_PREFIX
from clickgraph.session import read_table

#: The variants that run in rounds, each on all edge rows.
VARIANTS = {variant: Ranking(variant) for variant in (pagerank.UNIFORM, pagerank.WEIGHTED, pagerank.TEXTBOOK)}

ALL_EDGES = "SELECT 0 AS g, src, dst, weight FROM edges"


def uniform_with_links(e: DataFrame, rounds: int = pagerank.ROUNDS) -> DataFrame:
    """Uniform ranks of pages that are sources, with their sorted link targets."""
    g = pagerank.prepare_graph(e, pagerank.UNIFORM)
    ranks = pagerank.run_pagerank(g, pagerank.UNIFORM, rounds).ranks
    return ranks.join(pagerank.link_targets(g), "page").select("page", "rank", "links")


def pagerank_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of uniform-share PageRank; each ranked source page with its links."""
    return uniform_with_links(edges(spark, data_dir))


UNIFORM_RANKS_SQL = graph_rank_sql(CLEAN_EDGES_PREFIX, ALL_EDGES, "uniform")
PAGERANK_UNIFORM_SQL = UNIFORM_RANKS_SQL + """
SELECT r10.page, r10.rank, a.links FROM r10
JOIN (SELECT src, list_sort(list(dst)) AS links FROM edges GROUP BY src) a ON a.src = r10.page"""


def pagerank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of click-weighted PageRank, teleport term divided by the source count."""
    return pagerank.rank_graph(edges(spark, data_dir), pagerank.WEIGHTED)


WEIGHTED_RANKS_SQL = graph_rank_sql(CLEAN_EDGES_PREFIX, ALL_EDGES, "weighted")
PAGERANK_WEIGHTED_SQL = WEIGHTED_RANKS_SQL + "\nSELECT page, rank FROM r10"


def in_weight_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped in-weight score of every page with its weighted out-links."""
    return pagerank.in_weight_score(edges(spark, data_dir))


IN_WEIGHT_SCORE_SQL = CLEAN_EDGES_PREFIX + f""",
pages AS (SELECT src AS page FROM edges UNION SELECT dst FROM edges),
i AS (SELECT dst AS page, sum(weight) AS w FROM edges GROUP BY dst),
o AS (SELECT src AS page, list_sort(list({{'dst': dst, 'weight': weight}})) AS links FROM edges GROUP BY src)
SELECT p.page, (1 - {D}) + {D} * coalesce(i.w, 0.0) AS score,
       coalesce(o.links, []) AS links
FROM pages p LEFT JOIN i USING (page) LEFT JOIN o USING (page)"""


def pagerank_textbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The textbook formula over all N pages for ten rounds; dangling rank is lost."""
    return pagerank.rank_graph(edges(spark, data_dir), pagerank.TEXTBOOK)


TEXTBOOK_RANKS_SQL = graph_rank_sql(CLEAN_EDGES_PREFIX, ALL_EDGES, "textbook")
PAGERANK_TEXTBOOK_SQL = TEXTBOOK_RANKS_SQL + "\nSELECT page, rank FROM r10"


def pagerank_textbook_redistribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The textbook formula with dangling rank spread evenly over all pages."""
    return pagerank.rank_graph(
        edges(spark, data_dir), pagerank.TEXTBOOK, dangling=pagerank.REDISTRIBUTE
    )


PAGERANK_TEXTBOOK_REDISTRIBUTE_SQL = (
    graph_rank_sql(CLEAN_EDGES_PREFIX, ALL_EDGES, "textbook", dangling="redistribute")
    + "\nSELECT page, rank FROM r10"
)


def pagerank_converged(
    spark: SparkSession,
    data_dir: str,
    dangling: str = pagerank.DROP,
    tol: float = 1e-6,
    max_iterations: int = 100,
) -> DataFrame:
    """Textbook rounds until the summed absolute change falls below ``tol``."""
    numbered, names = number_pages(edges(spark, data_dir))
    g = pagerank.prepare_graph(numbered, pagerank.UNIFORM, with_vertices=True)
    result = pagerank.run_pagerank(g, pagerank.TEXTBOOK, max_iterations, dangling=dangling, tol=tol)
    return named_pages(result.ranks, names).select(
        "page",
        "rank",
        F.lit(result.rounds_run).cast("int").alias("iterations"),
        F.lit(bool(result.converged)).alias("converged"),
    )


def _converged_sql(rounds: int = 100, tol: str = "1e-6") -> str:
    body = graph_rank_sql(CLEAN_EDGES_PREFIX, ALL_EDGES, "textbook", rounds)
    deltas = " UNION ALL ".join(
        f"SELECT {k} AS k, sum(abs(a.rank - b.rank)) AS delta FROM r{k} a JOIN r{k - 1} b USING (g, page)"
        for k in range(1, rounds + 1)
    )
    everything = " UNION ALL ".join(f"SELECT {k} AS k, page, rank FROM r{k}" for k in range(1, rounds + 1))
    return body + f""",
deltas AS ({deltas}),
stop AS (SELECT coalesce(min(k), {rounds}) AS k, min(k) IS NOT NULL AS ok FROM deltas WHERE delta < {tol}),
allr AS ({everything})
SELECT allr.page, allr.rank, CAST(stop.k AS INT) AS iterations, stop.ok AS converged
FROM allr JOIN stop USING (k)"""


PAGERANK_CONVERGED_SQL = _converged_sql()


def source_ranks(e: DataFrame, *keys: str) -> DataFrame:
    """Uniform ranks of the pages that are sources, for each graph of ``keys``."""
    numbered, names = number_pages(e)
    g = pagerank.prepare_graph(numbered, pagerank.UNIFORM, keys)
    ranks = pagerank.run_pagerank(g, pagerank.UNIFORM).ranks
    sources = g.sources.select(*keys, F.col("src").alias("page"))
    return named_pages(ranks.join(sources, [*keys, "page"], "left_semi").select(*keys, "page", "rank"), names)


def pagerank_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform PageRank run separately on every month; all months ranked in one loop."""
    e = edges(spark, data_dir, DEFAULT_LANG, "period")
    return source_ranks(e, "period")


PAGERANK_PER_MONTH_SQL = graph_rank_sql(
    CLEAN_EDGES_PREFIX, "SELECT period AS g, src, dst, weight FROM edges", "uniform"
) + """
SELECT CAST(g AS INT) AS period, page, rank FROM r10
WHERE (g, page) IN (SELECT (g, src) FROM ge)"""


def pagerank_month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform PageRank on the first 6, 9, 12, 15 and 18 months, all windows in the same rounds."""
    e, names = number_pages(edges(spark, data_dir, DEFAULT_LANG, "period").where(periods.in_window(max(periods.MONTH_WINDOWS))))
    windows = {f"first_{m}": m for m in periods.MONTH_WINDOWS}
    g = prepare_joint(e, names, {name: Ranking(pagerank.UNIFORM, periods.in_window(m)) for name, m in windows.items()})
    [ranks] = joint_rounds(g)
    is_source = g.sources.select("page", *(F.col(name).isNotNull().alias(f"{name}_source") for name in windows))
    per_window = F.array(*(
        F.struct(F.lit(m).alias("months"), F.when(F.col(f"{name}_source"), F.col(name)).alias("rank")) for name, m in windows.items()
    ))
    found = named_pages(ranks.join(is_source, "page").select("page", per_window.alias("windows")), names)
    return found.select("page", F.inline("windows")).where(F.col("rank").isNotNull()).select("months", "page", "rank")


def _window_ge() -> str:
    cases = " UNION ALL ".join(
        f"SELECT {m} AS g, src, dst, weight FROM edges WHERE period BETWEEN {periods.FIRST_PERIOD} "
        f"AND {periods.window_last_period(m)}"
        for m in periods.MONTH_WINDOWS
    )
    return cases


PAGERANK_MONTH_WINDOWS_SQL = graph_rank_sql(CLEAN_EDGES_PREFIX, _window_ge(), "uniform") + """
SELECT CAST(g AS INT) AS months, page, rank FROM r10
WHERE (g, page) IN (SELECT (g, src) FROM ge)"""


def rank_mass_by_round(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Per variant and round, the pages holding rank and their total rank.

    A round that leaves no page with a rank has 0 pages and a total of 0.
    """
    g = prepare_joint(*number_pages(edges(spark, data_dir)), VARIANTS)
    masses = []
    for k, ranks in enumerate(joint_rounds(g, rounds, every=True)):
        sums = ranks.agg(*(F.struct(F.count(v).alias("pages"), F.sum(v).alias("total_rank")).alias(v) for v in VARIANTS))
        rows = F.explode(F.array(*(F.struct(F.lit(v).alias("variant"), F.col(v).alias("mass")) for v in VARIANTS))).alias("row")
        masses.append(sums.select(rows).select(
            "row.variant", F.lit(k).alias("round_no"), "row.mass.pages", F.coalesce("row.mass.total_rank", F.lit(0.0)).alias("total_rank")
        ))
    return reduce(DataFrame.unionByName, masses)


def _mass_sql() -> str:
    support = rank_support()
    chunks = []
    selects = []
    for v, n in (("uniform", "u"), ("weighted", "w"), ("textbook", "t")):
        chunks.append(rank_rounds(v, 10, name=n))
        selects += [
            f"SELECT '{v}' AS variant, {k} AS round_no, count(*) AS pages, coalesce(sum(rank), 0.0) AS total_rank FROM {n}{k}"
            for k in range(11)
        ]
    return (
        CLEAN_EDGES_PREFIX + f",\nge AS ({ALL_EDGES})" + support + "".join(chunks)
        + "\nSELECT variant, CAST(round_no AS INT) AS round_no, pages, total_rank FROM ("
        + " UNION ALL ".join(selects) + ")"
    )


RANK_MASS_BY_ROUND_SQL = _mass_sql()

UNIFORM_ROWS = "uniform_rows AS (SELECT page, rank FROM r10 WHERE page IN (SELECT src FROM edges))"


def rank_histogram(spark: SparkSession, data_dir: str, width: float = 0.25) -> DataFrame:
    """Pages per rank interval of the uniform PageRank (ranks rounded to 6 decimals)."""
    return ranking.rank_histogram(pagerank_uniform(spark, data_dir), width)


RANK_HISTOGRAM_SQL = UNIFORM_RANKS_SQL + ",\n" + UNIFORM_ROWS + """
SELECT CAST(floor(round(rank, 6) / 0.25) AS BIGINT) AS bin,
       floor(round(rank, 6) / 0.25) * 0.25 AS bin_lower,
       (floor(round(rank, 6) / 0.25) + 1) * 0.25 AS bin_upper, count(*) AS pages
FROM uniform_rows GROUP BY 1, 2, 3"""


def rank_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top k pages of the uniform PageRank, numbered from 1."""
    return ranking.leaderboard(pagerank_uniform(spark, data_dir), k)


RANK_LEADERBOARD_SQL = UNIFORM_RANKS_SQL + ",\n" + UNIFORM_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY round(rank, 12) DESC, page) AS INT) AS position, page, rank
FROM uniform_rows ORDER BY round(rank, 12) DESC, page LIMIT 10"""


def top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top k pages of the weighted PageRank with a 'page: rank' label (5 decimals)."""
    return ranking.top_pages_labelled(pagerank_weighted(spark, data_dir), k)


TOP_PAGES_SQL = WEIGHTED_RANKS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY round(rank, 12) DESC, page) AS INT) AS position, page, rank,
       page || ': ' || printf('%.5f', rank) AS label
FROM r10 ORDER BY round(rank, 12) DESC, page LIMIT 10"""


def sort_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All weighted-PageRank pages in descending rank order with their position."""
    return ranking.sort_by_rank(pagerank_weighted(spark, data_dir))


SORT_BY_RANK_SQL = WEIGHTED_RANKS_SQL + """
SELECT row_number() OVER (ORDER BY round(rank, 12) DESC, page) AS position, page, rank FROM r10"""


def rank_movers(
    spark: SparkSession,
    data_dir: str,
    window_a: tuple[int, int] = (202304, 202312),
    window_b: tuple[int, int] = (202403, 202411),
) -> DataFrame:
    """Textbook ranks in an earlier and a later window of months, side by side."""
    e = edges(spark, data_dir, DEFAULT_LANG, "period")
    tags = F.array(
        F.when(F.col("period").between(*window_a), F.lit("a")),
        F.when(F.col("period").between(*window_b), F.lit("b")),
    )
    tagged = e.select("src", "dst", "weight", F.explode(tags).alias("window")).where(F.col("window").isNotNull())
    ranks = pagerank.rank_graph(tagged, pagerank.TEXTBOOK, keys=["window"])
    a = ranks.where(F.col("window") == "a").select("page", F.col("rank").alias("rank_a"))
    b = ranks.where(F.col("window") == "b").select("page", F.col("rank").alias("rank_b"))
    return a.join(b, "page", "full").select(
        "page", "rank_a", "rank_b", (F.col("rank_b") - F.col("rank_a")).alias("change")
    )


RANK_MOVERS_SQL = graph_rank_sql(
    CLEAN_EDGES_PREFIX,
    "SELECT 'a' AS g, src, dst, weight FROM edges WHERE period BETWEEN 202304 AND 202312 "
    "UNION ALL SELECT 'b', src, dst, weight FROM edges WHERE period BETWEEN 202403 AND 202411",
    "textbook",
) + """,
ra AS (SELECT page, rank AS rank_a FROM r10 WHERE g = 'a'),
rb AS (SELECT page, rank AS rank_b FROM r10 WHERE g = 'b')
SELECT coalesce(ra.page, rb.page) AS page, rank_a, rank_b, rank_b - rank_a AS change
FROM ra FULL OUTER JOIN rb ON ra.page = rb.page"""


def variant_rank_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four ranking variants side by side for every page."""
    e, names = number_pages(edges(spark, data_dir))
    [ranks] = joint_rounds(prepare_joint(e, names, VARIANTS))
    inw = pagerank.in_weight_score(e).select("page", F.col("score").alias("in_weight_score"))
    # Every page has a textbook rank.
    found = ranks.withColumnsRenamed({v: f"{v}_rank" for v in VARIANTS}).join(inw, "page", "left")
    return named_pages(found, names).select("page", "uniform_rank", "weighted_rank", "textbook_rank", "in_weight_score")


def _comparison_sql() -> str:
    return (
        CLEAN_EDGES_PREFIX + f",\nge AS ({ALL_EDGES})" + rank_support()
        + rank_rounds("uniform", 10, name="u") + rank_rounds("weighted", 10, name="w")
        + rank_rounds("textbook", 10, name="t")
        + f""",
pages AS (SELECT src AS page FROM edges UNION SELECT dst FROM edges),
iw AS (SELECT dst AS page, sum(weight) AS w FROM edges GROUP BY dst)
SELECT p.page, u10.rank AS uniform_rank, w10.rank AS weighted_rank, t10.rank AS textbook_rank,
       (1 - {D}) + {D} * coalesce(iw.w, 0.0) AS in_weight_score
FROM pages p LEFT JOIN u10 USING (page) LEFT JOIN w10 USING (page) LEFT JOIN t10 USING (page)
LEFT JOIN iw USING (page)"""
    )


VARIANT_RANK_COMPARISON_SQL = _comparison_sql()


def views_pagerank_top10(spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """Top ten pages by uniform PageRank, straight from single page views."""
    pairs = views_to_clickstream(read_table(spark, data_dir, "page_views"))
    e = cleaning.to_edges(cleaning.clean_clickstream(pairs, lang))
    return ranking.leaderboard(source_ranks(e), 10)


def _views_top10_sql() -> str:
    from clickgraph.plans.clickstream import VIEWS_TO_CLICKSTREAM_SQL

    pairs = VIEWS_TO_CLICKSTREAM_SQL.strip()
    prefix = f"""WITH pairs AS ({pairs}),
vedges AS (
  SELECT trim(prev_page, ' ') AS src, trim(curr_page, ' ') AS dst, clicks AS weight FROM pairs
  WHERE lang = 'zh' AND clicks IS NOT NULL AND NOT isnan(clicks) AND clicks >= 0
    AND coalesce(trim(prev_page, ' '), '') <> '' AND coalesce(trim(curr_page, ' '), '') <> ''
    AND link_type IS DISTINCT FROM 'external'
    AND trim(prev_page, ' ') NOT IN ('other-empty', 'other-internal')
    AND NOT starts_with(trim(curr_page, ' '), 'Help:') AND NOT starts_with(trim(curr_page, ' '), 'File:')
    AND trim(prev_page, ' ') <> trim(curr_page, ' ')
)"""
    return graph_rank_sql(prefix, "SELECT 0 AS g, src, dst, weight FROM vedges", "uniform") + """
SELECT CAST(row_number() OVER (ORDER BY round(rank, 12) DESC, page) AS INT) AS position, page, rank
FROM r10 WHERE page IN (SELECT src FROM vedges) ORDER BY round(rank, 12) DESC, page LIMIT 10"""


VIEWS_PAGERANK_TOP10_SQL = _views_top10_sql()
