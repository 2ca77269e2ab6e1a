"""Clickstream ingestion and cleaning reports over the stored tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Wiki-specific reports default to the
Chinese wiki, ``lang='zh'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.operators import cleaning, periods, views
from clickgraph.operators.indexing import with_row_index
from clickgraph.operators.titles import title_variant_groups as _title_variant_groups
from clickgraph.plans.sql import CLEAN_EDGES_PREFIX, CLEANED_ROWS, PARSED_LINES, VALID_ROWS
from clickgraph.session import read_table, scratch_path
from clickgraph.sources import dumps

DEFAULT_LANG = "zh"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_records")


def edges(spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG, *extra: str) -> DataFrame:
    """Edge rows ``(src, dst, weight)`` of one wiki's cleaned clickstream."""
    return cleaning.to_edges(cleaning.clean_clickstream(records(spark, data_dir), lang), *extra)


# --- dump lines -------------------------------------------------------------------

def scan_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every accepted dump line, with wiki and month from the file name."""
    classified = dumps.classify_lines(read_table(spark, data_dir, "click_lines"))
    return dumps.accepted_records(classified)


SCAN_CLICKSTREAM_SQL = "WITH " + PARSED_LINES + """
SELECT file_name, line_no, prev_page, curr_page, link_type, clicks, period, lang
FROM parsed WHERE outcome = 'accepted'"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused dump line with its original text and the reason."""
    classified = dumps.classify_lines(read_table(spark, data_dir, "click_lines"))
    return dumps.refused_lines(classified)


REJECTED_LINES_SQL = "WITH " + PARSED_LINES + """
SELECT file_name, line_no, line, outcome AS reason
FROM parsed WHERE outcome IN ('too_few_fields', 'bad_count', 'empty_page')"""


def line_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: distinct lines by outcome."""
    classified = dumps.classify_lines(read_table(spark, data_dir, "click_lines"))
    return dumps.outcome_counts(classified)


LINE_OUTCOME_COUNTS_SQL = "WITH " + PARSED_LINES + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'header') AS headers,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
       count(*) FILTER (WHERE outcome = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE outcome = 'bad_count') AS bad_count,
       count(*) FILTER (WHERE outcome = 'empty_page') AS empty_page
FROM parsed GROUP BY file_name"""


# --- single cleaning rules on raw records -----------------------------------------

def drop_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record except traffic from outside the site (null link types kept)."""
    return cleaning.drop_external(records(spark, data_dir))


DROP_EXTERNAL_SQL = """SELECT prev_page, curr_page, link_type, clicks, period, lang
FROM click_records WHERE link_type IS DISTINCT FROM 'external'"""


def drop_invalid_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record except those from the pseudo-sources other-empty and other-internal."""
    return cleaning.drop_invalid_sources(records(spark, data_dir))


DROP_INVALID_SOURCES_SQL = """SELECT prev_page, curr_page, link_type, clicks, period, lang
FROM click_records
WHERE coalesce(trim(prev_page, ' ') NOT IN ('other-empty', 'other-internal'), true)"""


def drop_system_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record except those whose target is a Help: or File: page."""
    return cleaning.drop_system_targets(records(spark, data_dir))


DROP_SYSTEM_TARGETS_SQL = """SELECT prev_page, curr_page, link_type, clicks, period, lang
FROM click_records
WHERE curr_page IS NULL OR NOT (starts_with(trim(curr_page, ' '), 'Help:')
                                OR starts_with(trim(curr_page, ' '), 'File:'))"""


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record except those whose trimmed source equals the trimmed target."""
    return cleaning.drop_self_loops(records(spark, data_dir))


DROP_SELF_LOOPS_SQL = """SELECT prev_page, curr_page, link_type, clicks, period, lang
FROM click_records
WHERE coalesce(trim(prev_page, ' ') <> trim(curr_page, ' '), true)"""


# --- validation and cleaning --------------------------------------------------------

def clean_clickstream(spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """The cleaned rows of one wiki: the edge rows every graph and ranking query uses."""
    return cleaning.clean_clickstream(records(spark, data_dir), lang).select(*cleaning.RECORD_COLUMNS)


CLEAN_CLICKSTREAM_SQL = "WITH " + VALID_ROWS + ",\n" + CLEANED_ROWS + """
SELECT prev_page, curr_page, link_type, clicks, period, lang FROM cleaned WHERE lang = 'zh'"""


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki: raw, invalid and kept rows and the rows each rule matches."""
    return cleaning.cleaning_rule_counts(records(spark, data_dir))


CLEANING_RULE_COUNTS_SQL = r"""
WITH flagged AS (
  SELECT lang, trim(prev_page, ' ') AS p, trim(curr_page, ' ') AS c, link_type,
    (clicks IS NOT NULL AND NOT isnan(clicks) AND clicks >= 0
     AND coalesce(trim(prev_page, ' '), '') <> '' AND coalesce(trim(curr_page, ' '), '') <> '') AS ok
  FROM click_records
), rules AS (
  SELECT lang, ok,
    ok AND link_type IS NOT DISTINCT FROM 'external' AS ext,
    ok AND p IN ('other-empty', 'other-internal') AS inv,
    ok AND (starts_with(c, 'Help:') OR starts_with(c, 'File:')) AS sys,
    ok AND p = c AS loop
  FROM flagged
)
SELECT lang, count(*) AS raw_rows, count(*) FILTER (WHERE NOT ok) AS invalid_rows,
  count(*) FILTER (WHERE ext) AS external_rows, count(*) FILTER (WHERE inv) AS invalid_source_rows,
  count(*) FILTER (WHERE sys) AS system_target_rows, count(*) FILTER (WHERE loop) AS self_loop_rows,
  count(*) FILTER (WHERE ok AND NOT ext AND NOT inv AND NOT sys AND NOT loop) AS kept_rows
FROM rules GROUP BY lang"""


def reindex_rows(spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """Cleaned rows numbered 0..n-1 by (period, prev_page, curr_page, clicks, link_type)."""
    clean = cleaning.clean_clickstream(records(spark, data_dir), lang).select(
        "prev_page", "curr_page", "link_type", "clicks", "period"
    )
    order = [
        F.col("period").asc(),
        F.col("prev_page").asc(),
        F.col("curr_page").asc(),
        F.col("clicks").asc(),
        F.col("link_type").asc_nulls_first(),
    ]
    return with_row_index(clean, order)


REINDEX_ROWS_SQL = CLEAN_EDGES_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY period, src, dst, weight, link_type NULLS FIRST) - 1 AS BIGINT) AS row_index,
       src AS prev_page, dst AS curr_page, link_type, weight AS clicks, period
FROM edges"""


# --- periods -------------------------------------------------------------------------

def merge_periods(
    spark: SparkSession,
    data_dir: str,
    lang: str = DEFAULT_LANG,
    first: int = periods.FIRST_PERIOD,
    last: int = periods.LAST_PERIOD,
) -> DataFrame:
    """One wiki's valid rows merged over months: clicks summed per (prev, curr, link_type)."""
    valid = cleaning.valid_rows(records(spark, data_dir), lang)
    return periods.merge_periods(valid, first, last)


MERGE_PERIODS_SQL = "WITH " + VALID_ROWS + """
SELECT prev_page, curr_page, link_type, sum(clicks) AS clicks, count(DISTINCT period) AS months
FROM valid WHERE lang = 'zh' AND period BETWEEN 202304 AND 202411
GROUP BY prev_page, curr_page, link_type"""


def select_periods(
    spark: SparkSession, data_dir: str, first: int = 202304, last: int = 202309
) -> DataFrame:
    """All rows (dirty ones included) of a run of consecutive months."""
    return periods.select_periods(records(spark, data_dir), first, last)


SELECT_PERIODS_SQL = """SELECT prev_page, curr_page, link_type, clicks, period, lang
FROM click_records WHERE period BETWEEN 202304 AND 202309"""


def monthly_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wiki, month and link type: valid rows and their clicks."""
    valid = cleaning.valid_rows(records(spark, data_dir))
    return valid.groupBy("lang", "period", "link_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("clicks").alias("clicks")
    )


MONTHLY_CLICK_TOTALS_SQL = "WITH " + VALID_ROWS + """
SELECT lang, period, link_type, count(*) AS row_count, sum(clicks) AS clicks
FROM valid GROUP BY lang, period, link_type"""


def top_entry_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per wiki, the k pages receiving the most clicks from outside the site."""
    from clickgraph.operators.ranking import top_k_per_group

    valid = cleaning.valid_rows(records(spark, data_dir))
    external = valid.where(F.col("link_type") == cleaning.EXTERNAL_LINK_TYPE)
    totals = external.groupBy("lang", F.col("curr_page").alias("page")).agg(F.sum("clicks").alias("clicks"))
    return top_k_per_group(totals, ["lang"], "clicks", "page", k).select("lang", "position", "page", "clicks")


TOP_ENTRY_PAGES_SQL = "WITH " + VALID_ROWS + """,
totals AS (SELECT lang, curr_page AS page, sum(clicks) AS clicks FROM valid
           WHERE link_type = 'external' GROUP BY lang, curr_page),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY lang ORDER BY clicks DESC, page) AS INT) AS position
           FROM totals)
SELECT lang, position, page, clicks FROM ranked WHERE position <= 10"""


def title_variant_groups(spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """Titles that differ only by case, Unicode composition or surrounding spaces."""
    return _title_variant_groups(records(spark, data_dir), lang)


# --- page views ------------------------------------------------------------------------

def views_to_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counted page-to-page pairs derived from single page views, stored by month."""
    pairs = views.views_to_clickstream(read_table(spark, data_dir, "page_views"))
    return store_monthly(pairs, scratch_path(spark, "monthly-clickstream"))


def store_monthly(pairs: DataFrame, path: str) -> DataFrame:
    """Write clickstream rows by month and return them as stored; months without new rows stay."""
    (pairs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(path))
    return pairs.sparkSession.read.schema(pairs.schema).parquet(path).select(*pairs.columns)


VIEWS_TO_CLICKSTREAM_SQL = r"""
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views),
c AS (SELECT view_id, user_id, timezone('UTC', ts) AS t, lang, trim(page, ' ') AS page, referrer_kind
      FROM v WHERE page IS NOT NULL AND trim(page, ' ') <> ''),
h AS (SELECT *, lag(page) OVER (PARTITION BY user_id, CAST(t AS DATE) ORDER BY t, view_id) AS prev FROM c),
p AS (SELECT lang, CAST(year(t) * 100 + month(t) AS INT) AS period,
        CASE WHEN referrer_kind = 'link' AND prev IS NOT NULL THEN prev
             WHEN referrer_kind = 'search' THEN 'other-search'
             WHEN referrer_kind = 'external' THEN 'other-external'
             WHEN referrer_kind = 'empty' THEN 'other-empty'
             WHEN referrer_kind IN ('internal', 'link') THEN 'other-internal'
             ELSE 'other-other' END AS prev_page,
        page AS curr_page,
        CASE WHEN referrer_kind = 'link' AND prev IS NOT NULL THEN 'link'
             WHEN referrer_kind IN ('search', 'external') THEN 'external'
             ELSE 'other' END AS link_type
      FROM h)
SELECT lang, period, prev_page, curr_page, link_type, CAST(count(*) AS DOUBLE) AS clicks
FROM p GROUP BY ALL"""



def navigation_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors' click trails: the pages they went through by following links, in order."""
    return views.navigation_trails(read_table(spark, data_dir, "page_views"))


NAVIGATION_TRAILS_SQL = r"""
WITH v AS (SELECT DISTINCT ON (view_id) * FROM page_views),
c AS (SELECT view_id, user_id, ts, CAST(timezone('UTC', ts) AS DATE) AS day, lang, trim(page, ' ') AS page,
             referrer_kind
      FROM v WHERE page IS NOT NULL AND trim(page, ' ') <> ''),
h AS (SELECT *, lag(page) OVER (PARTITION BY user_id, day ORDER BY ts, view_id) AS prev FROM c),
s AS (SELECT *, last_value(CASE WHEN referrer_kind = 'link' AND prev IS NOT NULL THEN NULL ELSE view_id END IGNORE NULLS)
                OVER (PARTITION BY user_id, day ORDER BY ts, view_id ROWS UNBOUNDED PRECEDING) AS trail_id
      FROM h)
SELECT trail_id, user_id, first(lang ORDER BY ts, view_id) AS lang, min(ts) AS started_at, max(ts) AS ended_at,
       list(page ORDER BY ts, view_id) AS pages
FROM s GROUP BY trail_id, user_id"""


def page_traffic_profile(spark: SparkSession, data_dir: str, lang: str = DEFAULT_LANG) -> DataFrame:
    """Per page, the clicks arriving from each kind of source and those leading on from it."""
    valid = cleaning.valid_rows(records(spark, data_dir))
    rows = valid.where((F.col("lang") == lang) & (F.col("prev_page") != F.col("curr_page")))
    return traffic_profile(rows)


def traffic_profile(rows: DataFrame) -> DataFrame:
    """``page_traffic_profile`` of valid clickstream rows without self-loops."""
    named = {f"from_{kind}": f"other-{kind}" for kind in ("search", "external", "empty", "internal", "other")}
    source = F.col("prev_page")

    def clicks_where(condition):
        return F.sum(F.when(condition, F.col("clicks")).otherwise(0.0))

    arriving = rows.groupBy(F.col("curr_page").alias("page")).agg(
        F.sum("clicks").alias("clicks_in"),
        *[clicks_where(source == title).alias(name) for name, title in named.items()],
        clicks_where(~source.isin(*named.values())).alias("from_pages"),
    )
    leaving = rows.groupBy(source.alias("page")).agg(F.sum("clicks").alias("clicks_out"))
    out = F.coalesce("clicks_out", F.lit(0.0))
    return arriving.join(leaving, "page", "left").select(
        *arriving.columns, out.alias("clicks_out"), F.try_divide(out, "clicks_in").alias("onward_share")
    )


PAGE_TRAFFIC_PROFILE_SQL = "WITH " + VALID_ROWS + """,
r AS (SELECT * FROM valid WHERE lang = 'zh' AND prev_page <> curr_page),
arriving AS (
  SELECT curr_page AS page, sum(clicks) AS clicks_in,
         coalesce(sum(clicks) FILTER (prev_page = 'other-search'), 0) AS from_search,
         coalesce(sum(clicks) FILTER (prev_page = 'other-external'), 0) AS from_external,
         coalesce(sum(clicks) FILTER (prev_page = 'other-empty'), 0) AS from_empty,
         coalesce(sum(clicks) FILTER (prev_page = 'other-internal'), 0) AS from_internal,
         coalesce(sum(clicks) FILTER (prev_page = 'other-other'), 0) AS from_other,
         coalesce(sum(clicks) FILTER (prev_page NOT IN (
           'other-search', 'other-external', 'other-empty', 'other-internal', 'other-other')), 0) AS from_pages
  FROM r GROUP BY curr_page),
leaving AS (SELECT prev_page AS page, sum(clicks) AS clicks_out FROM r GROUP BY prev_page)
SELECT a.*, coalesce(l.clicks_out, 0) AS clicks_out,
       CASE WHEN a.clicks_in <> 0 THEN coalesce(l.clicks_out, 0) / a.clicks_in END AS onward_share
FROM arriving a LEFT JOIN leaving l USING (page)"""
