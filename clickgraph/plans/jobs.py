"""End-to-end jobs from raw clickstream dump lines to stored tables and text outputs.

The job functions (``prepare_clickstream``, ``run_pagerank_uniform_job``, ...) take
input and output paths as arguments; the ``(spark, data_dir)`` functions below them
run a job on the stored ``click_lines`` table, writing into a fresh folder under the
session's checkpoint root, and return the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgraph.functions.text import dump_lang, dump_period, strip_spaces
from clickgraph.operators import cleaning, pagerank, ranking
from clickgraph.operators.indexing import with_row_index
from clickgraph.plans.clickstream import DEFAULT_LANG, edges
from clickgraph.plans.rank_sql import graph_rank_sql
from clickgraph.plans.sql import PARSED_LINES, PREPARED_ZH_LINES
from clickgraph.session import scratch_path
from clickgraph.sources import dumps, sinks, snapshots

PREPARED_COLUMNS = [
    "row_index", "period", "prev_page", "curr_page", "link_type", "clicks", "file_name", "line_no",
]
STORED_SCHEMA = (
    "month_row bigint, prev_page string, curr_page string, link_type string, clicks double, "
    "file_name string, line_no bigint, period int"
)


def lines_of(spark: SparkSession, data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/click_lines.parquet"


def prepared_rows(
    lines: DataFrame, lang: str = DEFAULT_LANG, first: int | None = None, last: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Accepted, validated and cleaned rows of one wiki's dump lines, and the refused lines.

    Returns ``(rows, refused)``: rows are keyed by ``(file_name, line_no)`` with trimmed
    titles; refused lines keep their text and reason.
    """
    return split_outcomes(classify_wiki(lines, lang, first, last))


def classify_wiki(
    lines: DataFrame, lang: str = DEFAULT_LANG, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Every distinct dump line of one wiki (and month range) with its outcome."""
    own = lines.where(dump_lang(F.col("file_name")) == lang)
    classified = dumps.classify_lines(own)
    if first is not None:
        classified = classified.where(F.col("period") >= first)
    if last is not None:
        classified = classified.where(F.col("period") <= last)
    return classified


def split_outcomes(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned accepted rows and refused lines of classified dump lines."""
    accepted = dumps.accepted_records(classified)
    rows = (
        accepted.where(cleaning.valid_condition())
        .withColumn("prev_page", strip_spaces(F.col("prev_page")))
        .withColumn("curr_page", strip_spaces(F.col("curr_page")))
        .where(cleaning.rule_condition())
        .select("period", "prev_page", "curr_page", "link_type", "clicks", "file_name", "line_no")
    )
    refused = dumps.refused_lines(classified).withColumn("period", dumps.dump_period(F.col("file_name")))
    return rows, refused


def prepare_clickstream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    lang: str = DEFAULT_LANG,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Parse, validate, clean and number one wiki's dump lines; store them by month.

    Cleaned rows go to ``output_path`` and refused lines (with their reason) to
    ``quarantine_path``, both partitioned by ``period``.  Every month that has lines in
    the input replaces what was stored for it, also when none of its lines is left;
    other months stay as they are.  Rows are stored with their place in their month, so
    ``read_prepared`` numbers the whole store 0..n-1 after any reload.
    """
    # Both outputs read the parsed lines, so these are written once to shared storage.
    staged = scratch_path(spark, "dump-lines")
    classify_wiki(dumps.read_dump_lines(spark, input_path), lang, first, last).write.parquet(staged)
    classified = spark.read.parquet(staged)
    months = {r["period"] for r in classified.select("period").distinct().collect()}
    rows, refused = split_outcomes(classified)
    numbered = with_row_index(rows, [F.col("period"), F.col("file_name"), F.col("line_no")])
    starts = numbered.groupBy("period").agg(F.min("row_index").alias("month_start"))
    in_month = numbered.join(F.broadcast(starts), "period").select(  # one row per month
        (F.col("row_index") - F.col("month_start")).alias("month_row"), *PREPARED_COLUMNS[1:]
    )
    replace_months(in_month, months, output_path)
    replace_months(refused, months, quarantine_path)
    return read_prepared(spark, output_path, first, last)


def replace_months(rows: DataFrame, months: set[int], path: str) -> None:
    """Store ``rows`` by month in place of what ``path`` held for ``months``.

    A dynamic overwrite only touches months that have rows; each of the others is
    overwritten with an empty table.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(path))
    filled = {r["period"] for r in rows.select("period").distinct().collect()}
    for month in sorted(months - filled):
        rows.where(F.lit(False)).drop("period").write.mode("overwrite").parquet(f"{path}/period={month}")


def read_prepared(
    spark: SparkSession, path: str, first: int | None = None, last: int | None = None
) -> DataFrame:
    """The stored clickstream of a range of months, numbered 0..n-1 by (period, file_name, line_no)."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    if first is not None:
        stored = stored.where(F.col("period") >= first)
    if last is not None:
        stored = stored.where(F.col("period") <= last)
    # One row per month, in the window and in the broadcast.
    earlier = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("period").agg(F.count(F.lit(1)).alias("month_rows")).select(
        "period", F.coalesce(F.sum("month_rows").over(earlier), F.lit(0)).alias("rows_before")
    )
    return stored.join(F.broadcast(offsets), "period").select(
        (F.col("rows_before") + F.col("month_row")).alias("row_index"), *PREPARED_COLUMNS[1:]
    )


def clickstream_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the Chinese wiki's dump lines into the stored, cleaned clickstream."""
    root = scratch_path(spark, "clickstream-prepare")
    return prepare_clickstream(spark, lines_of(spark, data_dir), f"{root}/clickstream", f"{root}/quarantine")


CLICKSTREAM_PREPARE_SQL = "WITH " + PARSED_LINES + ",\n" + PREPARED_ZH_LINES + """
SELECT CAST(row_number() OVER (ORDER BY period, file_name, line_no) - 1 AS BIGINT) AS row_index,
       period, prev_page, curr_page, link_type, clicks, file_name, line_no
FROM prepared"""


def load_dumps_strict(
    spark: SparkSession, input_path: str, output_path: str, stop_on_bad_count: bool = False
) -> DataFrame:
    """Load whole dump files or nothing of them; returns what became of each file.

    A file with an unreadable click count fails: nothing of it is stored, and its first
    such line is reported.  Accepted records of the other files are written by wiki, month
    and file, in place of what was stored of these files; other files of their months stay,
    so a month can be loaded piece by piece.  With ``stop_on_bad_count`` the first failed
    file ends the job with a ``ValueError`` before anything is stored.
    """
    staged = scratch_path(spark, "dump-lines")
    dumps.classify_lines(dumps.read_dump_lines(spark, input_path)).write.parquet(staged)
    classified = spark.read.parquet(staged)
    bad = F.col("outcome") == dumps.BAD_COUNT
    files = classified.groupBy("file_name").agg(
        F.count_if(F.col("outcome") == dumps.ACCEPTED).alias("accepted"),
        F.count_if(bad).alias("bad_counts"),
        F.min(F.when(bad, F.struct("line_no", "line"))).alias("first_bad"),
    )
    failed = files.where(F.col("bad_counts") > 0)
    if stop_on_bad_count and (found := failed.orderBy("file_name").first()):
        line_no, line = found["first_bad"]
        raise ValueError(f"{found['file_name']}, line {line_no}: unreadable click count in {line!r}")
    records = dumps.accepted_records(classified).join(failed.select("file_name"), "file_name", "left_anti")
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("lang", "period", "file_name").parquet(output_path))
    loaded = F.col("bad_counts") == 0
    # A loaded file without records replaces what was stored of it, too.
    place = ["lang", "period", "file_name"]
    named = files.where(loaded & (F.col("accepted") == 0)).select(
        dump_lang(F.col("file_name")).alias("lang"), dump_period(F.col("file_name")).alias("period"), "file_name"
    )
    stored = spark.read.schema(records.schema).parquet(output_path).select(*place).distinct()
    for lang, period, name in named.join(stored, place).collect():
        records.where(F.lit(False)).drop(*place).write.mode("overwrite").parquet(
            f"{output_path}/lang={lang}/period={period}/file_name={name}"
        )
    return files.select(
        "file_name",
        loaded.alias("loaded"),
        F.when(loaded, F.col("accepted")).otherwise(0).alias("records"),
        "bad_counts",
        F.col("first_bad.line_no").alias("first_bad_line_no"),
        F.col("first_bad.line").alias("first_bad_line"),
    )


def clickstream_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which dump files load in strict mode, and the first bad line of those that don't."""
    return load_dumps_strict(spark, lines_of(spark, data_dir), scratch_path(spark, "strict-load"))


CLICKSTREAM_LOAD_STRICT_SQL = "WITH " + PARSED_LINES + """
SELECT file_name, count(*) FILTER (outcome = 'bad_count') = 0 AS loaded,
       CASE WHEN count(*) FILTER (outcome = 'bad_count') = 0
            THEN count(*) FILTER (outcome = 'accepted') ELSE 0 END AS records,
       count(*) FILTER (outcome = 'bad_count') AS bad_counts,
       min(line_no) FILTER (outcome = 'bad_count') AS first_bad_line_no,
       arg_min(line, line_no) FILTER (outcome = 'bad_count') AS first_bad_line
FROM parsed GROUP BY file_name"""


def job_edges(
    spark: SparkSession, input_path: str, lang: str = DEFAULT_LANG, quarantine_path: str | None = None
) -> DataFrame:
    """Edge rows of one wiki's dump lines; refused lines go to ``quarantine_path``, if given."""
    classified = classify_wiki(dumps.read_dump_lines(spark, input_path), lang)
    if quarantine_path:
        # Both outputs read the parsed lines, so these are written once.
        staged = scratch_path(spark, "dump-lines")
        classified.write.parquet(staged)
        classified = spark.read.parquet(staged)
    rows, refused = split_outcomes(classified)
    if quarantine_path:
        refused.write.mode("overwrite").partitionBy("period").parquet(quarantine_path)
    return cleaning.to_edges(rows)


def run_pagerank_uniform_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rounds: int = pagerank.ROUNDS,
    lang: str = DEFAULT_LANG,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Uniform PageRank from dump lines; writes ``page⇥rank⇥links`` text lines."""
    from clickgraph.plans.ranking import uniform_with_links

    ranked = uniform_with_links(job_edges(spark, input_path, lang, quarantine_path), rounds)
    sinks.write_rank_links(ranked, output_path)
    return ranked


def pagerank_uniform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: ten rounds of uniform PageRank from raw dump lines."""
    out = scratch_path(spark, "pagerank-uniform")
    return run_pagerank_uniform_job(
        spark, lines_of(spark, data_dir), f"{out}/ranks", quarantine_path=f"{out}/quarantine"
    )


PREPARED_EDGES_PREFIX = "WITH " + PARSED_LINES + ",\n" + PREPARED_ZH_LINES + """,
edges AS (SELECT prev_page AS src, curr_page AS dst, clicks AS weight FROM prepared)"""

PAGERANK_UNIFORM_JOB_SQL = graph_rank_sql(
    PREPARED_EDGES_PREFIX, "SELECT 0 AS g, src, dst, weight FROM edges", "uniform"
) + """
SELECT r10.page, r10.rank, a.links FROM r10
JOIN (SELECT src, list_sort(list(dst)) AS links FROM edges GROUP BY src) a ON a.src = r10.page"""


def run_pagerank_weighted_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rounds: int = pagerank.ROUNDS,
    lang: str = DEFAULT_LANG,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Weighted PageRank from dump lines.

    Writes every page as ``('page', rank)`` in descending rank order to
    ``<output_path>/ranks`` and the top ten as ``page: rank`` (5 decimals) to
    ``<output_path>/top10``; returns all pages with their position.
    """
    edge_rows = job_edges(spark, input_path, lang, quarantine_path)
    ranks = pagerank.rank_graph(edge_rows, pagerank.WEIGHTED, rounds=rounds)
    sinks.write_sorted_ranks(ranks, f"{output_path}/ranks")
    top = ranking.top_pages_labelled(ranks, 10)
    sinks.labelled_top_lines(top).coalesce(1).write.mode("overwrite").text(f"{output_path}/top10")
    return ranking.sort_by_rank(ranks)


def pagerank_weighted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank from raw dump lines, written in rank order with a top-ten report."""
    out = scratch_path(spark, "pagerank-weighted")
    return run_pagerank_weighted_job(
        spark, lines_of(spark, data_dir), out, quarantine_path=f"{out}/quarantine"
    )


PAGERANK_WEIGHTED_JOB_SQL = graph_rank_sql(
    PREPARED_EDGES_PREFIX, "SELECT 0 AS g, src, dst, weight FROM edges", "weighted"
) + """
SELECT row_number() OVER (ORDER BY round(rank, 12) DESC, page) AS position, page, rank FROM r10"""


def run_in_weight_score_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    lang: str = DEFAULT_LANG,
    quarantine_path: str | None = None,
) -> DataFrame:
    """One damped round of received clicks; writes ``page⇥score⇥dst:weight,…`` in page order."""
    scored = pagerank.in_weight_score(job_edges(spark, input_path, lang, quarantine_path))
    # The scores are stored once; the text and the caller both read them from there.
    staged = scratch_path(spark, "scores")
    scored.write.parquet(staged)
    scored = spark.read.parquet(staged)
    sinks.write_score_links(scored, output_path)
    return scored


def in_weight_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One damped round of received clicks from raw dump lines, written in page order."""
    out = scratch_path(spark, "in-weight-score")
    return run_in_weight_score_job(
        spark, lines_of(spark, data_dir), f"{out}/scores", quarantine_path=f"{out}/quarantine"
    )


IN_WEIGHT_SCORE_JOB_SQL = PREPARED_EDGES_PREFIX + """,
pages AS (SELECT src AS page FROM edges UNION SELECT dst FROM edges),
i AS (SELECT dst AS page, sum(weight) AS w FROM edges GROUP BY dst),
o AS (SELECT src AS page, list_sort(list({'dst': dst, 'weight': weight})) AS links FROM edges GROUP BY src)
SELECT p.page, (1 - CAST(0.85 AS DOUBLE)) + CAST(0.85 AS DOUBLE) * coalesce(i.w, 0.0) AS score,
       coalesce(o.links, []) AS links
FROM pages p LEFT JOIN i USING (page) LEFT JOIN o USING (page)"""


def resumable_pagerank(
    spark: SparkSession,
    edge_rows: DataFrame,
    snapshot_root: str,
    rounds: int = pagerank.ROUNDS,
    variant: str = pagerank.UNIFORM,
    damping: float = pagerank.DAMPING,
    stop_after: int | None = None,
) -> DataFrame:
    """PageRank that saves every round under ``snapshot_root`` and resumes from the
    last complete snapshot; a resumed run ends exactly as an unbroken one.

    Only snapshots of the same edges, variant and damping are resumed: each such run has
    a folder of its own, which ``snapshots.run_path`` names.

    ``stop_after`` ends the run after that round (as an interrupted run would).
    Returns the ranks after the last round run: ``page, rank``.
    """
    snapshot_root = snapshots.run_path(snapshot_root, edge_rows, variant, damping)
    share = pagerank.WEIGHTED if variant == pagerank.WEIGHTED else pagerank.UNIFORM
    graph = pagerank.prepare_graph(edge_rows, share, with_vertices=(variant == pagerank.TEXTBOOK))
    saved = [k for k in snapshots.complete_rounds(spark, snapshot_root) if k <= rounds]
    start, first = None, 1
    if saved:
        start = snapshots.load_round(spark, snapshot_root, saved[-1])
        first = saved[-1] + 1
    last = rounds if stop_after is None else min(rounds, stop_after)
    result = pagerank.run_pagerank(
        graph,
        variant,
        last,
        damping,
        start=start,
        first_round=first,
        store_round=lambda k, df: snapshots.save_round(df, snapshot_root, k),
    )
    return result.ranks


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of uniform PageRank with a snapshot per round (resumable)."""
    root = scratch_path(spark, "pagerank-snapshots")
    return resumable_pagerank(spark, edges(spark, data_dir), root)


def rank_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each page's uniform rank settles: its rank after every saved round."""
    root, edge_rows = scratch_path(spark, "rank-history"), edges(spark, data_dir)
    resumable_pagerank(spark, edge_rows, root)
    run = snapshots.run_path(root, edge_rows, pagerank.UNIFORM, pagerank.DAMPING)
    return snapshots.load_history(spark, run)


def _resume_sql(select: str) -> str:
    from clickgraph.plans.ranking import UNIFORM_RANKS_SQL

    return UNIFORM_RANKS_SQL + "\n" + select


PAGERANK_RESUME_SQL = _resume_sql("SELECT page, rank FROM r10")
RANK_SNAPSHOT_HISTORY_SQL = _resume_sql(
    " UNION ALL ".join(f"SELECT page, CAST({k} AS INT) AS round_no, rank FROM r{k}" for k in range(1, 11))
)
