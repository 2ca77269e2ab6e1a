"""Reading clickstream dump lines and parsing them into typed records.

A dump line is ``prev_page⇥curr_page⇥link_type⇥count``.  Every distinct line
(file name, line number) gets exactly one outcome: ``accepted``, ``header`` or a
refusal reason, checked in this order after stripping spaces, carriage returns and
newlines around the line:

* ``header``: the fourth field is exactly ``count`` (wherever the line occurs);
* ``too_few_fields``: under four tab-separated fields (an empty line has one);
* ``bad_count``: the count, trimmed of spaces, is not a plain non-negative finite
  decimal number (``12``, ``12.0`` and ``1e3`` are fine; ``-1``, ``NaN``, ``inf``,
  ``1,204`` and ``many`` are not);
* ``empty_page``: the first or second field is empty.

Fields after the fourth are ignored; the first three are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgraph.functions.text import dump_lang, dump_period, parse_count, strip_line
from clickgraph.schemas import HEADER_COUNT_FIELD

ACCEPTED = "accepted"
HEADER = "header"
BAD_COUNT = "bad_count"
REFUSAL_REASONS = ("too_few_fields", BAD_COUNT, "empty_page")


def read_dump_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw dump ``.tsv`` files as ``(file_name, line_no, line)``.

    Line numbers are computed without funnelling a file through one task: each
    split of a file keeps its lines in order, so a line's number is the count of lines
    in earlier splits of the same file plus its place in its own split.  Only the
    per-split line counts (one row per file split) are aggregated and joined back.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("block_lines"), F.min("row_id").alias("first_row_id")
    )
    by_file = Window.partitionBy("file_name").orderBy("block_start")
    blocks = blocks.withColumn(
        "lines_before",
        F.coalesce(F.sum("block_lines").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return raw.join(blocks, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines from a Parquet table ``(file_name, line_no, line)`` or from ``.tsv`` files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    return read_dump_text(spark, path)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Give every distinct dump line its outcome and its parsed fields.

    Rows with equal ``(file_name, line_no)`` are copies and count once.  Output columns:
    ``file_name, line_no, line, outcome, prev_page, curr_page, link_type, clicks,
    period, lang``; the parsed fields are only meaningful for accepted lines.
    """
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    parts = F.split(strip_line(F.col("line")), "\t", -1)
    n_fields = F.size(parts)
    count_text = F.get(parts, 3)
    clicks = parse_count(count_text)
    first, second = F.get(parts, 0), F.get(parts, 1)
    outcome = (
        F.when((n_fields >= 4) & (count_text == HEADER_COUNT_FIELD), F.lit(HEADER))
        .when(n_fields < 4, F.lit("too_few_fields"))
        .when(clicks.isNull(), F.lit(BAD_COUNT))
        .when((first == "") | (second == ""), F.lit("empty_page"))
        .otherwise(F.lit(ACCEPTED))
    )
    return distinct.select(
        "file_name",
        "line_no",
        "line",
        outcome.alias("outcome"),
        first.alias("prev_page"),
        second.alias("curr_page"),
        F.get(parts, 2).alias("link_type"),
        clicks.alias("clicks"),
        dump_period(F.col("file_name")).alias("period"),
        dump_lang(F.col("file_name")).alias("lang"),
    )


def accepted_records(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed clickstream records keyed by ``(file_name, line_no)``."""
    return classified.where(F.col("outcome") == ACCEPTED).select(
        "file_name", "line_no", "prev_page", "curr_page", "link_type", "clicks", "period", "lang"
    )


def refused_lines(classified: DataFrame) -> DataFrame:
    """Refused lines with their original text and the first reason that applies."""
    return classified.where(F.col("outcome").isin(*REFUSAL_REASONS)).select(
        "file_name", "line_no", "line", F.col("outcome").alias("reason")
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Per dump file: distinct lines, headers, accepted lines and refusals per reason."""
    outcome = F.col("outcome")
    counts = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outcome == HEADER).alias("headers"),
        F.count_if(outcome == ACCEPTED).alias("accepted"),
    ] + [F.count_if(outcome == reason).alias(reason) for reason in REFUSAL_REASONS]
    return classified.groupBy("file_name").agg(*counts)
