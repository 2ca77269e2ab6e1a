"""Streaming ingestion of clickstream dump files as they land.

Each micro-batch holds newly arrived dump lines.  They are parsed, validated and
cleaned exactly as the batch preparation does; cleaned rows are appended by month,
refused lines go to a quarantine table with their reason.

A line is known by its file name and line number.  Lines that earlier micro-batches
stored are left out, so a file delivered again adds nothing, and a dump file may arrive
in any number of parts.  Every write of micro-batch B goes to partitions tagged with B
and replaces them, so a micro-batch that is re-run after a failure rewrites its own
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickgraph.plans.jobs import classify_wiki, split_outcomes
from clickgraph.schemas import DUMP_LINE_SCHEMA

BATCH_COLUMN = "ingest_batch"
LINE_KEY = ["file_name", "line_no"]
INGESTED_COLUMNS = ["period", "prev_page", "curr_page", "link_type", "clicks", "file_name", "line_no"]
INGESTED_SCHEMA = (
    "prev_page string, curr_page string, link_type string, clicks double, file_name string, line_no bigint, period int"
)


def _append_new(lines: DataFrame, months: list[int], path: str, batch_id: int) -> None:
    """Append the lines that no earlier micro-batch stored under ``path``.

    A file's name fixes its month, so only the months of this micro-batch are read.
    """
    spark = lines.sparkSession
    if batch_id > 0:
        stored = spark.read.schema(f"file_name string, line_no bigint, period int, {BATCH_COLUMN} bigint").parquet(path)
        seen = stored.where(F.col("period").isin(months) & (F.col(BATCH_COLUMN) < batch_id))
        lines = lines.join(seen.select(*LINE_KEY), LINE_KEY, "left_anti")
    # Few files for each month, however many tasks parsed the lines.
    (lines.hint("rebalance", "period").withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period", BATCH_COLUMN).parquet(path))


def ingest_batch(batch: DataFrame, batch_id: int, output_dir: str, quarantine_dir: str, lang: str) -> None:
    """Process one micro-batch of dump lines (see the module description)."""
    # Every output reads the parsed lines; kept for the micro-batch, each line is parsed once.
    classified = classify_wiki(batch, lang).persist()
    try:
        # The months that a micro-batch touches: a handful of values.
        months = [r["period"] for r in classified.select("period").distinct().collect()]
        rows, refused = split_outcomes(classified)
        _append_new(rows.select(*INGESTED_COLUMNS), months, output_dir, batch_id)
        _append_new(refused, months, quarantine_dir, batch_id)
    finally:
        classified.unpersist()


def start_click_lines_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    lang: str = "zh",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Ingest dump-line files landing in ``source_dir`` (Parquet ``file_name, line_no, line``)."""
    reader = spark.readStream.schema(DUMP_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source_dir)
    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, output_dir, quarantine_dir, lang)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(output_dir).select(*INGESTED_COLUMNS)
