"""Streaming ingestion of container samples and per-minute CPU windows.

Samples land as Parquet files in a source folder (the sampler's rows, in arrival
order).  A restarted job continues from its checkpoint, and each output row is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickgraph.operators.telemetry import CONTAINER_FIELDS, STATS_COLUMNS, parse_container_samples
from clickgraph.schemas import CONTAINER_SAMPLES_SCHEMA

WINDOW_LATENESS = "15 minutes"


def read_sample_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CONTAINER_SAMPLES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def add_new_samples(rows: DataFrame, path: str) -> None:
    """Append the samples in ``rows`` that the table at ``path`` lacks.

    Only the stored samples of the same files and days are read for that.  A batch that
    runs again after a stop finds what it stored and adds only the rest.
    """
    rows = rows.withColumn("day", F.to_date(F.timestamp_seconds("time_s"))).persist()
    try:
        new = rows.select("file_name", "day").distinct().collect()
        files, days = ({row[i] for row in new} for i in (0, 1))
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
        near = stored.where(F.col("file_name").isin(*files) & F.col("day").isin(*days))
        sample = F.struct(*CONTAINER_FIELDS)
        known = near.select(sample.alias("known"))
        rows.join(known, sample == F.col("known"), "left_anti").write.mode("append").partitionBy("file_name", "day").parquet(path)
    finally:
        rows.unpersist()


def start_container_stats_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    containers: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "3 seconds",
) -> StreamingQuery:
    """Append typed samples of the chosen containers to ``output_dir`` and unreadable samples
    to ``quarantine_dir``, each distinct one once and however late it comes.

    The stored tables themselves tell which samples are copies, so the stream keeps no state.
    """
    def store(batch: DataFrame, _: int) -> None:
        parsed = parse_container_samples(batch)
        wanted = F.col("container").isin(*containers) if containers else F.lit(True)
        add_new_samples(parsed.where(F.col("readable") & wanted).drop("readable"), output_dir)
        add_new_samples(parsed.where(~F.col("readable")).drop("readable"), quarantine_dir)

    day = F.lit(None).cast("date").alias("day")
    empty = parse_container_samples(spark.createDataFrame([], CONTAINER_SAMPLES_SCHEMA)).drop("readable").select("*", day)
    for path in (output_dir, quarantine_dir):
        empty.write.mode("ignore").partitionBy("file_name", "day").parquet(path)
    stream = read_sample_stream(spark, source_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_container_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed samples in a container stats stream's output table."""
    empty = parse_container_samples(spark.createDataFrame([], CONTAINER_SAMPLES_SCHEMA))
    return spark.read.schema(empty.schema).parquet(output_dir).select(*STATS_COLUMNS)


def cpu_windows(stats: DataFrame, width: str = "60 seconds") -> DataFrame:
    """Mean and peak CPU per run, container and tumbling window (aligned to the epoch)."""
    return stats.groupBy("run", "container", F.window("ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("cpu_pct").alias("mean_cpu_pct"),
        F.max("cpu_pct").alias("max_cpu_pct"),
    ).select("run", "container", F.col("w.start").alias("window_start"), "samples", "mean_cpu_pct", "max_cpu_pct")


def start_cpu_window_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = WINDOW_LATENESS,
    width: str = "60 seconds",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Per-minute CPU windows, each written once after the watermark closes it.

    The watermark trails the newest sample time by ``lateness``; it is taken before
    unreadable samples are refused, so a stopped container's samples still move time
    forward.
    """
    stream = read_sample_stream(spark, source_dir, max_files_per_trigger)
    timed = stream.withColumn("ts", F.timestamp_seconds(F.col("time_s"))).withWatermark("ts", lateness)
    once = timed.dropDuplicates([*CONTAINER_FIELDS, "ts"])
    parsed = parse_container_samples(once, distinct=False)
    stats = parsed.where(F.col("readable")).select(*STATS_COLUMNS)
    windows = cpu_windows(stats, width)
    writer = (
        windows.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start(output_dir)
