"""Streaming monthly clickstream pairs from arriving page views.

A view's pair depends on the visitor's previous view that UTC day, and views arrive
up to hours late, so a late view can change the pair of the view after it.  Each
micro-batch appends its views to a staging table and looks only at the visitors it has,
on the days it touches: their pairs before the batch are taken from the counts and their
pairs with it are added.  What is stored is this difference, named by the batch, so a
micro-batch that runs again replaces its own rows.  Monthly pair counts are the sum of all
differences; they are exact however late or repeated the events are, and the stream
keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickgraph.operators.views import SECONDS_PER_DAY, clean_views, view_pairs, with_previous_page
from clickgraph.schemas import PAGE_VIEWS_SCHEMA

PAIR_KEYS = ["lang", "period", "prev_page", "curr_page", "link_type"]


def day_number(ts) -> F.Column:
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")


def pair_changes(views: DataFrame, is_new: F.Column) -> DataFrame:
    """How the views that are new change the pair counts of all ``views``."""
    def counted(some: DataFrame, sign: float) -> DataFrame:
        return view_pairs(with_previous_page(clean_views(some))).withColumn("clicks", F.lit(sign))

    changes = counted(views, 1.0).union(counted(views.where(~is_new), -1.0))
    return changes.groupBy(*PAIR_KEYS).agg(F.sum("clicks").alias("clicks")).where("clicks != 0")


def update_batch(batch: DataFrame, batch_id: int, staging_dir: str, counts_dir: str) -> None:
    spark = batch.sparkSession
    staged = batch.withColumn("day", day_number(F.col("ts"))).withColumn("batch", F.lit(batch_id))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(staging_dir))
    # The days one micro-batch touches span its event times: a handful of values.
    days = [r["day"] for r in staged.select("day").distinct().collect()]
    if not days:
        return
    stored = spark.read.schema(staged.schema).parquet(staging_dir).where(F.col("day").isin(days) & (F.col("batch") <= batch_id))
    is_new = F.col("batch") == batch_id
    visitors = stored.where(is_new).select("user_id", "day").distinct()
    changes = pair_changes(stored.join(visitors, ["user_id", "day"], "left_semi"), is_new)
    changes.write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")


def start_view_pairs_stream(
    spark: SparkSession,
    source_dir: str,
    staging_dir: str,
    counts_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    reader = spark.readStream.schema(PAGE_VIEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    views = reader.parquet(source_dir)
    writer = views.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, batch_id: update_batch(df, batch_id, staging_dir, counts_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def monthly_pair_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Current monthly pair counts: ``lang, period, prev_page, curr_page, link_type, clicks``."""
    changes = spark.read.parquet(counts_dir)
    return changes.groupBy(*PAIR_KEYS).agg(F.sum("clicks").alias("clicks")).where("clicks > 0")
