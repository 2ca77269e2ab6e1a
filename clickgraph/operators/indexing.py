"""Gap-free row numbering of a large table without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.  Here
the table is range-partitioned and sorted, materialised with a reliable checkpoint
(so re-running a lost task cannot reshuffle rows between partitions), and each row's
index is its place within its partition plus the number of rows in all earlier
partitions.  Only one row per partition is aggregated to compute those offsets.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgraph.session import checkpoint_root, scratch_path

PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_row_index(df: DataFrame, order: list[Column], name: str = "row_index") -> DataFrame:
    """Add ``name`` numbering the rows 0..n-1 in the given sort order.

    Rows that tie on every sort key are interchangeable; a hash of the row breaks such
    ties only so that a very common key can still be spread over several range
    partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tie = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    ordered = df.select("*", tie).orderBy(*order, F.col("_tie")).drop("_tie")
    staged = ordered.checkpoint(eager=True)
    placed = staged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the window below sees only that many rows.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local_pos = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), PARTITION_SHIFT)
    indexed = placed.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + local_pos).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )
    return indexed


def number_pages(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edges`` with a number in place of each page, and a table of ``node`` and its ``page``.

    Numbers are hashes, so links get theirs without a join.  Should two pages share one, all
    pages are numbered anew.
    """
    spark, path = edges.sparkSession, scratch_path(edges.sparkSession, "page-numbers")
    pages = edges.select(F.explode(F.array("src", "dst")).alias("page")).distinct()
    for seed in count():
        pages.select(F.xxhash64("page", F.lit(seed)).alias("node"), "page").write.parquet(f"{path}/{seed}")
        names = spark.read.parquet(f"{path}/{seed}")
        if names.groupBy("node").count().filter("count > 1").isEmpty():
            return edges.withColumns({end: F.xxhash64(end, F.lit(seed)) for end in ("src", "dst")}), names


def named_pages(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """``ranks`` with pages in place of the numbers that ``number_pages`` gave them."""
    return ranks.withColumnRenamed("page", "node").join(names, "node").select(ranks.columns)
