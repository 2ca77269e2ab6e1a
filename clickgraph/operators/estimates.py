"""Estimates for very large inputs: distinct counts, rank quantiles, heavy pairs and
PageRank by simulated random surfers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.operators.indexing import with_row_index
from clickgraph.session import checkpoint_root, scratch_path, stored_buckets

QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Edge rows of one page that a task of a random-walk step takes at most.
CHUNK = 100_000


def approx_distinct(df: DataFrame, keys: list[str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group (relative standard
    deviation ``rsd``; the sketches are merged map-side, so nothing per value is shuffled)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).cast("double").alias("pages"))


def rank_quantiles(ranks: DataFrame, qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``rank`` (a Greenwald-Khanna summary per task, merged):
    each returned value is a rank held by some page, within N / accuracy positions."""
    arr = ranks.agg(F.percentile_approx("rank", list(qs), accuracy).alias("v"))
    return arr.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("rank"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.rank").alias("rank"))


def keep_heaviest(table: pa.Table, keep: int) -> pa.Table:
    """Sum the weights of equal pairs and keep at most ``keep`` of them.

    What the heaviest pair beyond them weighs is taken from all (a weighted Misra-Gries
    summary), so each weight is short by at most the total divided by ``keep`` + 1, however
    many summaries are added up and cut again.
    """
    sums = table.group_by(["src", "dst"]).aggregate([("weight", "sum")]).rename_columns(["src", "dst", "weight"])
    if len(sums) <= keep:
        return sums
    sums = sums.sort_by([("weight", "descending")])
    least = sums.column("weight")[keep]
    sums = sums.slice(0, keep)
    sums = sums.set_column(2, "weight", pc.subtract(sums.column("weight"), least))
    return sums.filter(pc.greater(sums.column("weight"), 0))


def heavy_pairs(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Pairs carrying at least ``share`` of all clicks, with their exact clicks.

    Each task keeps a summary of 4 / ``share`` pairs at most.  Their sum names fewer than
    2 / ``share`` candidates, among them every heavy pair; only those are counted exactly.
    Memory and shuffle don't grow with the number of different pairs.
    """
    keep = math.ceil(4 / share)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = keep_heaviest(rows if held is None else pa.concat_tables([held, rows]), keep)
        if held is not None:
            yield from held.combine_chunks().to_batches()

    rows = edges.select("src", "dst", F.col("weight").cast("double").alias("weight"))
    least = share * (rows.agg(F.sum("weight")).first()[0] or 0.0)
    summed = rows.mapInArrow(summarize, rows.schema).groupBy("src", "dst").agg(F.sum("weight").alias("estimate"))
    candidates = summed.filter(F.col("estimate") >= least * 0.7).select("src", "dst")
    counted = rows.join(F.broadcast(candidates), ["src", "dst"]).groupBy("src", "dst").agg(F.sum("weight").alias("clicks"))
    return counted.filter(F.col("clicks") >= least)


def random_walk_ranks(
    edges: DataFrame, walkers_per_page: int = 400, damping: float = 0.85, seed: int = 7
) -> DataFrame:
    """PageRank with redistributed dangling rank, estimated by simulated surfers.

    ``walkers_per_page`` surfers start on every page.  At each step a surfer on a page with
    out-links follows one of its edge rows with probability ``damping`` and otherwise stops
    (a jump); on a page without out-links it always stops.  Since jumps land uniformly, a
    page's rank is its share of all visits (renewal argument), so ranks sum to 1.  The
    simulation ends when no surfer is left.

    Surfers are counts, never rows.  The n that leave a page are spread over its d numbered
    edge rows at even steps from one random point: each row gets n / d of them, rounded up or
    down with the right chance.  A step is thus a join of page counts with the edges, which
    lie in buckets by source; a page with very many edges is split over several.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    rows = with_row_index(edges.select("src", "dst"), [F.col("src")], "edge").checkpoint(eager=True)
    out = rows.groupBy(F.col("src").alias("page")).agg(F.min("edge").alias("first"), F.count(F.lit(1)).alias("d"))
    ends = rows.select(F.explode(F.array("src", "dst")).alias("page")).distinct()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salts = F.floor(F.coalesce("d", F.lit(0)) / CHUNK).cast("int")
    pages = stored_buckets(ends.join(out, "page", "left").withColumn("salts", salts), ["page"], buckets, "surfed_pages")
    numbered = rows.join(out.withColumnRenamed("page", "src"), "src").select(
        "src", (F.col("edge") - F.col("first")).alias("place"), "dst"
    )
    links = stored_buckets(numbered.withColumn("salt", F.floor(F.col("place") / CHUNK).cast("int")), ["src", "salt"], buckets, "surfed_links")
    path, step = scratch_path(spark, "visits"), 0
    here = pages.select("page", F.lit(walkers_per_page).cast("bigint").alias("n"))
    while True:
        here.write.parquet(f"{path}/step={step}")
        here = spark.read.schema("page string, n bigint").parquet(f"{path}/step={step}")
        if here.isEmpty():
            break
        step += 1
        # A hash of page and step is the random number, so a task that runs again moves the same surfers.
        chance = lambda kind: F.pmod(F.xxhash64("page", F.lit(seed), F.lit(step), F.lit(kind)), F.lit(1 << 30)) / (1 << 30)
        leaving = pages.filter("d > 0").join(here, "page").select(
            F.col("page").alias("src"), "d", F.floor(damping * F.col("n") + chance(0)).alias("n"), chance(1).alias("u"),
            F.explode(F.sequence(F.lit(0), "salts")).alias("salt"),
        )
        before = lambda place: F.floor(F.col("u") + place * F.col("n") / F.col("d"))
        sent = links.join(leaving.filter("n > 0"), ["src", "salt"]).select(
            F.col("dst").alias("page"), (before(F.col("place") + 1) - before(F.col("place"))).alias("n")
        )
        here = sent.filter("n > 0").groupBy("page").agg(F.sum("n").alias("n"))
    visits = spark.read.schema("page string, n bigint").parquet(path).groupBy("page").agg(F.sum("n").alias("v"))
    total = visits.agg(F.sum("v")).first()[0]
    return visits.select("page", (F.col("v") / F.lit(float(total or 1))).alias("rank"))
