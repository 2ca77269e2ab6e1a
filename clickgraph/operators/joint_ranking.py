"""Several PageRanks of one link graph in the same rounds.

Rankings by other variants, or on other parts of the edge rows, follow the same links.  A
link is stored once with its share in each ranking, null where the ranking lacks it, and a
page has one row with all its ranks, null where it dropped out.  Each round then sends one
row for a link instead of one for each ranking, and its page numbers only once.

The shares lie in buckets by source, so rounds don't move them; a source with very many edge
rows is split over several.  The variants are described in ``clickgraph.operators.pagerank``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgraph.operators.pagerank import CUT_EVERY, DAMPING, ROUNDS, SPLIT_ROWS, TEXTBOOK, UNIFORM, WEIGHTED
from clickgraph.session import stored_buckets


class Ranking(NamedTuple):
    """A variant, and which edge rows it takes (all by default)."""

    variant: str = UNIFORM
    among: Column | None = None

    def amount(self) -> Column:
        """What an edge row counts for in the share of its link; null if it isn't taken."""
        value = F.col("weight") if self.variant == WEIGHTED else F.lit(1)
        return value if self.among is None else F.when(self.among, value)


@dataclass
class JointGraph:
    """Links of all ``rankings`` with a share for each; page numbers are those of ``number_pages``."""

    rankings: dict[str, Ranking]
    links: DataFrame  # src, salt where sources are split, dst, a share for each ranking
    split: DataFrame | None  # page, salts
    sources: DataFrame  # page, what it sends out in each ranking (null: not a source there)
    pages: DataFrame | None  # page, if a ranking keeps all
    n_sources: dict[str, int]
    n_pages: int


def prepare_joint(edges: DataFrame, names: DataFrame, rankings: dict[str, Ranking], split_rows: int = SPLIT_ROWS) -> JointGraph:
    """Precompute the shares of numbered edge rows (src, dst, weight and what ``rankings`` look at)."""
    buckets = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = [F.sum(ranking.amount()).alias(name) for name, ranking in rankings.items()]
    totals = edges.groupBy(F.col("src").alias("page")).agg(*sums, F.count(F.lit(1)).alias("rows"))
    sources = stored_buckets(totals, ["page"], buckets, "joint_sources", placed=True)
    split = sources.filter(F.col("rows") > split_rows).select("page", F.ceil(F.col("rows") / split_rows).cast("int").alias("salts"))
    split = None if split.isEmpty() else split
    own = sources.select(F.col("page").alias("src"), *(F.col(name).alias(f"{name}_total") for name in rankings))
    keys = ["src"]
    if split is not None:
        few = F.broadcast(split.withColumnRenamed("page", "src"))  # one of split_rows edge rows at most
        salt = F.coalesce(F.pmod(F.xxhash64("dst"), "salts"), F.lit(0)).cast("int")
        edges, keys = edges.join(few, "src", "left").withColumn("salt", salt), ["src", "salt"]
        own = own.join(few, "src", "left").withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)))
    share = lambda name: F.when(F.col(name).isNotNull(), F.coalesce(F.try_divide(name, f"{name}_total"), F.lit(0.0)))
    # Merging, joining and storing all keep to the one partitioning by source.
    merged = edges.repartition(buckets, *keys).groupBy(*keys, "dst").agg(*sums)
    shares = merged.join(own, keys).select(*keys, "dst", *(share(name).alias(name) for name in rankings))
    keep_all = any(ranking.variant == TEXTBOOK for ranking in rankings.values())
    counts = sources.agg(*(F.count(name).alias(name) for name in rankings)).first().asDict()
    return JointGraph(
        rankings, stored_buckets(shares, keys, buckets, "joint_links", placed=True), split, sources,
        stored_buckets(names.select(F.col("node").alias("page")), ["page"], buckets, "joint_pages") if keep_all else None,
        counts, names.count() if keep_all else 0,
    )


def start_ranks(graph: JointGraph) -> DataFrame:
    """1 for each source; 1 / N for every page in the textbook variant."""
    first = lambda name, ranking: (
        F.lit(1.0 / max(graph.n_pages, 1)) if ranking.variant == TEXTBOOK else F.when(F.col(name).isNotNull(), F.lit(1.0))
    )
    rows = graph.sources if graph.pages is None else graph.pages.join(graph.sources, "page", "left")
    return rows.select("page", *(first(*item).alias(item[0]) for item in graph.rankings.items()))


def joint_round(graph: JointGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One damped round of all rankings: ``page`` and its rank in each."""
    senders, keys = ranks, ["src"]
    if graph.split is not None:
        salts = F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1))
        senders, keys = ranks.join(F.broadcast(graph.split), "page", "left").withColumn("salt", salts), ["src", "salt"]
    senders = senders.select(*keys[1:], F.col("page").alias("src"), *(F.col(name).alias(f"{name}_rank") for name in graph.rankings))
    # A sum of nulls is null: pages that receive nothing drop out.
    received = graph.links.join(senders, keys).groupBy(F.col("dst").alias("page")).agg(
        *(F.sum(F.col(name) * F.col(f"{name}_rank")).alias(name) for name in graph.rankings)
    )
    if graph.pages is not None:
        received = graph.pages.join(received, "page", "left")

    def rank(name: str, variant: str) -> Column:
        if variant == TEXTBOOK:
            return F.lit((1.0 - damping) / max(graph.n_pages, 1)) + damping * F.coalesce(name, F.lit(0.0))
        return F.lit((1.0 - damping) / (max(graph.n_sources[name], 1) if variant == WEIGHTED else 1)) + damping * F.col(name)

    return received.select("page", *(rank(name, ranking.variant).alias(name) for name, ranking in graph.rankings.items()))


def joint_rounds(graph: JointGraph, rounds: int = ROUNDS, every: bool = False) -> list[DataFrame]:
    """The ranks after the last round; with ``every``, the start ranks and those of each round.

    Ranks are stored in buckets by page every few rounds, which bounds the plan, and the
    next round takes them from there without moving them.
    """
    buckets = int(graph.links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = start_ranks(graph)
    found = [ranks]
    for k in range(1, rounds + 1):
        ranks = joint_round(graph, ranks)
        if every or k % CUT_EVERY == 0 or k == rounds:
            ranks = stored_buckets(ranks, ["page"], buckets, "joint_ranks", placed=True)
        found = [*found, ranks] if every else [ranks]
    return found
