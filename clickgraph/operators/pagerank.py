"""PageRank over the clickstream link graph, in the variants the project reports.

All variants share one round: every ranked source sends a share of its rank along
each of its edge rows, the shares are summed per target, and a damped update gives
the new rank.  They differ in the share, the start values, the teleport term and
which pages keep a rank (d is the damping factor, 0.85 by default):

``uniform``
    start 1.0 per source; share = rank / out-degree (edge rows, repeats counted);
    new = (1 - d) + d * received.  A page that receives nothing drops out.
``weighted``
    start 1.0 per source; share = rank * weight / out-weight (0 when the out-weight is
    0); new = (1 - d) / S + d * received with S the number of sources.  Pages that
    receive nothing drop out.
``textbook``
    every page (N of them) starts at 1/N and keeps a row; share = rank / out-degree;
    new = (1 - d) / N + d * received.  With ``dangling='redistribute'`` each round
    also adds d * D / N, D being the rank held by pages without out-links, so ranks
    stay a probability distribution.

Plan shape, chosen for very large graphs:

* Edge rows are merged per (src, dst) once, with their share precomputed, and stored
  with a reliable checkpoint, hash-partitioned by source.  Rounds never re-shuffle
  or re-aggregate the edges.
* A source with more distinct targets than ``split_rows`` is split over several salt
  buckets; its rank row is copied to each bucket (a small stored table lists these hot
  sources; Spark broadcasts it if its bytes allow), so a hub page never lands in a single task.
* Whole rankings run on numbers in place of page titles, which come back at the end.
* Each round shuffles only rank rows (one per page and bucket) and the per-target
  partial sums; the sum is combined map-side before the shuffle.
* Ranks are cut from the lineage with a reliable checkpoint every few rounds (every
  round where a round reads the previous ranks twice), so a lost executor recomputes
  only a few rounds and the plan stays bounded however many rounds run.
* Independent graphs (one per month, per month window, ...) are ranked together in
  one loop by keying every table with the group columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.operators.indexing import named_pages, number_pages
from clickgraph.session import checkpoint_root, scratch_path, stored_buckets

UNIFORM = "uniform"
WEIGHTED = "weighted"
TEXTBOOK = "textbook"
DROP = "drop"
REDISTRIBUTE = "redistribute"

DAMPING = 0.85
ROUNDS = 10
# A source with more distinct targets than this is split over several tasks.
SPLIT_ROWS = 200_000
# Rounds between reliable checkpoints of the ranks when the plan grows linearly.
CUT_EVERY = 5
GRAPH_KEY = "_graph"


@dataclass
class LinkGraph:
    """A prepared graph: precomputed shares plus the per-source and per-page tables."""

    keys: list[str]
    share_kind: str
    shares: DataFrame  # keys, src, salt, dst, share
    hot: DataFrame  # keys, src, n_salts
    hot_rows: int
    sources: DataFrame  # keys, src, out_degree, out_weight
    group_sizes: DataFrame  # keys, n_sources, n_pages
    vertices: DataFrame | None = None  # keys, page, has_out
    user_keys: list[str] = field(default_factory=list)
    pairs: DataFrame | None = None  # keys, src, dst, rows, w
    partitions: int = 0
    _sizes: tuple | None = None

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add ``n_sources`` and ``n_pages`` of each row's graph.

        A single graph's sizes are literals; several graphs' sizes come from a join
        with the size table, one row per graph.
        """
        if not self.user_keys:
            if self._sizes is None:
                row = self.group_sizes.first()
                # A graph without edges has no size row, and no rows that would use one.
                self._sizes = (row["n_sources"], row["n_pages"]) if row else (1, 1)
            n_sources, n_pages = self._sizes
            return df.withColumn("n_sources", F.lit(n_sources).cast("bigint")).withColumn(
                "n_pages", F.lit(n_pages).cast("bigint")
            )
        return df.join(self.group_sizes, self.keys)


@dataclass
class RankResult:
    ranks: DataFrame  # user keys, page, rank
    rounds_run: int
    converged: bool | None
    trace: list[DataFrame]  # per round: keys, round_no, pages, total_rank


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def prepare_graph(
    edges: DataFrame,
    share: str = UNIFORM,
    keys: list[str] | tuple[str, ...] = (),
    with_vertices: bool = False,
    split_rows: int = SPLIT_ROWS,
) -> LinkGraph:
    """Precompute the shares of ``edges`` (columns: keys, src, dst, weight).

    A column ``rows``, if there is one, tells how many edge rows a row stands for.

    The edge rows are read once: they are merged per (src, dst) and stored with a
    reliable checkpoint; every other table is derived from those pairs.
    """
    user_keys = list(keys)
    if not user_keys:
        edges = edges.withColumn(GRAPH_KEY, F.lit(0))
        keys = [GRAPH_KEY]
    else:
        keys = list(keys)
    rows = F.sum("rows") if "rows" in edges.columns else F.count(F.lit(1))
    pairs = _checkpoint(
        edges.groupBy(*keys, "src", "dst").agg(rows.alias("rows"), F.sum("weight").alias("w"))
    )
    # One row per source; small next to the edges, kept in memory (recomputed from
    # the checkpointed pairs if an executor is lost).
    sources = pairs.groupBy(*keys, "src").agg(
        F.sum("rows").alias("out_degree"),
        F.sum("w").alias("out_weight"),
        F.count(F.lit(1)).alias("targets"),
    ).persist()
    hot = sources.where(F.col("targets") > split_rows).select(
        *keys, "src", F.ceil(F.col("targets") / F.lit(split_rows)).cast("int").alias("n_salts")
    ).persist()
    hot_rows = hot.count()
    graph = LinkGraph(keys, share, None, hot, hot_rows, sources, None, user_keys=user_keys)
    graph.pairs = pairs

    salted_pairs = pairs.join(hot, [*keys, "src"], "left").withColumn(
        "salt",
        F.when(F.col("n_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64("dst"), F.col("n_salts")).cast("int")
        ),
    )
    salted_sources = _replicate_over_salts(sources, hot, keys, "src", hot_rows)
    if share == WEIGHTED:
        share_col = F.coalesce(F.try_divide(F.col("w"), F.col("out_weight")), F.lit(0.0))
    else:
        share_col = F.col("rows") / F.col("out_degree")
    shares = salted_pairs.join(
        salted_sources.select(*keys, "src", "salt", "out_degree", "out_weight"), [*keys, "src", "salt"]
    ).select(*keys, "src", "salt", "dst", share_col.alias("share"))
    # The shares are stored as a table bucketed by the join key, so every round joins
    # the rank rows to them without moving the shares again.
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    graph.partitions = partitions
    join_cols = [*keys, "src", "salt"] if hot_rows else [*keys, "src"]
    graph.shares = stored_buckets(shares, join_cols, partitions, "pagerank_shares")
    graph.sources = sources.select(*keys, "src", "out_degree", "out_weight")

    n_sources = sources.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sources"))
    if with_vertices:
        stacked = pairs.select(*keys, F.col("src").alias("page"), F.lit(True).alias("o")).union(
            pairs.select(*keys, F.col("dst").alias("page"), F.lit(False).alias("o"))
        )
        # Stored like the sums that pages receive, so a round doesn't move the pages.
        graph.vertices = stored_buckets(
            stacked.groupBy(*keys, "page").agg(F.max("o").alias("has_out")), [*keys, "page"], partitions, "pagerank_pages"
        )
        n_pages = graph.vertices.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_pages"))
        sizes = n_sources.join(n_pages, keys, "full")
    else:
        sizes = n_sources.withColumn("n_pages", F.lit(None).cast("bigint"))
    graph.group_sizes = sizes.persist()
    graph.group_sizes.count()  # its size is then known where it is joined
    return graph


def link_targets(graph: LinkGraph) -> DataFrame:
    """Each source's link targets with repeats, sorted, rebuilt from the merged pairs."""
    keys = graph.keys
    lists = graph.pairs.groupBy(*keys, "src").agg(
        F.flatten(F.sort_array(F.collect_list(F.array_repeat(F.col("dst"), F.col("rows").cast("int"))))).alias(
            "links"
        )
    )
    return lists.select(*graph.user_keys, F.col("src").alias("page"), "links")


def _replicate_over_salts(
    df: DataFrame, hot: DataFrame, keys: list[str], key: str, hot_rows: int | None = None
) -> DataFrame:
    """Copy the rows of hot keys once per salt bucket; other rows get salt 0."""
    if hot_rows == 0:
        return df.withColumn("salt", F.lit(0))
    joined = df.join(hot.withColumnRenamed("src", key), [*keys, key], "left")
    salts = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salts"), F.lit(1)) - 1))
    return joined.select(*[c for c in df.columns], salts.alias("salt"))


def _contributions(graph: LinkGraph, ranks: DataFrame) -> DataFrame:
    """Each edge's share of its source's rank: ``keys, page (the target), c``."""
    keys = graph.keys
    if graph.hot_rows:
        salted = _replicate_over_salts(
            ranks.select(*keys, "page", "rank"), graph.hot, keys, "page", graph.hot_rows
        ).withColumnRenamed("page", "src")
        join_cols = [*keys, "src", "salt"]
    else:
        salted = ranks.select(*keys, F.col("page").alias("src"), "rank")
        join_cols = [*keys, "src"]
    contributions = graph.shares.join(salted, join_cols).select(
        *keys, F.col("dst").alias("page"), (F.col("rank") * F.col("share")).alias("c")
    )
    return contributions


def received_totals(graph: LinkGraph, ranks: DataFrame) -> DataFrame:
    """Sum of rank shares arriving at each target: ``keys, page, received``."""
    return _contributions(graph, ranks).groupBy(*graph.keys, "page").agg(F.sum("c").alias("received"))


def _received_with_vertices(graph: LinkGraph, ranks: DataFrame) -> DataFrame:
    """``keys, page, received, has_out`` for every page of the graph (0 received if none)."""
    keys = [*graph.keys, "page"]
    return graph.vertices.join(received_totals(graph, ranks), keys, "left").select(
        *keys, F.coalesce("received", F.lit(0.0)).alias("received"), "has_out"
    )


def start_ranks(graph: LinkGraph, variant: str) -> DataFrame:
    keys = graph.keys
    if variant == TEXTBOOK:
        return graph.with_sizes(graph.vertices).select(
            *keys, "page", (F.lit(1.0) / F.col("n_pages")).alias("rank"), "has_out"
        )
    return graph.sources.select(*keys, F.col("src").alias("page"), F.lit(1.0).alias("rank"))


def one_round(
    graph: LinkGraph, ranks: DataFrame, variant: str, damping: float = DAMPING, dangling: str = DROP
) -> DataFrame:
    """One damped round; returns ``keys, page, rank`` (plus ``has_out`` for textbook)."""
    keys = graph.keys
    d = F.lit(float(damping))
    if variant == UNIFORM:
        received = received_totals(graph, ranks)
        return received.select(*keys, "page", ((1.0 - d) + d * F.col("received")).alias("rank"))
    if variant == WEIGHTED:
        received = received_totals(graph, ranks)
        return graph.with_sizes(received).select(
            *keys, "page", ((1.0 - d) / F.col("n_sources") + d * F.col("received")).alias("rank")
        )
    if variant != TEXTBOOK:
        raise ValueError(f"unknown PageRank variant {variant!r}")
    # Every page keeps a row.
    base = graph.with_sizes(_received_with_vertices(graph, ranks))
    rank = (1.0 - d) / F.col("n_pages") + d * F.col("received")
    if dangling == REDISTRIBUTE:
        lost = ranks.where(~F.col("has_out")).groupBy(*keys).agg(F.sum("rank").alias("dangling_mass"))
        base = base.join(F.broadcast(lost), keys, "left")  # one row per graph
        rank = rank + d * F.coalesce(F.col("dangling_mass"), F.lit(0.0)) / F.col("n_pages")
    elif dangling != DROP:
        raise ValueError(f"unknown dangling rule {dangling!r}")
    return base.select(*keys, "page", rank.alias("rank"), "has_out")


def next_changes(graph: LinkGraph, changes: DataFrame, damping: float, dangling: str) -> DataFrame:
    """How much the next textbook round changes each rank, given the last round's changes.

    Rounds are linear, so a change is sent on like a rank, only without a teleport term.
    Without redistribution, pages that nothing reaches have no row and send nothing.
    """
    if dangling == DROP:
        received = received_totals(graph, changes)
        return received.select(*graph.keys, "page", (damping * F.col("received")).alias("rank")).filter("rank != 0")
    lost = changes.where(~F.col("has_out")).groupBy(*graph.keys).agg(F.sum("rank").alias("lost"))
    every = graph.with_sizes(_received_with_vertices(graph, changes)).join(F.broadcast(lost), graph.keys, "left")  # one row per graph
    spread = F.coalesce("lost", F.lit(0.0)) / F.col("n_pages")
    return every.select(*graph.keys, "page", (damping * (F.col("received") + spread)).alias("rank"), "has_out")


def converge(
    graph: LinkGraph, tol: float, rounds: int = 100, damping: float = DAMPING, dangling: str = DROP
) -> RankResult:
    """Textbook rounds until the summed absolute change is below ``tol``, or ``rounds`` of them.

    Only changes go from round to round; the ranks are summed once at the end.
    """
    spark, path = graph.vertices.sparkSession, scratch_path(graph.vertices.sparkSession, "rank-changes")
    keys, start = graph.keys, 1.0 / F.col("n_pages")
    first = graph.with_sizes(one_round(graph, start_ranks(graph, TEXTBOOK), TEXTBOOK, damping, dangling))
    changes, done, converged = first.select(*keys, "page", (F.col("rank") - start).alias("rank"), "has_out"), 0, False
    while done < rounds and not converged:
        done += 1
        changes.write.parquet(f"{path}/round={done}")
        changes = spark.read.schema(changes.schema).parquet(f"{path}/round={done}")
        # Without rows nothing changes any more.
        converged = (changes.agg(F.sum(F.abs("rank"))).first()[0] or 0.0) < tol
        changes = next_changes(graph, changes, damping, dangling)
    total = spark.read.schema(first.select(*keys, "page", "rank").schema).parquet(path).groupBy(*keys, "page").agg(F.sum("rank").alias("change"))
    ranks = graph.with_sizes(total).select(*graph.user_keys, "page", (start + F.col("change")).alias("rank"))
    return RankResult(ranks, done, converged, [])


def _mass(ranks: DataFrame, keys: list[str], round_no: int) -> DataFrame:
    return ranks.groupBy(*keys).agg(
        F.lit(round_no).alias("round_no"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("rank").alias("total_rank"),
    )


def run_pagerank(
    graph: LinkGraph,
    variant: str,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    dangling: str = DROP,
    tol: float | None = None,
    trace: bool = False,
    start: DataFrame | None = None,
    first_round: int = 1,
    store_round: Callable[[int, DataFrame], DataFrame] | None = None,
    cut_every: int = CUT_EVERY,
) -> RankResult:
    """Run up to ``rounds`` rounds of ``variant`` on a prepared graph.

    With ``tol`` set, ``converge`` runs textbook rounds from the start ranks.  ``start`` and ``first_round`` resume
    from saved ranks; ``store_round(k, ranks)`` persists round k and returns the
    stored copy.  By default ranks are cut from the lineage with a reliable checkpoint
    every ``cut_every`` rounds and after the last one; rounds that read the previous
    ranks twice (redistribution) are cut every round so that the
    plan never doubles; with ``trace`` every round is cut, since each round's totals
    are read again.
    """
    if tol is not None:
        return converge(graph, tol, rounds, damping, dangling)
    keys = graph.keys
    ranks = start if start is not None else start_ranks(graph, variant)
    history = [_mass(ranks, keys, first_round - 1)] if trace and start is None else []
    done = first_round - 1
    for k in range(first_round, rounds + 1):
        new = one_round(graph, ranks, variant, damping, dangling)
        if store_round is not None:
            new = store_round(k, new)
        elif k % cut_every == 0 or k == rounds or dangling == REDISTRIBUTE or trace:
            new = _checkpoint(new)
        done = k
        if trace:
            history.append(_mass(new, keys, k))
        ranks = new
    out_cols = [*graph.user_keys, "page", "rank"]
    return RankResult(ranks.select(*out_cols), done, None, history)


def rank_graph(
    edges: DataFrame,
    variant: str,
    keys: list[str] | tuple[str, ...] = (),
    rounds: int = ROUNDS,
    damping: float = DAMPING,
    dangling: str = DROP,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Prepare ``edges`` and return the ranks after ``rounds`` rounds of ``variant``."""
    share = WEIGHTED if variant == WEIGHTED else UNIFORM
    edges, names = number_pages(edges)
    graph = prepare_graph(edges, share, keys, with_vertices=(variant == TEXTBOOK), split_rows=split_rows)
    return named_pages(run_pagerank(graph, variant, rounds, damping, dangling).ranks, names)


def in_weight_score(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One damped round of received click weight: score = (1 - d) + d * in-weight.

    Every page that is a source or a target gets a row; ``links`` lists its
    (dst, weight) out-edges, repeats kept, sorted by dst then weight, empty when it
    has none.  Titles are kept whole, colons included.
    """
    incoming = edges.groupBy(F.col("dst").alias("page")).agg(F.sum("weight").alias("in_weight"))
    outgoing = edges.groupBy(F.col("src").alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("links")
    )
    d = float(damping)
    empty = F.array().cast("array<struct<dst:string,weight:double>>")
    return incoming.join(outgoing, "page", "full").select(
        "page",
        (F.lit(1.0 - d) + F.lit(d) * F.coalesce(F.col("in_weight"), F.lit(0.0))).alias("score"),
        F.coalesce(F.col("links"), empty).alias("links"),
    )
