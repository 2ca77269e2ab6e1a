"""Estimates checked against exact answers computed in the test."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickgraph.operators import estimates
from clickgraph.operators import pagerank as pr


def test_distinct_estimate_within_five_percent(spark):
    df = spark.range(20000).select((F.col("id") % 7).alias("g"), F.concat(F.lit("p"), (F.col("id") % 3001).cast("string")).alias("page"))
    got = {r["g"]: r["pages"] for r in estimates.approx_distinct(df, ["g"], "page").collect()}
    exact = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.countDistinct("page").alias("n")).collect()}
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_quantiles_are_held_values_near_their_position(spark):
    values = [random.Random(3).random() ** 3 for _ in range(5000)]
    df = spark.createDataFrame([(f"p{i}", v) for i, v in enumerate(values)], "page string, rank double")
    ordered = sorted(values)
    for r in estimates.rank_quantiles(df).collect():
        target = math.ceil(r["q"] * len(values))
        positions = [i + 1 for i, v in enumerate(ordered) if v == r["rank"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values)


def test_heavy_pairs_are_exact(spark):
    rows = [("a", "b", 500.0), ("a", "b", 500.0), ("c", "d", 0.5)] + [(f"x{i}", "y", 1.0) for i in range(1000)]
    df = spark.createDataFrame(rows, "src string, dst string, weight double")
    got = {(r["src"], r["dst"]): r["clicks"] for r in estimates.heavy_pairs(df, 0.001).collect()}
    assert got == {("a", "b"): 1000.0}


def test_heavy_pairs_among_many_light_ones(spark):
    """More pairs than a summary keeps, in every task."""
    rng = random.Random(2)
    heavy = {(f"h{i}", "t"): 300.0 + i for i in range(5)}
    rows = [(a, b, 1.0) for (a, b), n in heavy.items() for _ in range(int(n))] + [(f"x{i}", "y", 1.0) for i in range(20_000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "src string, dst string, weight double").repartition(6)
    got = {(r["src"], r["dst"]): r["clicks"] for r in estimates.heavy_pairs(df, 0.01).collect()}
    assert got == {k: v for k, v in heavy.items() if v >= 0.01 * len(rows)}
    kept = estimates.keep_heaviest(pa.table({"src": ["a", "b", "c"], "dst": ["x"] * 3, "weight": [5.0, 3.0, 2.0]}), 2)
    assert kept.to_pylist() == [{"src": "a", "dst": "x", "weight": 3.0}, {"src": "b", "dst": "x", "weight": 1.0}]


def test_random_surfers_match_redistributed_ranks(spark):
    rng = random.Random(11)
    pages = [f"p{i}" for i in range(40)]
    rows = [(rng.choice(pages), rng.choice(pages), 1.0) for _ in range(160)]
    rows = [r for r in rows if r[0] != r[1]]
    edges = spark.createDataFrame(rows, "src string, dst string, weight double")
    exact = {r["page"]: r["rank"] for r in pr.run_pagerank(
        pr.prepare_graph(edges, pr.UNIFORM, with_vertices=True), pr.TEXTBOOK, 200,
        dangling=pr.REDISTRIBUTE, tol=1e-12).ranks.collect()}
    walked = {r["page"]: r["rank"] for r in estimates.random_walk_ranks(edges, walkers_per_page=2000).collect()}
    n = len(exact)
    assert walked.keys() == exact.keys()
    assert sum(walked.values()) == pytest.approx(1.0, abs=1e-6)
    for page, value in exact.items():
        if value >= 1 / n:
            assert abs(walked[page] - value) <= 0.2 * value
        else:
            assert abs(walked[page] - value) <= 0.2 / n
