"""Several rankings in the same rounds, against the same rankings by themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickgraph.operators import joint_ranking as jr
from clickgraph.operators import pagerank as pr
from clickgraph.operators.indexing import named_pages, number_pages
from clickgraph.plans import ranking

# The second month adds a page and leaves one without incoming links in the first.
ROWS = [("A", "B", 10.0, 1), ("A", "B", 20.0, 1), ("A", "C", 30.0, 1), ("B", "C", 20.0, 1), ("C", "A", 40.0, 1),
        ("C", "D", 10.0, 2), ("E", "F", 10.0, 1), ("F", "A", 0.0, 2), ("D", "E", 5.0, 2)]


@pytest.mark.parametrize("split_rows", [pr.SPLIT_ROWS, 1])
def test_each_ranking_is_as_by_itself(spark, split_rows):
    edges = spark.createDataFrame(ROWS, "src string, dst string, weight double, month int")
    numbered, names = number_pages(edges)
    rankings = {v: jr.Ranking(v) for v in (pr.UNIFORM, pr.WEIGHTED, pr.TEXTBOOK)} | {"early": jr.Ranking(pr.UNIFORM, F.col("month") == 1)}
    graph = jr.prepare_joint(numbered, names, rankings, split_rows)
    assert (graph.split is None) == (split_rows > 1)
    rows = named_pages(jr.joint_rounds(graph, 7)[-1], names).collect()
    for name, one in rankings.items():
        own = edges.where("month = 1") if name == "early" else edges
        want = {r.page: r.rank for r in pr.rank_graph(own.drop("month"), one.variant, rounds=7).collect()}
        assert {r.page: r[name] for r in rows if r[name] is not None} == pytest.approx(want)


def test_a_round_moves_each_link_once_for_all_rankings(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered, names = number_pages(spark.createDataFrame(ROWS, "src string, dst string, weight double, month int"))
        graph = jr.prepare_joint(numbered, names, {v: jr.Ranking(v) for v in (pr.UNIFORM, pr.WEIGHTED, pr.TEXTBOOK)})
        ranks = jr.joint_rounds(graph, 1)[-1]
        plan = jr.joint_round(graph, ranks)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("query,rankings", [
    ("pagerank_month_windows", 5),
    ("variant_rank_comparison", 3),
    ("rank_mass_by_round", 3),
])
def test_rankings_of_a_query_share_their_rounds(spark, sf001, monkeypatch, query, rankings):
    together, one_round = [], jr.joint_round
    monkeypatch.setattr(jr, "joint_round", lambda graph, ranks: together.append(len(graph.rankings)) or one_round(graph, ranks))
    getattr(ranking, query)(spark, sf001)
    assert together == [rankings] * 10
