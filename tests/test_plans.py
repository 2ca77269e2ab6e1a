"""Plan checks: filters reach the scan, rounds do not move the edges, plans stay bounded."""

from __future__ import annotations

import re

import pytest

from clickgraph.operators import pagerank as pr
from clickgraph.plans import graph
from clickgraph.plans.clickstream import edges


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wiki_and_validity_filters_reach_the_scan(spark, sf001):
    plan = executed(graph.out_weight(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(lang,zh)" in scan and "IsNotNull(clicks)" in scan
    assert "period" not in re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)


def assert_joined_in_place(plan: str, table: str) -> None:
    """No exchange between the scan of a table and the join above it."""
    lines = plan.split("\n")
    scan = next(i for i, line in enumerate(lines) if table in line and "FileScan" in line)
    depth = len(lines[scan]) - len(lines[scan].lstrip(" :+-"))
    for line in reversed(lines[:scan]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            if "Join" in line:
                break
            assert "Exchange" not in line, line
            depth = indent


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("split_rows", [pr.SPLIT_ROWS, 5])
def test_rounds_do_not_shuffle_the_shares(spark, sf001, no_broadcasts, split_rows):
    g = pr.prepare_graph(edges(spark, sf001), pr.UNIFORM, split_rows=split_rows)
    assert_joined_in_place(executed(pr.one_round(g, pr.start_ranks(g, pr.UNIFORM), pr.UNIFORM)), "pagerank_shares")


def test_textbook_rounds_do_not_shuffle_the_pages(spark, sf001, no_broadcasts):
    g = pr.prepare_graph(edges(spark, sf001), pr.UNIFORM, with_vertices=True)
    plan = executed(pr.one_round(g, pr.start_ranks(g, pr.TEXTBOOK).checkpoint(), pr.TEXTBOOK))
    assert_joined_in_place(plan, "pagerank_pages")


def test_plan_size_is_bounded_by_the_cuts(spark, sf001):
    g = pr.prepare_graph(edges(spark, sf001), pr.UNIFORM)
    ranks = pr.run_pagerank(g, pr.UNIFORM, rounds=20).ranks
    assert executed(ranks).count("pagerank_shares") == 0  # the last cut leaves a plain scan
