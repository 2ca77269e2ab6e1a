"""The single steps of the ranking jobs, by hand on the six-page graph."""

from __future__ import annotations

import pytest
from clickgraph.operators.paths import click_distance, two_step_paths
from clickgraph.plans import steps

from test_pagerank import EXPECTED, SIX_PAGES


@pytest.fixture(scope="module")
def six_dir(spark, tmp_path_factory):
    """A folder whose ``click_records`` hold the six-page graph and two rows that cleaning drops."""
    rows = [(a, b, "link", w, 202401, "zh") for a, b, w in SIX_PAGES]
    rows += [("A", "A", "link", 9.0, 202401, "zh"), ("A", "Help:X", "link", 9.0, 202401, "zh")]
    folder = str(tmp_path_factory.mktemp("six"))
    spark.createDataFrame(
        rows, "prev_page string, curr_page string, link_type string, clicks double, period int, lang string"
    ).write.parquet(f"{folder}/click_records.parquet")
    return folder


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def close(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:-1] == w[:-1] and g[-1] == pytest.approx(w[-1], abs=1e-6)


def test_edges_and_start(spark, six_dir):
    assert rows_of(steps.project_edges(spark, six_dir)) == sorted(SIX_PAGES)
    assert rows_of(steps.initial_ranks(spark, six_dir)) == [(p, 1.0) for p in "ABCEF"]
    assert rows_of(steps.join_edges_ranks(spark, six_dir)) == sorted((*e, 1.0) for e in SIX_PAGES)
    close(rows_of(steps.broadcast_teleport(spark, six_dir)), [(p, 1.0, 0.03) for p in "ABCEF"])


def test_first_round(spark, six_dir):
    # A's two edge rows to B send two thirds of its rank together.
    close(rows_of(steps.contributions_uniform(spark, six_dir)), [
        ("A", "B", 2 / 3), ("A", "C", 1 / 3), ("B", "C", 1.0), ("C", "A", 0.5), ("C", "D", 0.5), ("E", "F", 1.0),
        ("F", "A", 1.0)])
    close(rows_of(steps.contributions_weighted(spark, six_dir)), [
        ("A", "B", 0.5), ("A", "C", 0.5), ("B", "C", 1.0), ("C", "A", 0.8), ("C", "D", 0.2), ("E", "F", 1.0),
        ("F", "A", 1.0)])
    close(rows_of(steps.sum_contributions(spark, six_dir)),
          [("A", 1.5), ("B", 2 / 3), ("C", 4 / 3), ("D", 0.5), ("F", 1.0)])
    close(rows_of(steps.damped_update(spark, six_dir)), sorted(EXPECTED["uniform", 1].items()))


def test_joins_with_links(spark, six_dir):
    got = {r.page: (round(r.rank, 4), r.links) for r in steps.join_ranks_links(spark, six_dir).collect()}
    assert got == {"A": (0.426, ["B", "B", "C"]), "B": (0.3928, ["C"]), "C": (0.6216, ["A", "D"])}
    got = {r.page: (r.in_weight, [tuple(x) for x in r.links]) for r in steps.join_in_out_links(spark, six_dir).collect()}
    assert got == {
        "A": (50.0, [("B", 10.0), ("B", 20.0), ("C", 30.0)]), "B": (30.0, [("C", 20.0)]),
        "C": (50.0, [("A", 40.0), ("D", 10.0)]), "D": (10.0, []), "E": (0.0, [("F", 10.0)]), "F": (10.0, [("A", 10.0)]),
    }


def test_text_outputs(spark, six_dir):
    assert rows_of(steps.sink_rank_links(spark, six_dir)) == [
        ("A\t0.4260\tB,B,C",), ("B\t0.3928\tC",), ("C\t0.6216\tA,D",)]
    lines = [r.value for r in steps.sink_sorted_ranks(spark, six_dir).collect()]
    assert {line[:7] for line in lines} == {"('C', 0", "('A', 0", "('B', 0", "('D', 0"}
    assert ("F\t8.65\tA:10.0",) in rows_of(steps.sink_score_links(spark, six_dir))


def test_snapshots_hold_every_round(spark, six_dir):
    got = rows_of(steps.rank_snapshots(spark, six_dir))
    assert {k for k, _, _ in got} == set(range(1, 11))
    for k in (1, 2, 10):
        close([r[1:] for r in got if r[0] == k], sorted(EXPECTED["uniform", k].items()))


def test_two_step_paths_equal_all_paths(spark):
    edges = [(a, b, float((i * 7 + j * 3) % 11 + 1)) for i, a in enumerate("abcdefg") for j, b in enumerate("gfedcba") if a != b]
    out = {}
    for a, _, w in edges:
        out[a] = out.get(a, 0) + w
    every = [(w * v / out[b], a, b, c) for a, b, w in edges for b2, c, v in edges if b == b2]
    want = [p[1:] for p in sorted(every, key=lambda p: (-round(p[0], 9), *p[1:]))[:5]]
    got = two_step_paths(spark.createDataFrame(edges, "src string, dst string, weight double"), k=5).collect()
    assert [(r.src, r.mid, r.dst) for r in sorted(got)] == want


def test_no_two_step_path_through_a_page_without_clicks(spark):
    edges = [("a", "b", 4.0), ("b", "c", 0.0), ("a", "d", 4.0), ("d", "c", 2.0)]
    got = two_step_paths(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()
    assert list(map(tuple, got)) == [(1, "a", "d", "c", 4.0)]


def test_click_distance(spark):
    links = [("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("D", "A"), ("E", "A"), ("A", "B")]
    edges = spark.createDataFrame([(*x, 1.0) for x in links], "src string, dst string, weight double")
    assert sorted(map(tuple, click_distance(edges, "A").collect())) == [
        ("A", 0, None), ("B", 1, "A"), ("C", 1, "A"), ("D", 2, "B"), ("E", None, None)]
    assert {r.distance for r in click_distance(edges, "nowhere").collect()} == {None}


def test_no_teleport_terms_without_edges(spark):
    assert steps.teleport_terms(spark.createDataFrame([], "src string, dst string, weight double")).count() == 0
