"""PageRank variants on the six-page graph: A→B twice, A→C, B→C, C→A, C→D, E→F, F→A."""

from __future__ import annotations

import pytest

from clickgraph.operators import pagerank as pr

SIX_PAGES = [
    ("A", "B", 10.0), ("A", "B", 20.0), ("A", "C", 30.0), ("B", "C", 20.0),
    ("C", "A", 40.0), ("C", "D", 10.0), ("E", "F", 10.0), ("F", "A", 10.0),
]

# Expected ranks (exact-fraction model), six decimals.
EXPECTED = {
    ("uniform", 1): {"A": 1.425, "B": 0.716667, "C": 1.283333, "D": 0.575, "F": 1.0},
    ("uniform", 2): {"A": 1.545417, "B": 0.9575, "C": 1.162917, "D": 0.695417},
    ("uniform", 10): {"A": 0.426032, "B": 0.392766, "C": 0.621599, "D": 0.426032},
    ("weighted", 1): {"A": 1.56, "B": 0.455, "C": 1.305, "D": 0.2, "F": 0.88},
    ("weighted", 2): {"A": 1.6654, "B": 0.693, "C": 1.07975, "D": 0.25185},
    ("weighted", 10): {"A": 0.303117, "B": 0.174803, "C": 0.341489, "D": 0.098279},
    ("textbook", 1): {"A": 0.2375, "B": 0.119444, "C": 0.213889, "D": 0.095833, "E": 0.025, "F": 0.166667},
    ("textbook", 10): {"A": 0.127674, "B": 0.097375, "C": 0.145857, "D": 0.088361, "E": 0.025, "F": 0.04625},
}
REDISTRIBUTE = {
    1: {"A": 0.261111, "B": 0.143056, "C": 0.2375, "D": 0.119444, "E": 0.048611, "F": 0.190278},
    10: {"A": 0.240928, "B": 0.183581, "C": 0.273197, "D": 0.164876, "E": 0.048153, "F": 0.089265},
}


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX_PAGES, "src string, dst string, weight double")


def ranks_of(df):
    return {r["page"]: r["rank"] for r in df.collect()}


def assert_ranks(got, want):
    assert set(got) == set(want)
    for page, value in want.items():
        assert got[page] == pytest.approx(value, abs=1e-6), page


@pytest.mark.parametrize("variant,rounds", sorted(EXPECTED))
def test_six_page_goldens(six, variant, rounds):
    assert_ranks(ranks_of(pr.rank_graph(six, variant, rounds=rounds)), EXPECTED[(variant, rounds)])


@pytest.mark.parametrize("rounds", [1, 10])
def test_redistribute_goldens_and_sum(six, rounds):
    got = ranks_of(pr.rank_graph(six, pr.TEXTBOOK, rounds=rounds, dangling=pr.REDISTRIBUTE))
    assert_ranks(got, REDISTRIBUTE[rounds])
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


@pytest.mark.parametrize("dangling,rounds", [(pr.DROP, 31), (pr.REDISTRIBUTE, 28)])
def test_convergence_rounds(six, dangling, rounds):
    graph = pr.prepare_graph(six, pr.UNIFORM, with_vertices=True)
    result = pr.run_pagerank(graph, pr.TEXTBOOK, 100, dangling=dangling, tol=1e-6)
    assert result.converged and result.rounds_run == rounds


def test_salted_hub_gives_same_ranks(six):
    plain = ranks_of(pr.rank_graph(six, pr.UNIFORM))
    graph = pr.prepare_graph(six, pr.UNIFORM, split_rows=1)
    assert graph.hot_rows == 2  # A and C have two distinct targets each
    salted = ranks_of(pr.run_pagerank(graph, pr.UNIFORM).ranks)
    assert_ranks(salted, plain)


def test_weighted_ignores_weight_scale(six, spark):
    scaled = spark.createDataFrame([(s, d, w * 7.5) for s, d, w in SIX_PAGES], six.schema)
    assert_ranks(ranks_of(pr.rank_graph(scaled, pr.WEIGHTED)), ranks_of(pr.rank_graph(six, pr.WEIGHTED)))


def test_uniform_ignores_weights(six, spark):
    other = spark.createDataFrame([(s, d, 1.0) for s, d, _ in SIX_PAGES], six.schema)
    assert_ranks(ranks_of(pr.rank_graph(other, pr.UNIFORM)), ranks_of(pr.rank_graph(six, pr.UNIFORM)))


def test_zero_out_weight_shares_nothing(spark):
    edges = spark.createDataFrame([("Z", "A", 0.0), ("A", "Z", 5.0)], "src string, dst string, weight double")
    got = ranks_of(pr.rank_graph(edges, pr.WEIGHTED, rounds=1))
    assert got["A"] == pytest.approx(0.15 / 2)
    assert got["Z"] == pytest.approx(0.15 / 2 + 0.85)


def test_grouped_graphs_rank_independently(six, spark):
    keyed = six.selectExpr("1 AS g", "*").unionByName(six.selectExpr("2 AS g", "*"))
    got = pr.rank_graph(keyed, pr.UNIFORM, keys=["g"]).collect()
    for g in (1, 2):
        assert_ranks({r["page"]: r["rank"] for r in got if r["g"] == g}, EXPECTED[("uniform", 10)])


def test_in_weight_score(six):
    rows = {r["page"]: r for r in pr.in_weight_score(six).collect()}
    assert rows["A"]["score"] == pytest.approx(42.65)
    assert rows["B"]["score"] == pytest.approx(25.65)
    assert rows["D"]["score"] == pytest.approx(8.65) and rows["D"]["links"] == []
    assert rows["E"]["score"] == pytest.approx(0.15)
    assert [(l["dst"], l["weight"]) for l in rows["A"]["links"]] == [("B", 10.0), ("B", 20.0), ("C", 30.0)]


def test_batch_plan_has_no_python(six):
    graph = pr.prepare_graph(six, pr.UNIFORM)
    plan = pr.one_round(graph, pr.start_ranks(graph, pr.UNIFORM), pr.UNIFORM)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_mass_has_every_round(spark, tmp_path):
    """On a graph without cycles, ranks run out after two rounds; the rows don't."""
    from clickgraph.plans.ranking import rank_mass_by_round

    schema = "prev_page string, curr_page string, link_type string, clicks double, period int, lang string"
    rows = [("A", "B", "link", 1.0, 202401, "zh"), ("B", "C", "link", 1.0, 202401, "zh")]
    for name, graph in (("chain", rows), ("none", [])):
        spark.createDataFrame(graph, schema).write.parquet(f"{tmp_path}/{name}/click_records.parquet")
        got = rank_mass_by_round(spark, f"{tmp_path}/{name}").collect()
        assert {(r.variant, r.round_no) for r in got} == {(v, k) for v in ("uniform", "weighted", "textbook") for k in range(11)}
        pages = {r.round_no: r.pages for r in got if r.variant == "uniform"}
        assert [pages[k] for k in range(4)] == ([2, 2, 1, 0] if graph else [0, 0, 0, 0])
    assert spark.catalog.listTables() == []


def test_rounds_of_a_whole_ranking_move_numbers_instead_of_titles(spark, monkeypatch):
    kinds, prepare = [], pr.prepare_graph

    def keep(edges, *args, **kwargs):
        kinds.extend(edges.schema[c].dataType.simpleString() for c in ("src", "dst"))
        return prepare(edges, *args, **kwargs)

    monkeypatch.setattr(pr, "prepare_graph", keep)
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double")
    assert {r.page: round(r.rank, 9) for r in pr.rank_graph(edges, pr.UNIFORM).collect()} == {"a": 1.0, "b": 1.0}
    assert kinds == ["bigint", "bigint"]
