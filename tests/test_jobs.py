"""Jobs: resumable PageRank, text sinks and month-by-month preparation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickgraph.operators import pagerank as pr
from clickgraph.plans import jobs
from clickgraph.sources import sinks

from test_pagerank import SIX_PAGES


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX_PAGES, "src string, dst string, weight double")


def ranks(df):
    return {r["page"]: r["rank"] for r in df.collect()}


def test_snapshots_of_other_edges_or_parameters_are_not_resumed(spark, six, tmp_path):
    root = str(tmp_path)
    jobs.resumable_pagerank(spark, six, root, rounds=2)
    other = spark.createDataFrame([("X", "Y", 1.0), ("Y", "X", 1.0)], six.schema)
    assert ranks(jobs.resumable_pagerank(spark, other, root, rounds=2)) == {"X": 1.0, "Y": 1.0}
    slower = ranks(jobs.resumable_pagerank(spark, six, root, rounds=1, damping=0.5))
    assert slower["F"] == 1.0 and slower["D"] == pytest.approx(0.75)


def test_rank_links_lines(spark, six):
    from clickgraph.plans.ranking import uniform_with_links

    lines = sorted(r["value"] for r in sinks.rank_links_lines(uniform_with_links(six)).collect())
    assert lines == ["A\t0.4260\tB,B,C", "B\t0.3928\tC", "C\t0.6216\tA,D"]


def test_sorted_rank_lines_escape_titles(spark):
    df = spark.createDataFrame([("C", 0.3), ("it's", 0.2), ("a\\b", 0.1)], "page string, rank double")
    assert [r["value"] for r in sinks.sorted_rank_lines(df).collect()] == [
        "('C', 0.3)", "('it\\'s', 0.2)", "('a\\\\b', 0.1)"
    ]


def test_score_links_lines(spark, six):
    lines = [r["value"] for r in sinks.score_links_lines(pr.in_weight_score(six)).collect()]
    assert lines[0] == "A\t42.65\tB:10.0,B:20.0,C:30.0"
    assert "D\t8.65\t" in lines


JAN, FEB, MAR = (f"clickstream-zhwiki-2024-0{m}-000.tsv" for m in (1, 2, 3))
# Dump lines written for these tests.
LINES = [
    (JAN, 1, "A\tB\tlink\t5"), (JAN, 2, "B\tC\tlink\t6"), (JAN, 3, "B\tC\tlink\tmany"),
    (FEB, 1, "A\tC\tlink\t7"), (MAR, 1, "C\tD\tlink\t8"), (MAR, 2, "too short"),
]


def written(spark, rows, path):
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(path)
    return path


def test_reloading_a_month_replaces_it(spark, tmp_path):
    out, quarantine = str(tmp_path / "out"), str(tmp_path / "q")

    def load(rows, name, **months):
        jobs.prepare_clickstream(spark, written(spark, rows, str(tmp_path / name)), out, quarantine, **months)
        stored = jobs.read_prepared(spark, out).orderBy("row_index").collect()
        refused = spark.read.parquet(quarantine).collect()
        return [(r.row_index, r.period, r.prev_page, r.clicks) for r in stored], {(r.period, r.reason) for r in refused}

    bad_jan, bad_mar = (202401, "bad_count"), (202403, "too_few_fields")
    assert load(LINES, "all.parquet") == (
        [(0, 202401, "A", 5.0), (1, 202401, "B", 6.0), (2, 202402, "A", 7.0), (3, 202403, "C", 8.0)],
        {bad_jan, bad_mar},
    )
    # February grows: the rows of later months move on.
    more = [(FEB, 1, "A\tC\tlink\t70"), (FEB, 2, "A\tD\tlink\t1")]
    assert load(more, "feb.parquet", first=202402, last=202402) == (
        [(0, 202401, "A", 5.0), (1, 202401, "B", 6.0), (2, 202402, "A", 70.0), (3, 202402, "A", 1.0),
         (4, 202403, "C", 8.0)],
        {bad_jan, bad_mar},
    )
    # Nothing of January is left but a self-loop, and its refused line is mended.
    assert load([(JAN, 1, "A\tA\tlink\t5")], "jan.parquet") == (
        [(0, 202402, "A", 70.0), (1, 202402, "A", 1.0), (2, 202403, "C", 8.0)], {bad_mar}
    )


def test_ranking_jobs_keep_refused_lines(spark, tmp_path):
    source = written(spark, LINES, str(tmp_path / "lines.parquet"))
    for run in (jobs.run_pagerank_uniform_job, jobs.run_pagerank_weighted_job, jobs.run_in_weight_score_job):
        out = str(tmp_path / run.__name__)
        run(spark, source, f"{out}/result", quarantine_path=f"{out}/refused")
        refused = spark.read.parquet(f"{out}/refused").collect()
        assert {(r.line_no, r.reason) for r in refused} == {(3, "bad_count"), (2, "too_few_fields")}


def test_strict_load_takes_whole_files_or_nothing(spark, tmp_path):
    source, out = written(spark, LINES, str(tmp_path / "lines.parquet")), str(tmp_path / "out")
    report = {r.file_name: tuple(r)[1:] for r in jobs.load_dumps_strict(spark, source, out).collect()}
    assert report == {
        JAN: (False, 0, 1, 3, "B\tC\tlink\tmany"), FEB: (True, 1, 0, None, None), MAR: (True, 1, 0, None, None)
    }
    stored = spark.read.parquet(out).collect()
    assert {(r.lang, r.period, r.prev_page, r.curr_page) for r in stored} == {
        ("zh", 202402, "A", "C"), ("zh", 202403, "C", "D")
    }
    with pytest.raises(ValueError, match="2024-01-000.tsv, line 3"):
        jobs.load_dumps_strict(spark, source, str(tmp_path / "none"), stop_on_bad_count=True)
    assert not os.path.exists(tmp_path / "none")


def test_pieces_of_a_month_are_loaded_one_by_one(spark, tmp_path):
    # Dump lines written for this test.
    first, second = (f"clickstream-zhwiki-2024-01-00{i}.tsv" for i in (0, 1))
    out = str(tmp_path / "out")

    def load(number, rows):
        jobs.load_dumps_strict(spark, written(spark, rows, str(tmp_path / f"{number}.parquet")), out)
        return {(r.file_name, r.prev_page, r.clicks) for r in spark.read.parquet(out).collect()}

    load(1, [(first, 1, "A\tB\tlink\t5")])
    both = load(2, [(second, 1, "C\tD\tlink\t6")])
    assert both == {(first, "A", 5.0), (second, "C", 6.0)}
    # A faulty piece leaves the store as it is; a corrected one replaces only itself.
    assert load(3, [(second, 1, "C\tD\tlink\tmany")]) == both
    assert load(4, [(second, 1, "C\tD\tlink\t7")]) == {(first, "A", 5.0), (second, "C", 7.0)}
    assert load(5, [(first, 1, "prev_page\tcurr_page\ttype\tcount")]) == {(second, "C", 7.0)}
