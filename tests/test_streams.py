"""Streaming ingest of dump files and view pair counts, against their batch versions."""

from __future__ import annotations

import datetime as dt

from clickgraph.operators.views import views_to_clickstream
from clickgraph.plans.jobs import prepared_rows
from clickgraph.streaming import dumps, samples, views

LINES = "file_name string, line_no long, line string"
VIEWS = "view_id long, user_id long, ts timestamp, lang string, page string, referrer_kind string, received_at timestamp"


def test_redelivered_dump_file_adds_nothing(spark, tmp_path):
    # Dump lines written for this test.
    jan = [("clickstream-zhwiki-2024-01-000.tsv", 1, "prev_page\tcurr_page\ttype\tcount"),
           ("clickstream-zhwiki-2024-01-000.tsv", 2, "A\tB\tlink\t5"),
           ("clickstream-zhwiki-2024-01-000.tsv", 3, "A\tB\tlink\tmany")]
    feb = [("clickstream-zhwiki-2024-02-000.tsv", 1, "B\tC\tlink\t6"),
           ("clickstream-enwiki-2024-02-000.tsv", 1, "X\tY\tlink\t1")]
    landing = str(tmp_path / "in")
    paths = {k: str(tmp_path / k) for k in ("out", "q", "ck")}

    def run():
        dumps.start_click_lines_stream(
            spark, landing, paths["out"], paths["q"], paths["ck"], max_files_per_trigger=1
        ).awaitTermination()

    spark.createDataFrame(jan, LINES).coalesce(1).write.parquet(landing)
    run()
    for batch in (feb, jan):  # February arrives, then January is delivered again
        spark.createDataFrame(batch, LINES).coalesce(1).write.mode("append").parquet(landing)
    run()
    got = sorted(tuple(r) for r in dumps.read_ingested(spark, paths["out"]).collect())
    rows, refused = prepared_rows(spark.createDataFrame(jan + feb, LINES))
    assert got == sorted(tuple(r) for r in rows.collect())
    assert [r["reason"] for r in spark.read.parquet(paths["q"]).collect()] == ["bad_count"]


def test_dump_file_in_parts_keeps_all_its_lines(spark, tmp_path):
    # Dump lines written for this test; each arrives by itself, the first one twice.
    name = "clickstream-zhwiki-2024-01-000.tsv"
    lines = [(name, 1, "A\tB\tlink\t5"), (name, 2, "B\tC\tlink\t6"), (name, 3, "C\tD\tlink\t7"), (name, 4, "bad")]
    landing, out, quarantine, ck = (str(tmp_path / k) for k in ("in", "out", "q", "ck"))
    for line in [*lines, lines[0], lines[3]]:
        spark.createDataFrame([line], LINES).coalesce(1).write.mode("append").parquet(landing)
        dumps.start_click_lines_stream(spark, landing, out, quarantine, ck).awaitTermination()
    assert sorted(r.line_no for r in dumps.read_ingested(spark, out).collect()) == [1, 2, 3]
    assert [r.line_no for r in spark.read.parquet(quarantine).collect()] == [4]


def test_dump_lines_are_parsed_once_for_all_outputs(spark, tmp_path, monkeypatch):
    # Dump lines written for this test.
    name, plans, append = "clickstream-zhwiki-2024-01-000.tsv", [], dumps._append_new

    def keep(lines, *args):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        append(lines, *args)

    monkeypatch.setattr(dumps, "_append_new", keep)
    batch = spark.createDataFrame([(name, 1, "A\tB\tlink\t5"), (name, 2, "bad")], LINES)
    dumps.ingest_batch(batch, 0, str(tmp_path / "out"), str(tmp_path / "quarantine"), "zh")
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
    assert [r.line_no for r in dumps.read_ingested(spark, str(tmp_path / "out")).collect()] == [1]


def test_sample_two_days_late_is_kept(spark, tmp_path):
    # Container samples written for this test; the second is two days older than the first.
    schema = ("file_name string, time_s long, container string, cpu_perc string, mem_usage string, "
              "mem_perc string, received_at timestamp")
    now = dt.datetime(2024, 12, 5)
    new, old = [("docker_stats_r.csv", t, "w", "5%", "1GiB / 2GiB", "50%", now) for t in (1733356800, 1733184000)]
    landing, out, quarantine, ck = (str(tmp_path / k) for k in ("in", "out", "q", "ck"))
    stopped = (*new[:3], None, "-- / --", "--", now)
    for row in (new, old, new, stopped, stopped):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)
        query = samples.start_container_stats_stream(spark, landing, out, quarantine, ck)
        query.awaitTermination()
        assert not query.lastProgress or not query.lastProgress["stateOperators"]
    assert samples.read_container_stats(spark, out).count() == 2
    assert spark.read.parquet(quarantine).count() == 1


def test_late_view_gets_its_previous_view(spark, tmp_path):
    t = dt.datetime(2024, 10, 5, 12, 0, 0)
    first = [(9, 8, t, "zh", "A", "search", t), (1, 7, t, "zh", "A", "search", t), (3, 7, t + dt.timedelta(minutes=10), "zh", "C", "link", t)]
    # View 2 happened between them but arrives hours later; view 1 is delivered twice.
    late = [(2, 7, t + dt.timedelta(minutes=5), "zh", "B", "link", t + dt.timedelta(hours=5)),
            (1, 7, t, "zh", "A", "search", t + dt.timedelta(hours=5))]
    landing = str(tmp_path / "in")
    staging, counts, ck = (str(tmp_path / k) for k in ("staging", "counts", "ck"))
    spark.createDataFrame(first, VIEWS).coalesce(1).write.parquet(landing)
    views.start_view_pairs_stream(spark, landing, staging, counts, ck).awaitTermination()
    spark.createDataFrame(late, VIEWS).coalesce(1).write.mode("append").parquet(landing)
    views.start_view_pairs_stream(spark, landing, staging, counts, ck).awaitTermination()
    got = sorted(tuple(r) for r in views.monthly_pair_counts(spark, counts).collect())
    want = sorted(tuple(r) for r in views_to_clickstream(spark.createDataFrame(first + late, VIEWS)).select(
        "lang", "period", "prev_page", "curr_page", "link_type", "clicks").collect())
    assert got == want
    assert ("zh", 202410, "B", "C", "link", 1.0) in got
    # The late batch only stores what it changes for its visitor.
    changes = {tuple(r)[2:4] + (r.clicks,) for r in spark.read.parquet(f"{counts}/batch=1").drop("batch").collect()}
    assert changes == {("A", "C", -1.0), ("A", "B", 1.0), ("B", "C", 1.0)}
