"""Parsing of clickstream dump lines: headers, refusals and typed records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickgraph.sources import dumps

FILE = "clickstream-zhwiki-2024-03-000.tsv"

# Dirty dump lines written for this test (not real data); value: expected outcome.
LINES = [
    ("prev_page\tcurr_page\ttype\tcount", "header"),
    ("A\tB\tlink\t10", "accepted"),
    ("数学\t物理学\tlink\t12", "accepted"),
    ('"Quoted",_title\tRe:Start\tlink\t11', "accepted"),
    ("prev_page_design\tB\tlink\t10", "accepted"),
    ("A\tC\tlink\t30\textra", "accepted"),
    ("A\tB\tlink", "too_few_fields"),
    ("", "too_few_fields"),
    ("A\tB\tlink\tmany", "bad_count"),
    ("A\tB\tlink\t", "bad_count"),
    ("A\tB\tlink\t-1", "bad_count"),
    ("A\tB\tlink\tNaN", "bad_count"),
    ("A\tB\tlink\tinf", "bad_count"),
    ("A\tB\tlink\t1,204", "bad_count"),
    ("A\tB\tlink\t1e3", "accepted"),
    ("A\tB\tlink\t 12", "accepted"),
    ("A\tB\tlink\t12.0", "accepted"),
    ("\tB\tlink\t10", "empty_page"),
    ("  Z\tA\tlink\t0\r", "accepted"),
    ("prev_page\tcurr_page\ttype\tcount", "header"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(FILE, i + 1, line) for i, (line, _) in enumerate(LINES)]
    rows.append((FILE, 2, LINES[1][0]))  # an exact repeated row
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return {r["line_no"]: r for r in dumps.classify_lines(lines).collect()}


def test_every_line_has_its_outcome(classified):
    assert len(classified) == len(LINES)
    for i, (_, outcome) in enumerate(LINES):
        assert classified[i + 1]["outcome"] == outcome, LINES[i][0]


def test_fields_are_kept_as_written(classified):
    quoted = classified[4]
    assert (quoted["prev_page"], quoted["curr_page"]) == ('"Quoted",_title', "Re:Start")
    assert classified[15]["clicks"] == 1000.0
    assert classified[16]["clicks"] == 12.0
    stripped = classified[19]
    assert stripped["prev_page"] == "Z" and stripped["clicks"] == 0.0
    assert classified[2]["lang"] == "zh" and classified[2]["period"] == 202403


def test_outcome_counts_add_up(spark, classified):
    rows = [(FILE, i + 1, line) for i, (line, _) in enumerate(LINES)]
    counts = dumps.outcome_counts(dumps.classify_lines(
        spark.createDataFrame(rows, "file_name string, line_no long, line string"))).first()
    assert counts["lines"] == len(LINES)
    assert counts["lines"] == sum(counts[c] for c in ("headers", "accepted", *dumps.REFUSAL_REASONS))


def test_read_dump_text_numbers_lines(spark, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    texts = {FILE: [line for line, _ in LINES], "clickstream-enwiki-2023-05-001.tsv": ["A\tB\tlink\t1"] * 5}
    for name, lines in texts.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    read = dumps.read_dump_text(spark, str(folder))
    got = {(r["file_name"], r["line_no"]): r["line"] for r in read.collect()}
    # A carriage return before the newline is part of the line ending in a text file.
    want = {(n, i + 1): line.rstrip("\r") for n, lines in texts.items() for i, line in enumerate(lines)}
    assert got == want
