"""Repeated lines against a plain version; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from clickgraph.llm import repeated_lines
from clickgraph.llm.repeated_lines import drop_repeated_lines, keep_bitmaps

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs: dict) -> dict:
    """Kept text per id, with ids that differ."""
    first = {}
    for i in sorted(docs):
        for line in (docs[i] or "").split("\n"):
            first.setdefault(line.strip(" \t\n\x0b\x0c\r").translate(UPPER), i)
    kept = {}
    for i, text in docs.items():
        keys = [(line, line.strip(" \t\n\x0b\x0c\r").translate(UPPER)) for line in (text or "").split("\n")]
        kept[i] = "\n".join(line for line, key in keys if len(key) < 10 or first[key] == i)
    return kept


def run(spark, docs):
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    rows = drop_repeated_lines(df).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r["n_lines"] == (r["doc"]["text"] or "").count("\n") + 1
    return {r["doc"]["doc_id"]: r["kept"] for r in rows}


def test_equals_a_plain_version(spark):
    rng = random.Random(4)
    pool = [f"A made-up line number {i}" for i in range(40)] + ["short", "", "  ", "ÉTÉ À LA PLAGE", "été à la plage", "\tA Made-Up line NUMBER 3 \r"]
    docs = {i: "\n".join(rng.choice(pool) for _ in range(rng.randrange(30))) for i in range(60)}
    docs |= {100: None, 101: "", 102: "\n", 103: "\n".join(f"line of a long text {i % 5000}" for i in range(20_000))}
    assert run(spark, docs) == plain(docs)


def test_line_of_every_document(spark):
    """A frequent line takes the way of its own and gives the same result."""
    docs = {i: f"The same footer on all pages\nown text of page {i}" for i in range(3000)}
    lines = repeated_lines.stored_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), "doc_id", "text")
    frequent = repeated_lines.frequent_lines(lines).collect()
    assert any(r["first"]["id"] == 0 for r in frequent)
    assert run(spark, docs) == plain(docs)


def test_shared_and_missing_ids(spark):
    line = "words that several rows share"
    rows = [(None, line, 1), (None, line, 2), (5, line + "\nmore", 3), (5, line, 4), (9, line, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = {r["doc"]["n_lines"]: r["kept"] for r in drop_repeated_lines(df).collect()}
    assert got == {1: line, 2: line, 3: "more", 4: "", 5: ""}


def test_bitmaps_are_runs(spark):
    docs = [(1, "first of the lines\nsecond of the lines"), (2, "x\ny\nFIRST of the lines\nz\nsecond of the lines")]
    got = {r["doc_id"]: [tuple(run) for run in r["keep"]] for r in keep_bitmaps(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: [(0, 2)], 2: [(0, 2), (3, 1)]}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text", [None, "", "one line"])
def test_single_document_stays_whole(spark, text):
    assert run(spark, {1: text}) == {1: text or ""}
