"""Passages equal those of a plain search for every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from clickgraph.llm import contamination as module

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text: str | None, items: list[tuple[int | None, str | None]]) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        all_words = words(item_text)
        length = min(10, len(all_words))
        for k in range(len(all_words) - length + 1 if length else 0):
            for i in range(len(own) - length + 1):
                if own[i:i + length] == all_words[k:k + length]:
                    hit.update(range(i, i + length))
                    found.add("" if item is None else str(item))
    return len(own), len(hit), sorted(found)


def made_up(chance: random.Random, n: int) -> str:
    """Random words of a tiny vocabulary, made up for the test."""
    return chance.choice([" ", ", ", "-"]).join(chance.choices(["A", "b", "É", "é", "x1", "中"], k=n))


@pytest.fixture(scope="module")
def tables(spark):
    chance = random.Random(5)
    items = [(i, made_up(chance, k)) for i, k in enumerate([1, 2, 3, 9, 10, 11, 14, 30])] + [(3, "b b b"), (None, "x1 x1 中"), (20, None), (21, "?!"), (22, "never seen before")]
    docs = [(i, made_up(chance, chance.randint(0, 40))) for i in range(60)]
    docs += [(100 + i, f"{made_up(chance, 5)} {items[i % 8][1]} {made_up(chance, 3)}") for i in range(16)] + [(200, None), (201, ""), (None, "b b b")]
    return docs, items


def test_passages_equal_plain_search(spark, tables):
    docs, items = tables
    found = module.contamination(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, start int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {doc_id: plain(text, items) for doc_id, text in docs}


def test_blocks_of_windows_change_nothing(spark, tables, monkeypatch):
    docs, items = tables
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items[5:9], "item_id long, text string")
    whole = sorted(map(repr, module.contamination(*frames).collect()))
    monkeypatch.setattr(module, "BLOCK_BYTES", 500)
    assert sorted(map(repr, module.contamination(*frames).collect())) == whole


def test_clean_documents_keep_their_rows(spark, tables):
    docs, items = tables
    frame = spark.createDataFrame([*docs, docs[0]], "doc_id long, text string")
    kept = module.clean_documents(frame, spark.createDataFrame(items[6:8], "item_id long, text string"))
    want = [d for d in [*docs, docs[0]] if not plain(d[1], items[6:8])[1]]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_clean_documents_go_by_row(spark):
    # Made-up documents without ids, with repeated ids and repeated whole.
    rows = [(None, "a b"), (None, "a leaked item"), (None, None), (1, "leaked item"), (1, "c"), (1, "c"), (2, "leaked item"), (2, "leaked item")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = module.clean_documents(docs, spark.createDataFrame([(1, "leaked item")], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([r for r in rows if "leaked" not in (r[1] or "")], key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in module.contamination(docs, none).collect()] == [(1, 2, 0, [])]
    assert module.contamination(docs.limit(0), none).count() == 0
