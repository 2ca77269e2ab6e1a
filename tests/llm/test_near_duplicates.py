"""Groups equal those of comparing every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from clickgraph.llm import near_duplicates as module
from clickgraph.llm.signature_tree import linked_groups


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else ()))


def plain_groups(rows: list[tuple]) -> list[tuple]:
    sets, least = [shingles(text) for _, text in rows], [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and least[j] > least[i] and 100 * len(a & b) >= 80 * len(a | b):
                    least[j], changed = least[i], True
    return [(i, len(s), c) for (i, _), s, c in zip(rows, sets, least)]


def made_up_documents() -> list[tuple]:
    """Random texts and copies with a few words changed, made up for the test."""
    chance, rows = random.Random(11), [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO"), (5, "two one"), (6, "É a"), (7, "é a")]
    passage = [f"p{i}" for i in range(60)]
    for _ in range(30):
        words = [f"w{chance.randrange(10**6)}" for _ in range(chance.choice([4, 7, 12, 30, 80, 300]))]
        words += passage * chance.randint(0, 1)
        for _ in range(chance.randint(1, 6)):
            copy = [*words]
            for _ in range(chance.randint(0, max(1, len(words) // 30))):
                copy[chance.randrange(len(copy))] = f"n{chance.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("block", [3, 1024])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_SETS", block)
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(3)
    want = plain_groups(rows)
    assert sum(c != i for i, _, c in want) > 20
    assert sorted(map(tuple, module.near_duplicate_groups(docs).collect())) == want
    kept = module.first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in want if i == c]


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "alone")], "doc_id long, text string")
    got = sorted(map(tuple, module.near_duplicate_groups(docs).collect()), key=repr)
    assert got == [(4, 16, 4), (4, 16, 4), (None, 1, None), (None, 16, 4)]
    assert module.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up documents without ids, with repeated ids and repeated whole.
    text, other = " ".join(map(str, range(20))), " ".join(map(str, range(50, 70)))
    rows = [(None, text), (4, text), (4, text), (4, "alone"), (5, text), (5, "apart"), (None, "single"), (None, other), (None, other), (None, None)]
    kept = module.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [(4, text), (4, "alone"), (5, "apart"), (None, "single"), (None, other), (None, None)], key=repr)


def test_similar_sets_always_share_a_key():
    chance = np.random.default_rng(2)
    for size in [*range(1, 40)] * 20 + [100, 300, 1000] * 30:
        a = np.unique(chance.integers(0, 2**63, size, np.uint64))
        most = (2 * len(a) * 20) // (2 * 80)  # elements to swap at the very limit of similarity
        gone = chance.integers(0, most // 2 + 1)
        b = np.unique(np.concatenate([a[gone:], chance.integers(0, 2**63, gone, np.uint64)]))
        common = len(np.intersect1d(a, b))
        if 100 * common >= 80 * (len(a) + len(b) - common):
            frequent = np.sort(chance.choice(a, chance.integers(0, len(a) + 1), replace=False))
            assert np.intersect1d(module.part_keys(a, 80, frequent), module.part_keys(b, 80, frequent)).size


def test_common_parts_alone_make_no_block(spark):
    chance = np.random.default_rng(3)
    # Each set has a part in common with the next one, but only the first two are similar.
    sets = [np.unique(chance.integers(0, 2**63, 300, np.uint64)) for _ in range(40)]
    sets[1] = np.unique(np.concatenate([sets[0][20:], sets[1][:20]]))
    keys = spark.createDataFrame([(i + j, i) for i in range(40) for j in (0, 1)], "key long, a long")
    rows = [(i, len(s), bytearray(module.sketch(s))) for i, s in enumerate(sets)]
    found = module.blocks_of(keys, spark.createDataFrame(rows, "a long, n long, sketch binary"), 80)
    assert sorted(map(tuple, found.select("a", "block").collect())) == [(0, 0), (1, 0)]


def test_sketches_connect_all_similar_sets():
    chance = np.random.default_rng(5)
    for size in (1, 5, 40, 300, 5000):
        base = np.unique(chance.integers(0, 2**63, size, np.uint64))
        sets = [np.unique(np.concatenate([base[gone:], chance.integers(0, 2**63, gone, np.uint64)]))
                for gone in chance.integers(0, size // 9 + 1, 12)]
        sketches = np.array([np.frombuffer(module.sketch(s), np.uint64) for s in sets])
        links = list(module.sketch_links(sketches, np.array([len(s) for s in sets]), 80))
        reached = {0}
        for _ in sets:
            reached |= {i for link in links if reached & set(link) for i in link}
        assert len(reached) == len(sets)


def test_tree_finds_every_group():
    chance = np.random.default_rng(4)
    base = [np.unique(chance.integers(0, 2**63, n, np.uint64)) for n in chance.integers(1, 200, 60)]
    sets = [np.unique(np.concatenate([s[chance.integers(0, len(s) // 8 + 1):], chance.integers(0, 2**63, k, np.uint64)])) for s in base for k in (0, 1, 5)]
    found = linked_groups(sets, 80)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                assert found[i] == found[j]
