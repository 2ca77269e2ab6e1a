"""The source audit against a plain version over all terms; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from clickgraph.llm import source_audit
from clickgraph.llm.source_audit import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, rank int"


def plain(rows: list[tuple], min_docs: int = 10) -> set[tuple]:
    docs = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), lang or "", source or "")
            for _, text, lang, source, _ in rows]
    found = set()
    for lang in {d[1] for d in docs}:
        own = [d for d in docs if d[1] == lang]
        seen = Counter(t for terms, _, _ in own for t in set(terms))
        kept = {t for t, n in seen.items() if n >= min_docs}
        counts = {s: Counter() for _, _, s in own}
        for terms, _, s in own:
            counts[s].update(t for t in terms if t in kept)

        def shares(n):
            return {t: 1 + 10**9 * (n[t] + 2) // (n.total() + 2 * len(kept)) for t in kept}

        p, q = {s: shares(n) for s, n in counts.items()}, shares(sum(counts.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in counts:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), "pair") for o in counts if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode(), "term") for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part in (sorted(pairs), sorted(terms)[:10]):
                found |= {(lang, s, kind, item.decode(), -value, i + 1) for i, (value, item, kind) in enumerate(part)}
    return found


def made_up(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ta", "lo", "ÉN", "é", "学") for b in "abcdefgh"] + ["12", "--", "don't", "x_y"]
    rows = []
    for i in range(n):
        source = rng.choice(["news", "blog", "wiki", None, "", "hot", "hot", "hot", "hot"])
        weights = [1 + (hash_of * len(source or "") % 7) ** 2 for hash_of in range(len(words))]
        text = " ".join(rng.choices(words, weights, k=rng.randrange(60)))
        rows.append((i, rng.choice([text, text, text, None if rng.random() < 0.1 else text]), rng.choice(["en", "en", "fr", None]), source, i))
    return rows + rows[:5]


def check(spark, rows):
    got = [tuple(r) for r in audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows)


def test_equals_a_plain_version(spark):
    check(spark, made_up(1, 400))


def test_small_blocks_add_up(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", 500)
    check(spark, made_up(2, 200))


def test_counts_handed_out_often_add_up(monkeypatch):
    rows = made_up(3, 50)
    batch = pa.RecordBatch.from_pydict({
        "lang": [r[2] or "" for r in rows], "source": [r[3] or "" for r in rows], "text": [(r[1] or "").encode() for r in rows],
    })

    def counted() -> Counter:
        total = Counter()
        for part in source_audit.count_terms(iter([batch])):
            for row in part.to_pylist():
                total[row["lang"], row["source"], row["term"]] += row["n"] + 1j * row["docs"]
        return total

    whole = counted()
    for name in ("HELD_TERMS", "PIECE_BYTES", "HELD_BYTES"):
        monkeypatch.setattr(source_audit, name, 40)
    assert counted() == whole


def test_languages_without_terms(spark):
    check(spark, [(1, "rare words", "en", "a", 0), (2, None, "en", "b", 0), (3, "", None, None, 0)])


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_huge_counts():
    for count, total in ((3, 7), (10**14 - 1, 10**14), (123_456_789_012, 2 * 10**13)):
        assert source_audit.scaled(np.array([count]), np.array([total]))[0] == 1 + 10**9 * count // total
