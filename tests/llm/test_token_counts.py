"""Counts equal the tokenizer's own, also for odd texts and texts cut into many pieces."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from clickgraph.llm import token_counts as module

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [*"abcdest'rvlmEÉñ中文́ \n\t!.19٣\x1c\x85 ​", "ing", "the", " the", "    ", "'re", "<|endoftext|>"]


def made_up_texts(n: int) -> list[str]:
    """Random strings of letters, marks and white space, made up for the test."""
    chance = random.Random(7)
    return ["".join(chance.choices(PARTS, k=chance.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_equal_the_library(library):
    machine = module.transducer(PATH)
    for text in made_up_texts(3000):
        assert machine.count(text) == library(text), repr(text)


def test_maps_compose_in_any_grouping(library):
    machine = module.transducer(PATH)
    for text in made_up_texts(300):
        a, b, c = (module.StateMap.of(t, machine) for t in (text[:5], text[5:9], text[9:]))
        assert a.then(b, machine).then(c, machine).total(machine) == library(text)
        assert a.then(b.then(c, machine), machine).total(machine) == library(text)


def test_rows_with_nulls_repeats_and_long_texts(spark, library, monkeypatch):
    monkeypatch.setattr(module, "PIECE_CHARS", 50)
    texts = [None, "", "x" * 700, " ".join(made_up_texts(30)), "the same", "the same"]
    rows = [(None if i == 1 else i // 5, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, module.token_counts(docs, PATH, limit=100).collect()), key=repr)
    counts = [(r[0], len((r[1] or "").encode()), library(r[1] or "")) for r in rows]
    assert got == sorted(((*c, c[2] > 100) for c in counts), key=repr)
    assert module.token_counts(docs.limit(0), PATH).count() == 0
