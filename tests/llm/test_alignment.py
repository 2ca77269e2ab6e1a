"""Aligned tokens against a plain version that compares byte ranges; all texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickgraph.llm.alignment import align_tokens
from clickgraph.llm.pair_hash import PerfectHash

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, id string, a int"


def plain_tokens(text: str | None) -> tuple[list, list]:
    """Per tokenizer (number, start, end) of each token, in bytes."""
    if not text:
        return [], []
    library, pieces = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    library.encode_special_tokens = True
    alphabet = {letter: byte for byte, letter in zip(range(256), byte_letters())}
    found = []
    a = [(i, bytes(alphabet[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
         for i in pieces.encode(text)]
    for tokens in (a, b):
        if b"".join(word for _, word in tokens) != (" " + text).encode():
            return [], []
        end, placed = 0, []
        for i, word in tokens:
            placed.append((i, end, end + len(word)))
            end += len(word)
        found.append(placed)
    return tuple(found)


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it can be printed, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


def plain(texts: list[str | None]) -> list[tuple]:
    docs = []
    for a, b in map(plain_tokens, texts):
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends, start, groups = sorted({x[2] for x in a} & {y[2] for y in b}), 0, []
        for end in ends:
            groups.append("|".join(",".join(str(t[0]) for t in tokens if start <= t[1] < end) for tokens in (a, b)))
            start = end
        docs.append((len(a), len(b), links, groups))
    counts = Counter(pair for *_, links, _ in docs for pair in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
            for n_a, n_b, links, groups in docs]


def check(spark, texts: list[str | None]) -> None:
    df = spark.createDataFrame([(i, text, str(i), i) for i, text in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(df.repartition(5), A, B).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_equals_a_plain_version(spark):
    rng = random.Random(8)
    words = ["the", "unhappiness", "Ärger", "naïve", "学习数据", "🙂", "x=1;", "\n\n", "\t", "  ", "<|endoftext|>", "</s>", "<0x41>", "tokenization", "can't", "\x00", "\r\n"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)]
    check(spark, [*texts, None, "", " ", "a", "written with ▁ inside", texts[0], texts[0]])


def test_long_texts(spark):
    """A run of blanks that the fast way can't read, and a text longer than a slice."""
    blank = " " * 1_200_000
    df = spark.createDataFrame([(1, blank, "", 0), (None, "a b " * 400_000, "", 0), (None, "a b", "", 0)], SCHEMA)
    rows = sorted(align_tokens(df, A, B).collect(), key=lambda r: r["n_a"])
    assert [r["doc_id"] for r in rows] == [None, None, 1]
    assert rows[0]["groups"] == "257|264;275|287"
    assert [r["n_groups"] for r in rows[1:]] == [800_001, 75_001]


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA), A, B).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 200_000])
def test_every_number_has_a_place_of_its_own(n):
    numbers = np.unique(np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64))
    places = PerfectHash.of(numbers).places(numbers)
    assert np.array_equal(np.sort(places), np.arange(len(numbers)))
