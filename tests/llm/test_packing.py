"""Every token lies in exactly one power-of-two sequence of its own document."""

from __future__ import annotations

import os
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from clickgraph.llm.packing import binary_cuts, pack_documents, write_buckets

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = {1: None, 2: "", 3: "one short text", 4: "Ünï <|endoftext|> 中文\n\n  x's " * 90, 5: "a b " * 700}


def test_cuts_follow_the_binary_length():
    assert list(binary_cuts(21, 8)) == [(0, 8), (8, 8), (16, 4), (20, 1)]
    assert list(binary_cuts(0, 8)) == []


def test_documents_come_back_whole(spark, tmp_path):
    docs = spark.createDataFrame([(k, t, 0) for k, t in TEXTS.items()], "doc_id long, text string, start int")
    packed = pack_documents(docs, PATH, end_id=1, longest=256)
    write_buckets(packed, str(tmp_path / "buckets"))
    rows = spark.read.parquet(str(tmp_path / "buckets")).collect()
    tokenizer, got = Tokenizer.from_file(PATH), defaultdict(list)
    for row in sorted(rows, key=lambda r: r.start):
        assert row.length == len(row.tokens) // 4 <= 256 and row.length & (row.length - 1) == 0
        assert row.start == len(got[row.doc_id])
        got[row.doc_id] += struct.unpack(f"<{row.length}I", row.tokens)
    assert got == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in TEXTS.items()}
    by_id = sorted(rows, key=lambda r: r.sequence_id)
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert [r.length for r in by_id] == sorted(r.length for r in rows)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (1, "x"), (1, "x")], "doc_id long, text string")
    assert pack_documents(docs, PATH, 1).count() == 4
    assert pack_documents(docs.limit(0), PATH, 1).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, PATH, 1, longest=100)
