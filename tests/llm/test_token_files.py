"""Token files give every document back, alone or together, and notice damage."""

from __future__ import annotations

import io
import os
import struct

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from clickgraph.llm import token_files as module

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = {5: None, 3: "", -2: "Some Words, it's <|endoftext|>!", 9: "naïve\t中文\n x" * 50}


def test_round_trip_in_order_of_ids(spark, tmp_path):
    docs = spark.createDataFrame([(k, t, "x") for k, t in TEXTS.items()], "doc_id long, text string, id string")
    module.write_token_files(docs, str(tmp_path / "t"), PATH, end_id=2)
    got = {r.doc_id: r for r in module.read_token_files(spark, str(tmp_path / "t")).collect()}
    tokenizer, start = Tokenizer.from_file(PATH), 0
    for key, text in sorted(TEXTS.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[key].start, bytes(got[key].tokens)) == (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    some = module.read_token_files(spark, str(tmp_path / "t"), only=[3, 4]).collect()
    assert some == [got[3]]


def test_repeated_missing_and_no_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "b"), (None, None)], "doc_id long, text string")
    module.write_token_files(docs, str(tmp_path / "t"), PATH, end_id=2)
    rows = sorted(module.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 1, 1]
    module.write_token_files(docs.limit(0), str(tmp_path / "none"), PATH, end_id=2)
    assert module.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_any_zstandard_reader_and_damage():
    out = pa.BufferOutputStream()
    writer = module.FrameWriter(out, pa.string())
    for key, data in (("a", b"first"), ("b", b"second" * 9)):
        writer.add(key, data)
    writer.close()
    whole = out.getvalue().to_pybytes()
    stream = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(whole), read_across_frames=True)
    assert stream.read(5) == b"first"
    file = pa.BufferReader(whole)
    first, second = module.frames(file)
    assert module.read_frame(file, second) == b"second" * 9
    with pytest.raises(ValueError):
        module.read_frame(file, first._replace(checksum=first.checksum ^ 1))
    with pytest.raises(ValueError):
        module.frames(pa.BufferReader(whole[:-1]))
