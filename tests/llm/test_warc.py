"""Archives give every page back, equal payloads are stored once, and damage is noticed."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from clickgraph.llm import warc

LONG = "é" * 1800
# Made-up pages: equal long and short payloads, missing ones, and white space in an address.
PAGES = [(1, "http://a/ b", LONG), (2, None, LONG), (3, "u", "short\r\n\r\n"), (4, "u", "short\r\n\r\n"), (5, "u", None), (6, "u", ""), (7, "u", "x" * 999 + "é")]


@pytest.mark.parametrize("chunk", [700, 1 << 20])
def test_pages_come_back(spark, tmp_path, monkeypatch, chunk):
    monkeypatch.setattr(warc, "CHUNK_BYTES", chunk)
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, id string")
    warc.archive_pages(pages, str(tmp_path / "w"))
    rows = sorted(warc.read_archives(spark, str(tmp_path / "w")).collect(), key=lambda r: (r.id, r.chunk))
    last = {int(r.id): r for r in rows if r.last}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        row, own = last[page], b"".join(bytes(r.data) for r in rows if int(r.id) == page)
        assert (row.size, row.digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "2") if page == 1 else ("response", None))
        assert own == (b"" if page == 1 else payload)


def test_repeated_rows_and_no_rows(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", LONG)] * 3, "page_id long, url string, html string")
    warc.archive_pages(pages, str(tmp_path / "w"))
    assert [r.record_type for r in warc.read_archives(spark, str(tmp_path / "w"), data=False).collect()] == ["response"] * 3
    warc.archive_pages(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_damage_is_noticed():
    head = warc.record_head("1", "u", hashlib.sha1(b"as written").hexdigest(), 10, None)
    assert [r[5] for r in warc.read_records(io.BytesIO(gzip.compress(head + b"as written\r\n\r\n")))] == [True]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(head + b"as altered\r\n\r\n"))))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(head + b"cut"))))
