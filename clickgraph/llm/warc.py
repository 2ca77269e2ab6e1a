"""Write and read WARC archives as tables of chunks.

A record is one or more rows of ``CHUNK_BYTES`` at most, keyed by the record's id and the
chunk's number.  Writer and reader pass chunks through one by one and never hold a record.
Each chunk that is read carries the digest and the size of the payload so far; those of the
last chunk are the payload's own.

Payloads of a certain size that occur more than once are stored once, as a response; the
other records only revisit it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgraph.llm.files import open_store

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
GZIP, LEVEL = 31, 3
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "<urn:record:{}>"


def plan_records(pages: DataFrame, id_col: str, url_col: str, payload_col: str, revisit_bytes: int) -> DataFrame:
    """Each page's ``payload``, its ``digest`` and ``size``, and in ``refers_to`` the page
    whose record holds an equal payload, or null where the page holds its own.

    Among equal payloads of ``revisit_bytes`` or more the greatest id holds it; repeated rows
    with that id all do.  Null payloads are empty.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    # Only pages with an equal one elsewhere need another page's id; the others don't meet a row here.
    shared = rows.filter(F.col("size") >= revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("holder"), F.count("*").alias("pages")
    ).filter("pages > 1").select("digest", "holder")
    return rows.join(shared, "digest", "left").select(
        "id", "url", "payload", "digest", "size",
        F.when((F.col("size") >= revisit_bytes) & (F.col("id") != F.col("holder")), F.col("holder")).alias("refers_to"),
    )


def to_chunks(records: DataFrame) -> DataFrame:
    """A row for each chunk of the payloads that are stored, in order; revisits have one, empty."""
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    last = F.floor(F.greatest(F.octet_length(stored) - 1, F.lit(0)) / CHUNK_BYTES).cast("int")
    return records.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk")).select(
        F.col("id").cast("string").alias("id"), "url", "digest", "size", F.col("refers_to").cast("string").alias("refers_to"),
        "chunk", F.substring(stored, F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)).alias("data"),
    )


def record_head(id: str | None, url: str, digest: str, size: int, refers_to: str | None) -> bytes:
    """Everything in front of a record's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    url = re.sub(r"\s", "%20", url)
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {ID.format(id or '')}",
        f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {ID.format(refers_to)}"]
    return "\r\n".join([*lines, "", ""]).encode() + http


def write_archives(chunks: DataFrame, path: str) -> None:
    """Write chunks, in order within each partition, to gzipped WARC files under ``path``.

    A task that is repeated writes a file of a new name; ``files.parquet`` lists those that count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pack = None
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        for row in (row for batch in batches for part in one_by_one(batch) for row in part.to_pylist()):
            if out is None:
                store, folder = open_store(path)
                store.create_dir(folder)
                out = store.open_output_stream(f"{folder}/{name}", compression=None)
            data, number = row.pop("data"), row.pop("chunk")
            if number == 0:
                if pack:
                    out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                pack = zlib.compressobj(LEVEL, wbits=GZIP)
                out.write(pack.compress(record_head(**row)))
            out.write(pack.compress(data))
        if out is not None:
            out.write(pack.compress(b"\r\n\r\n") + pack.flush())
            out.close()
            yield pa.record_batch([[name]], ["file"])

    chunks.mapInArrow(write, "file string").write.parquet(f"{path}/files.parquet")


def one_by_one(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of which only one at a time becomes Python objects."""
    return (batch.slice(i, 16) for i in range(0, batch.num_rows, 16))


class Unpacked:
    """The decompressed bytes of a gzip file with many members, a bounded part at a time."""

    def __init__(self, file) -> None:
        self.file, self.unpack, self.rest, self.buffer = file, zlib.decompressobj(GZIP), b"", b""

    def fill(self) -> bool:
        """Add some bytes to the buffer; False at the end of the file."""
        while True:
            if self.unpack.eof:
                self.rest, self.unpack = self.unpack.unused_data, zlib.decompressobj(GZIP)
            data = self.rest or self.file.read(CHUNK_BYTES)
            if not data:
                return False
            more = self.unpack.decompress(data, CHUNK_BYTES)
            self.rest = self.unpack.unconsumed_tail
            if more:
                self.buffer += more
                return True

    def head(self) -> list[str]:
        """Lines up to an empty one; none at the end of the file."""
        while (end := self.buffer.find(b"\r\n\r\n")) < 0:
            if not self.fill():
                return []
        found, self.buffer = self.buffer[:end], self.buffer[end + 4:]
        return found.decode().split("\r\n")

    def take(self, size: int) -> bytes:
        while len(self.buffer) < size:
            if not self.fill():
                raise ValueError("the archive ends inside a record")
        found, self.buffer = self.buffer[:size], self.buffer[size:]
        return found


def read_records(file) -> Iterator[tuple]:
    """Chunks of an open archive: id, chunk number, data, digest and size so far, whether it
    is the record's last, record type, and the id of the record that a revisit refers to."""
    source = Unpacked(file)
    while lines := source.head():
        fields = dict(line.split(": ", 1) for line in lines[1:])
        http = source.head()
        size = int(dict(line.split(": ", 1) for line in http[1:])["Content-Length"])
        name = lambda field: fields[field][len("<urn:record:"):-1] if field in fields else None
        kind, stated = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "revisit":
            yield name("WARC-Record-ID"), 0, b"", stated, size, True, kind, name("WARC-Refers-To")
        else:
            digest, number, done = hashlib.sha1(), 0, 0
            while done < size or number == 0:
                data = source.take(min(CHUNK_BYTES, size - done))
                digest.update(data)
                done += len(data)
                if done == size and digest.hexdigest() != stated:
                    raise ValueError(f"record {name('WARC-Record-ID')}: its payload is damaged")
                yield name("WARC-Record-ID"), number, data, digest.hexdigest(), done, done == size, kind, None
                number += 1
        source.take(4)


CHUNK_SCHEMA = (
    "id string, chunk int, data binary, digest string, size long, last boolean, record_type string, refers_to string"
)
CHUNK_TYPES = [pa.string(), pa.int32(), pa.binary(), pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.string()]


def read_archives(spark: SparkSession, path: str, data: bool = True) -> DataFrame:
    """The chunks of all archives under ``path``; without ``data`` their contents stay behind."""
    names = [column.split()[0] for column in CHUNK_SCHEMA.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), CHUNK_TYPES)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            rows, held = [], 0
            with store.open_input_file(f"{folder}/{name}") as file:
                for row in read_records(file):
                    rows.append(row if data else (*row[:2], None, *row[3:]))
                    held += len(rows[-1][2] or b"") + 200
                    if held > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    files = spark.read.parquet(f"{path}/files.parquet")
    return files.repartition(max(files.count(), 1), "file").mapInArrow(read, CHUNK_SCHEMA)


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", revisit_bytes: int = 1000) -> None:
    """Store every row of ``pages`` as a WARC record under ``path``."""
    write_archives(to_chunks(plan_records(pages, id_col, url_col, payload_col, revisit_bytes)), path)
