"""Token files of which a reader decompresses only the documents it asks for.

Each document is a zstandard frame of its own.  A seek table in the seekable zstandard
format ends the file and holds every frame's compressed size, size and checksum, so any
zstandard tool can read the file as a whole.  A skippable frame in front of the table holds
the documents' ids as an Arrow column.

Files are written in ascending order of the document ids.  A task that is repeated writes
a file of a new name; a table beside the files lists those that count.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickgraph.llm.encoding import ID_BYTES, encoder
from clickgraph.llm.files import open_store
from clickgraph.llm.units import slices

IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Descriptor of a seek table whose entries have checksums.
CHECKSUMS = 0x80
ENTRY, HEAD, FOOT = struct.Struct("<III"), struct.Struct("<II"), struct.Struct("<IBI")


class Frame(NamedTuple):
    """One document in a file: where it lies, and what its content must hash to."""

    doc_id: object
    offset: int
    compressed: int
    size: int
    checksum: int


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open file; ``close`` writes the ids and the seek table."""

    def __init__(self, out, id_type: pa.DataType, level: int = 1) -> None:
        self.out, self.id_type, self.ids, self.entries = out, id_type, [], []
        self.compress = zstandard.ZstdCompressor(level=level).compress

    def add(self, doc_id: object, data: bytes) -> None:
        frame = self.compress(data)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.entries.append(ENTRY.pack(len(frame), len(data), checksum(data)))

    def close(self) -> None:
        batch = pa.record_batch([pa.array(self.ids, self.id_type)], ["id"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
        ids = sink.getvalue()
        self.out.write(HEAD.pack(IDS_MAGIC, len(ids)) + ids.to_pybytes())
        # Counts as a frame of the file whose content is nothing.
        self.entries.append(ENTRY.pack(HEAD.size + len(ids), 0, checksum(b"")))
        table = b"".join(self.entries) + FOOT.pack(len(self.entries), CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(HEAD.pack(TABLE_MAGIC, len(table)) + table)
        self.out.close()


def frames(file) -> list[Frame]:
    """The documents of an open file, from its end: no document is read."""
    file.seek(file.size() - FOOT.size)
    count, descriptor, magic = FOOT.unpack(file.read(FOOT.size))
    if magic != SEEKABLE_MAGIC or descriptor != CHECKSUMS:
        raise ValueError("not a token file: its seek table is missing")
    table = file.size() - FOOT.size - count * ENTRY.size
    file.seek(table)
    entries = list(ENTRY.iter_unpack(file.read(count * ENTRY.size)))
    file.seek(table - HEAD.size - entries[-1][0] + HEAD.size)
    ids = pa.ipc.open_stream(file.read(entries[-1][0] - HEAD.size)).read_all().column("id").to_pylist()
    found, offset = [], 0
    for doc_id, (compressed, size, digest) in zip(ids, entries[:-1], strict=True):
        found.append(Frame(doc_id, offset, compressed, size, digest))
        offset += compressed
    return found


def read_frame(file, frame: Frame) -> bytes:
    """Decompress one document and check it."""
    file.seek(frame.offset)
    data = zstandard.ZstdDecompressor().decompress(file.read(frame.compressed), max_output_size=frame.size)
    if len(data) != frame.size or checksum(data) != frame.checksum:
        raise ValueError(f"document {frame.doc_id}: its frame is damaged")
    return data


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts, each followed by ``end_id``, into files under ``path``.

    Null texts are empty.  Documents with equal ids are kept side by side, null ids first.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, tokens = encoder(tokenizer).encode, None, 0
        number, store = TaskContext.get().partitionId(), open_store(path)
        name = f"tokens-{number:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for part in slices(batch, "text"):
                if writer is None:
                    store[0].create_dir(store[1])
                    writer = FrameWriter(store[0].open_output_stream(f"{store[1]}/{name}", compression=None), part.column("id").type)
                for doc_id, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                    data = encode(text) + end
                    tokens += len(data) // ID_BYTES
                    writer.add(doc_id, data)
        if writer is not None:
            writer.close()
            yield pa.record_batch([[number], [name], [tokens]], ["number", "file", "tokens"])

    ordered = rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")
    ordered.mapInArrow(write, "number long, file string, tokens long").write.parquet(f"{path}/files.parquet")


def read_token_files(spark: SparkSession, path: str, id_type: str = "long", only: Collection | None = None) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (tokens of all documents before it) and
    ``tokens``; with ``only``, just the documents with these ids, and no other is decompressed."""
    files = spark.read.parquet(f"{path}/files.parquet")
    # One row for each file, so the running sum is small.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    wanted = None if only is None else set(only)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_store(path)
        for row in (row for batch in batches for row in batch.to_pylist()):
            start, ids, starts, tokens, size = row["base"], [], [], [], 0
            with store[0].open_input_file(f"{store[1]}/{row['file']}") as file:
                for frame in frames(file):
                    if wanted is None or frame.doc_id in wanted:
                        ids.append(frame.doc_id)
                        starts.append(start)
                        tokens.append(read_frame(file, frame))
                        size += frame.size
                    start += frame.size // ID_BYTES
                    if size > 8_000_000:
                        yield pa.record_batch([ids, starts, pa.array(tokens, pa.binary())], ["doc_id", "start", "tokens"])
                        ids, starts, tokens, size = [], [], [], 0
            if ids:
                yield pa.record_batch([ids, starts, pa.array(tokens, pa.binary())], ["doc_id", "start", "tokens"])

    spread = files.select("file", "base").repartition(max(files.count(), 1), "file")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, tokens binary")


