"""Pack token sequences without padding and without mixing documents.

A document's tokens are cut as its length is written in binary: whole sequences of the
largest length first, then one piece for each binary digit that is set.  Every piece has a
power of two as its length and is a training sequence of its own, so nothing is padded and
attention never crosses documents.  Sequences of one length form a bucket; a trainer draws
each batch from one bucket.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.encoding import ID_BYTES, encoder
from clickgraph.llm.units import BATCH_CHARS, slices

#: ``monotonically_increasing_id`` leaves the bits from here on to the bucket for up to 2**26 tasks.
BUCKET_SHIFT = 59


def binary_cuts(tokens: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document; ``longest`` is a power of two."""
    start = 0
    while tokens - start >= longest:
        yield start, longest
        start += longest
    while rest := tokens - start:
        length = 1 << (rest.bit_length() - 1)
        yield start, length
        start += length


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per training sequence: document id, ``start`` in the document, ``length``,
    ``tokens`` (little-endian unsigned 32-bit numbers), ``doc_tokens`` and ``sequence_id``.

    Each document is its text's tokens and ``end_id``; a null text is empty.  Rows with
    equal or null ids are packed as separate documents.  Numbers of sequences are unique,
    and those of one bucket are greater than those of every shorter one.
    """
    if longest & (longest - 1) or longest.bit_length() > 16:
        raise ValueError("the longest sequence must be a power of two of at most 32768 tokens")
    end = struct.pack("<I", end_id)
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part in slices(batch, "text"):
                rows, starts, lengths, tokens, totals, size = [], [], [], [], [], 0
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = encode(text) + end
                    total = len(ids) // ID_BYTES
                    for start, length in binary_cuts(total, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        tokens.append(ids[start * ID_BYTES:(start + length) * ID_BYTES])
                        totals.append(total)
                        size += length * ID_BYTES
                        if size > BATCH_CHARS:
                            yield batch_of(part, rows, starts, lengths, tokens, totals)
                            rows, starts, lengths, tokens, totals, size = [], [], [], [], [], 0
                yield batch_of(part, rows, starts, lengths, tokens, totals)

    def batch_of(part, rows, starts, lengths, tokens, totals) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [part.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
             pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary()), pa.array(totals, pa.int64())],
            ["id", "start", "length", "tokens", "doc_tokens"],
        )

    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {id_type}, start long, length long, tokens binary, doc_tokens long"
    )
    bucket = F.shiftleft(F.log2("length").cast("long"), BUCKET_SHIFT)
    return pieces.select(
        F.col("id").alias(id_col), "start", "length", "tokens", "doc_tokens",
        (bucket + F.monotonically_increasing_id()).alias("sequence_id"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences as Parquet, one folder for each length."""
    sequences.write.partitionBy("length").parquet(path)
