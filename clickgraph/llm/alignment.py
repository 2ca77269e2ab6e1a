"""Align the tokens that two tokenizers give the same texts, and count which ones meet.

Both spell the same bytes, so the ends of their tokens are numbers on one scale.  Two tokens
are linked where their bytes overlap; places where both end cut a text into groups.

How many documents link a pair of tokens is counted over the whole corpus.  A first pass
aligns all documents and notes each task's pairs.  A minimal perfect hash then gives each
distinct pair a place of its own, so that counts are plain vectors, which are summed in a
tree, a few at a time.  The second pass aligns the documents again and looks each pair up by
its place, where the pair itself is kept to verify it.  The hash and the vectors are split
into parts, stored in the shared folder; a task reads a part when it first needs it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from clickgraph.llm.files import open_store
from clickgraph.llm.pair_hash import PerfectHash
from clickgraph.llm.units import BYTE_LEVEL, slices
from clickgraph.session import scratch_path

#: Tiktoken's pattern can't cross longer runs of white space.
LONG_BLANK = re.compile(r"\s{10000}")
ID = np.dtype("<u4")
#: Pairs of a part, parts that a worker keeps, pairs that a task counts before it hands them
#: out, vectors that are summed at once, and bytes of tokens that are aligned at once.
PART_PAIRS, KEPT_PARTS, HELD_PAIRS, FAN_IN, SLICE_BYTES = 1 << 18, 32, 1 << 20, 16, 4 << 20
PLACED = "part int, leaf long, counts binary"


class Tokenizers:
    """A byte-level BPE file of the tokenizers library (A) and a sentencepiece model (B).

    ``sizes`` holds how many bytes each of their tokens stands for.
    """

    def __init__(self, path_a: str, path_b: str) -> None:
        self.library = Tokenizer.from_file(path_a)
        self.library.encode_special_tokens = True
        spec = json.loads(self.library.to_str())
        split = spec["pre_tokenizer"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError(f"{path_a}: only byte-level tokenizers with the usual pattern are supported")
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = {}
        for char in map(chr, [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x400)]):
            letters |= zip("".join(word for word, _ in spell(char)), char.encode())
        special = {token["content"] for token in spec["added_tokens"]}
        # Some letters stand for bytes that no text has.
        words = {word: number for word, number in spec["model"]["vocab"].items() if word not in special and letters.keys() >= set(word)}
        bytes_a = {number: bytes(map(letters.__getitem__, word)) for word, number in words.items()}
        ranks = {word: number for number, word in bytes_a.items()}
        # A merge's rank is the number of its token, so tiktoken gives the same tokens, only faster.
        self.fast = tiktoken.Encoding("a", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.bytes_b = [self.piece_bytes(i) for i in range(len(self.pieces))]
        sizes_a = np.zeros(max(bytes_a) + 1, np.int64)
        sizes_a[list(bytes_a)] = [len(word) for word in bytes_a.values()]
        self.sizes = sizes_a, np.array([len(word) for word in self.bytes_b])

    def piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[1:-1], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Token numbers of the text behind a space; none where B doesn't spell its bytes."""
        if not text:
            return b"", b""
        b = self.pieces.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != b" " + text.encode():
            return b"", b""
        a = self.library.encode(" " + text, add_special_tokens=False).ids if LONG_BLANK.search(text) else self.fast.encode_ordinary(" " + text)
        return np.array(a, ID).tobytes(), np.array(b, ID).tobytes()

    @cached_property
    def names(self) -> list[str]:
        """Each number as text with what can stand behind it: for A a comma or a bar, then
        for B a comma or a semicolon."""
        return [f"{i}{mark}" for sizes, marks in zip(self.sizes, (",|", ",;")) for i in range(len(sizes)) for mark in marks]


@cache
def tokenizers(path_a: str, path_b: str) -> Tokenizers:
    """Both tokenizers, once for each worker process."""
    return Tokenizers(path_a, path_b)


class Aligned(NamedTuple):
    """Tokens of some documents, one after the other, and their links in order.

    ``docs_a`` and ``docs_b`` count the tokens in front of each document and of them all.
    ``last_a`` and ``last_b`` mark the last tokens of groups.  ``link_a`` and ``link_b`` are
    positions of linked tokens.
    """

    a: np.ndarray
    b: np.ndarray
    docs_a: np.ndarray
    docs_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    @classmethod
    def of(cls, a: pa.BinaryArray, b: pa.BinaryArray, sizes: tuple[np.ndarray, np.ndarray]) -> Aligned:
        ids, docs, ends = [], [], []
        for column, size in zip((a, b), sizes):
            ids.append(np.frombuffer(b"".join(column.to_pylist()), ID).astype(np.int64))
            docs.append(np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy() // ID.itemsize)]))
            ends.append(np.cumsum(size[ids[-1]]))
        # Token i of A meets the tokens of B from the one that holds its first byte to the one that holds its last.
        final = np.searchsorted(ends[1], ends[0])
        last_a = ends[1][final] == ends[0] if len(final) else np.zeros(0, bool)
        first = np.concatenate([[0], (final + last_a)[:-1]]) if len(final) else final
        count = final - first + 1
        link_a = np.repeat(np.arange(len(final)), count)
        link_b = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
        last_b = np.zeros(len(ids[1]), bool)
        last_b[final[last_a]] = True
        return cls(*ids, *docs, last_a, last_b, link_a, link_b)

    def pairs(self, n_b: int) -> np.ndarray:
        """One number for both tokens of each link; B has ``n_b`` tokens."""
        return (self.a[self.link_a] * n_b + self.b[self.link_b]).view(np.uint64)

    def links(self) -> np.ndarray:
        """Links in front of each document and of them all."""
        return np.searchsorted(self.link_a, self.docs_a)

    def groups(self, made_by: Tokenizers) -> Iterator[str]:
        """Per document its groups as text: ``a1,a2|b1;a3|b2,b3``."""
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        before_a, before_b = np.cumsum(self.last_a) - self.last_a, np.cumsum(self.last_b) - self.last_b
        ends_a, ends_b = np.flatnonzero(self.last_a) + 1, np.concatenate([[0], np.flatnonzero(self.last_b) + 1])
        codes[np.arange(len(self.a)) + ends_b[before_a]] = 2 * self.a + self.last_a
        codes[np.arange(len(self.b)) + ends_a[before_b]] = 2 * (len(made_by.sizes[0]) + self.b) + self.last_b
        docs = self.docs_a + self.docs_b
        for start, end in zip(docs[:-1], docs[1:]):
            yield "".join(map(made_by.names.__getitem__, codes[start:end].tolist()))[:-1]


def summed(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, docs, len(distinct)).astype(np.int64)


def sum_vectors(vectors: pa.Table) -> pa.Table:
    """The sum of at most FAN_IN vectors of one part."""
    total = sum(np.frombuffer(vector.as_py(), np.int64) for vector in vectors.column("counts"))
    return vectors.slice(0, 1).select(["part", "leaf"]).append_column("counts", pa.array([total.tobytes()], pa.binary()))


def build_hash(pairs: pa.Table) -> pa.Table:
    """The hash of one part, and its pairs in the order of their places."""
    numbers = pairs.column("pair").to_numpy().view(np.uint64)
    made = PerfectHash.of(numbers)
    placed = np.empty_like(numbers)
    placed[made.places(numbers)] = numbers
    return pa.table({
        "part": pairs.column("part")[:1], "pairs": pa.array([placed.tobytes()], pa.binary()),
        "levels": pa.array([[words.tobytes() for words in made.levels]], pa.list_(pa.binary())),
    })


def read_hash(levels: list[bytes]) -> PerfectHash:
    return PerfectHash([np.frombuffer(words, np.uint64) for words in levels])


def count_places(noted: pa.Table, hashes: pa.Table) -> pa.Table:
    """The pairs that a few tasks noted, as one vector of counts."""
    at = read_hash(hashes.column("levels")[0].as_py()).places(noted.column("pair").to_numpy().view(np.uint64))
    size = len(hashes.column("pairs")[0].as_py()) // 8
    counts = np.bincount(at, noted.column("docs").to_numpy(), size).astype(np.int64)
    return hashes.select(["part", "leaf"]).append_column("counts", pa.array([counts.tobytes()], pa.binary()))


@lru_cache(KEPT_PARTS)
def read_part(path: str, part: int) -> tuple[PerfectHash, np.ndarray, np.ndarray]:
    """Hash, pairs and counts of one part."""
    store, folder = open_store(f"{path}/part={part}")
    row = pq.read_table(folder, filesystem=store, partitioning=None).to_pylist()[0]
    return read_hash(row["levels"]), np.frombuffer(row["pairs"], np.uint64), np.frombuffer(row["counts"], np.int64)


def look_up(pairs: np.ndarray, path: str, parts: int) -> np.ndarray:
    """In how many documents each of the pairs is linked."""
    distinct, back = np.unique(pairs, return_inverse=True)
    part = (distinct % np.uint64(parts)).astype(np.int64)
    order, found = np.argsort(part, kind="stable"), np.empty(len(distinct), np.int64)
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.unique(part).tolist():
        own = order[ends[i]:ends[i + 1]]
        places, known, counts = read_part(path, i)
        at = places.places(distinct[own])
        if (known[at] != distinct[own]).any():
            raise ValueError("a pair of tokens was not counted")
        found[own] = counts[at]
    return found[back]


def count_pairs(tokens: DataFrame, path: str, n_b: int, sizes: tuple[np.ndarray, np.ndarray]) -> int:
    """Store in how many documents each pair is linked, and return the number of parts."""
    spark = tokens.sparkSession

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, span = [], np.uint64(len(sizes[0]) * n_b)

        def noted() -> pa.RecordBatch:
            pairs, docs = held.pop()
            leaf = np.full(len(pairs), TaskContext.get().partitionId() // FAN_IN)
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(docs), pa.array(leaf)], ["pair", "docs", "leaf"])

        for batch in batches:
            for part in slices(batch, "a", SLICE_BYTES):
                aligned = Aligned.of(part.column("a"), part.column("b"), sizes)
                doc = np.repeat(np.arange(part.num_rows), np.diff(aligned.links())).astype(np.uint64)
                once = np.unique(doc * span + aligned.pairs(n_b)) % span
                held.append((once, np.ones(len(once), np.int64)))
                if sum(len(pairs) for pairs, _ in held) > 2 * HELD_PAIRS:
                    held[:] = [summed(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > HELD_PAIRS:
                        yield noted()
        if held:
            held[:] = [summed(*map(np.concatenate, zip(*held)))]
            yield noted()

    tokens.select("a", "b").mapInArrow(note, "pair long, docs long, leaf long").write.parquet(f"{path}/noted")
    noted = spark.read.parquet(f"{path}/noted")
    noted.select("pair").distinct().write.parquet(f"{path}/pairs")
    distinct = spark.read.parquet(f"{path}/pairs")
    # An odd number deals out the pairs of a frequent token evenly.
    parts, leaves = distinct.count() // PART_PAIRS | 1, (noted.agg(F.max("leaf")).first()[0] or 0) + 1
    part = (F.col("pair") % parts).cast("int").alias("part")
    distinct.select("pair", part).groupBy("part").applyInArrow(
        build_hash, "part int, pairs binary, levels array<binary>"
    ).write.parquet(f"{path}/hashes")
    hashes = spark.read.parquet(f"{path}/hashes")
    copies = hashes.withColumn("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(leaves - 1).cast("long"))))
    keys = ["part", "leaf"]
    vectors = noted.select("*", part).groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(count_places, PLACED)
    while leaves > 1:
        vectors = vectors.withColumn("leaf", F.floor(F.col("leaf") / FAN_IN).cast("long")).groupBy(*keys).applyInArrow(sum_vectors, PLACED)
        leaves = -(-leaves // FAN_IN)
    vectors.join(hashes, "part").drop("leaf").repartition("part").write.partitionBy("part").parquet(f"{path}/counts")
    return parts


def most_documents(counts: DataFrame, n_a: int, n_b: int) -> np.ndarray:
    """The highest count of each token of A: no more numbers than A has tokens."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(n_a, np.int64)
        for batch in batches:
            for pairs, docs in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist()):
                np.maximum.at(best, np.frombuffer(pairs, np.int64) // n_b, np.frombuffer(docs, np.int64))
        found = np.flatnonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(best[found])], ["a", "docs"])

    best = np.zeros(n_a, np.int64)
    for a, docs in counts.select("pairs", "counts").mapInArrow(highest, "a long, docs long").groupBy("a").agg(F.max("docs")).collect():
        best[a] = docs
    return best


def align_tokens(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups``.

    ``path_a`` names a byte-level BPE file of the tokenizers library and ``path_b`` a
    sentencepiece model that adds a space in front; every worker must be able to read them.
    A link's count is the number of rows that link the same two tokens: ``n_best`` links have
    the highest count of their token of A, and ``count_sum`` adds up all counts.  ``groups``
    lists the tokens between common ends as ``a1,a2|b1;a3|b2,b3``.

    Special strings inside a text are ordinary text.  Null and empty texts, and texts whose
    bytes B doesn't keep, have no tokens.  Every row counts as a document of its own, also
    where ids repeat or are null.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "alignment")
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(path_a, path_b)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = [both.encode(text) for text in part.column("text").to_pylist()]
                columns = [pa.array([ids[i] for ids in found], pa.binary()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "a", "b"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(path_a, path_b)
        for batch in batches:
            for part in slices(batch, "a", SLICE_BYTES):
                aligned = Aligned.of(part.column("a"), part.column("b"), both.sizes)
                counts = look_up(aligned.pairs(n_b), f"{path}/counts", parts)
                is_best = counts == best[aligned.a[aligned.link_a]]
                of_links = [np.diff(np.concatenate([[0], np.cumsum(x)])[aligned.links()]) for x in (is_best, counts)]
                n_groups = np.diff(np.concatenate([[0], np.cumsum(aligned.last_a)])[aligned.docs_a])
                numbers = [np.diff(aligned.docs_a), np.diff(aligned.docs_b), n_groups, np.diff(aligned.links()), *of_links]
                columns = [*(pa.array(n, pa.int64()) for n in numbers), pa.array(aligned.groups(both), pa.string())]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", *names])

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {id_type}, a binary, b binary"
    ).write.option("compression", "zstd").parquet(f"{path}/tokens")
    tokens, sizes = spark.read.parquet(f"{path}/tokens"), tokenizers(path_a, path_b).sizes
    n_b = len(sizes[1])
    parts = count_pairs(tokens, path, n_b, sizes)
    best = most_documents(spark.read.schema("pairs binary, counts binary").parquet(f"{path}/counts"), len(sizes[0]), n_b)
    schema = ", ".join(f"{name} {'string' if name == 'groups' else 'long'}" for name in names)
    return tokens.mapInArrow(describe, f"id {id_type}, {schema}").withColumnRenamed("id", id_col)
