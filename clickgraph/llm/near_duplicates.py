"""Group near-duplicate documents: an exact Jaccard join of their word shingles.

Signature trees compare sets well where many are alike, but a tree over a whole corpus would
compare everything with everything near its root.  So documents are first dealt into blocks
that no similar pair crosses, and each block has a tree:

1. Documents with equal sets count as one from here on.
2. The elements are dealt into a few more parts than two similar sets can have different
   elements, so similar sets have a part in common.  Shingles that many documents share would
   bring documents together that are not alike; so the most frequent ones are left out first,
   and taken in only by sets with little else.  The more documents there are, the more have a
   part in common by chance.  Small sketches tell most of these apart, and chains of the
   others are the blocks.
3. Each block is joined by its signature tree.  A block of more than ``BLOCK_SETS`` sets is
   cut by size, and every pair of its cuts that may hold similar sets is joined on its own.
4. The links found make up the groups.

No step compares, collects or sends all documents of a group to one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickgraph.llm.components import connected_components
from clickgraph.llm.shingles import digest, mix, shingle_sets
from clickgraph.llm.signature_tree import linked_groups
from clickgraph.llm.units import slices
from clickgraph.session import number_rows, scratch_path

BLOCK_SETS = 1024
SLICE_BYTES = 1 << 20
CLASS_GROWTH = 1.3
#: Shingles that this many sets of one batch have are frequent; the list of them is bounded,
#: as workers get it whole.  What it holds changes only how large the blocks are.
FREQUENT_SETS = 3
FREQUENT_BATCH_BYTES = 16 << 20
MAX_FREQUENT = 1_000_000
#: Dealings without frequent shingles before those of whole sets.
RARE_DEALINGS = 2
#: Bits of a set's sketch, which tells sets of up to about twice as many elements apart.
SKETCH_BITS = 2048
#: Rows of which a table is small enough to be sent to every executor.
BROADCAST_ROWS = 500_000


@cache
def size_classes(percent: int) -> list[tuple[int, int, int]]:
    """Smallest and largest size, and number of parts, of classes up to a trillion elements.

    Two similar sets differ in at most ``differ`` elements, where the larger is of this class.
    """
    found, least = [], 1
    while least < 10**12:
        most = max(least, int(least * CLASS_GROWTH))
        differ = 2 * most * (100 - percent) // (100 + percent)
        parts = differ + 1
        # More parts, until few sets leave so many of them empty that only those may agree.
        while parts > 1 and (empty := parts * np.exp(-max(1, least * percent / 100) / parts)) + empty**0.5 > parts - differ - 0.5 and parts < 2 * differ + 2:
            parts += max(1, parts // 50)
        found.append((least, differ, parts))
        least = most + 1
    return found


def part_keys(found: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Keys of a set: any two similar sets have one in common, whichever shingles ``frequent`` has.

    Of ``parts`` parts at least ``parts - differ`` hold the same elements in both sets.  If
    one of the sets has fewer empty parts than that, a common part with elements is among
    them.  A set with more also takes another dealing, and so on until one suits it; the two
    sets share each dealing up to the first that suits either.
    """
    classes = size_classes(percent)
    own = next(i for i in range(len(classes)) if i + 1 == len(classes) or classes[i + 1][0] > len(found))
    keys = []
    rare = found[~is_in(found, frequent)]
    for number in (own, own + 1):
        least, differ, parts = classes[number]
        if 100 * len(found) < percent * least:
            continue
        for dealing in range(64):
            held = rare if dealing < RARE_DEALINGS else found
            if not len(held):
                continue
            spread = mix(held + np.uint64(dealing))
            part = ((spread >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            sums = np.zeros(parts, np.uint64)
            filled = np.bincount(part.astype(np.int64), minlength=parts) > 0
            order = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.diff(part[order], prepend=np.uint64(parts)))
            sums[filled] = np.add.reduceat(mix(held[order]), starts)
            name = np.uint64(number * 64 + dealing) << np.uint64(40)
            keys.append(mix(sums[filled] + mix(np.flatnonzero(filled).astype(np.uint64) + name)))
            if parts - filled.sum() < parts - differ:
                break
        else:
            raise ValueError("no dealing suits a set")
    return np.concatenate(keys)


def is_in(found: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(found), bool)
    at = np.searchsorted(sorted_values, found)
    return sorted_values[np.minimum(at, len(sorted_values) - 1)] == found


def sketch(found: np.ndarray) -> bytes:
    """For each hash value of SKETCH_BITS, whether an odd number of the elements have it.

    Two sets differ in at least as many elements as their sketches have different bits.
    """
    odd = np.bincount((found & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def sketch_links(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of rows whose chains connect all sets that may be similar by their sketches."""
    left = np.arange(len(sizes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            differ = np.bitwise_count(sketches[left] ^ sketches[one]).sum(1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (sizes[left] + sizes[one])
            yield from ((one, other) for other in left[near])
            reached.extend(left[near])
            left = left[~near]


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles of most sets, ascending: at most MAX_FREQUENT of those that FREQUENT_SETS
    different sets of some batch have."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", FREQUENT_BATCH_BYTES)):
            sets = {digest(found): found for small in slices(part, "text", SLICE_BYTES) for found in shingle_sets(small.column("text"))}
            values, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
            often = counts >= FREQUENT_SETS
            yield pa.record_batch([values[often].view(np.int64), counts[often]], ["shingle", "sets"])

    counted = docs.select("text").mapInArrow(count, "shingle long, sets long").groupBy("shingle").agg(F.sum("sets").alias("sets"))
    most = counted.orderBy(F.desc("sets"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow()
    return np.sort(most.column("shingle").to_numpy().view(np.uint64))


def shingle_table(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """For rows ``id``, ``text``: one frame with their set's size, digest (``a``, ``b``)
    and sketch, and one with ``key`` and ``a`` for each part of each set."""
    id_type = docs.schema["id"].dataType.simpleString()
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            sets = list(shingle_sets(part.column("text")))
            a, b = zip(*map(digest, sets))
            yield pa.record_batch([part.column("id"), pa.array(map(len, sets), pa.int64()), a, b, pa.array(map(sketch, sets), pa.binary())], ["id", "n", "a", "b", "sketch"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            sets = [found for found in shingle_sets(part.column("text")) if len(found)]
            if sets:
                keys = [part_keys(found, percent, frequent.value) for found in sets]
                names = np.repeat([digest(found)[0] for found in sets], [len(k) for k in keys])
                yield pa.record_batch([np.concatenate(keys).view(np.int64), names], ["key", "a"])

    return docs.mapInArrow(describe, f"id {id_type}, n long, a long, b long, sketch binary"), docs.mapInArrow(deal, "key long, a long")


def blocks_of(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``block`` for every set that may be similar to another one, by a common part
    and the sketches in ``sets`` (``a``, ``n``, ``sketch``)."""
    spark, path = keys.sparkSession, scratch_path(keys.sparkSession, "common-parts")
    # Looking one row back needs no memory for the rows of a key, however many there are.
    before = F.lag("a").over(Window.partitionBy("key").orderBy("a"))
    keys.select("key", "a", before.alias("b")).filter("a != b").write.parquet(path)
    beside = spark.read.parquet(path)
    # Copies have many parts in common; one of those that the same sets have will do.
    holders = beside.select("key", F.explode(F.array("a", "b")).alias("a")).distinct()
    names = holders.groupBy("key").agg(
        F.count("*").alias("holders"), *(F.bit_xor(F.xxhash64("a", F.lit(i))).alias(f"name{i}") for i in range(2)))
    group = ["holders", "name0", "name1"]
    small = holders.join(names.filter(F.col("holders") <= BLOCK_SETS), "key").select(*group, "a").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = (rows if held is None else pa.concat_tables([held, rows])).combine_chunks()
            ends = group_ends(held)
            # More rows of the last group may follow.
            if len(ends) > 1:
                yield links_of(held, ends[:-1])
                held = held.slice(ends[-2])
        if held is not None and len(held):
            yield links_of(held, group_ends(held))

    def group_ends(rows: pa.Table) -> np.ndarray:
        columns = [rows.column(name).to_numpy() for name in group]
        return np.append(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1, len(rows))

    def links_of(rows: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        rows = rows.slice(0, ends[-1])
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(rows), -1)
        sizes, names = rows.column("n").to_numpy(), rows.column("a").to_numpy()
        found = [(start + x, start + y) for start, end in zip([0, *ends], ends)
                 for x, y in sketch_links(sketches[start:end], sizes[start:end], percent)]
        x, y = np.array(found, np.int64).reshape(-1, 2).T
        return pa.record_batch([names[x], names[y]], ["a", "b"])

    # All rows of a group are in one task, one after the other.
    sketched = small.join(sets, "a").select(*group, "a", "n", "sketch").repartition(*group).sortWithinPartitions(*group)
    links = sketched.mapInArrow(compare, "a long, b long")
    # Parts that very many sets have connect them all.
    links = links.union(beside.join(names.filter(F.col("holders") > BLOCK_SETS), "key").select("a", "b"))
    return connected_components(links).withColumnsRenamed({"node": "a", "root": "block"})


def join_blocks(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the representatives in ``members``: ``id``, ``n``, the digest
    (``a``, ``b``) and the ``block``."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "blocks")
    # Cut large blocks by size: the cut of a set follows from how many smaller ones there are.
    by_size = Window.partitionBy("block").orderBy("n", "a", "b")
    members = members.withColumn("cut", F.floor((F.row_number().over(by_size) - 1) / BLOCK_SETS))
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    cuts = members.groupBy("block", "cut").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("sets"))
    other = cuts.select("block", F.col("cut").alias("other"), F.col("least").alias("other_least"), F.col("sets").alias("others"))
    pairs = cuts.join(other, "block").filter(
        ((F.col("cut") == F.col("other")) & (F.col("sets") > 1))
        | ((F.col("cut") < F.col("other")) & (100 * F.col("most") >= percent * F.col("other_least")))
    )
    sides = pairs.select("block", "cut", F.struct("cut", "other").alias("pair")).union(
        pairs.filter("cut != other").select("block", "other", F.struct("cut", "other")))
    members = members.drop("n").join(sides.groupBy("block", "cut").agg(F.collect_list("pair").alias("pairs")), ["block", "cut"])
    if spark.read.parquet(f"{path}/members").count() <= BROADCAST_ROWS:
        members = F.broadcast(members)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            sets = list(shingle_sets(part.column("text")))
            right = [i for i, (found, a, b) in enumerate(zip(sets, *(part.column(c).to_pylist() for c in "ab"))) if digest(found) == (a, b)]
            kept = part.select(["block", "pairs", "a", "b"]).take(pa.array(right, pa.int64()))
            yield kept.append_column("found", pa.array([sets[i].tobytes() for i in right], pa.binary()))

    def link(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(found, np.uint64) for found in table.column("found").to_pylist()]
        roots = linked_groups(sets, percent)
        return pa.table([table.column("name"), table.column("name").take(pa.array(roots, pa.int64()))], ["a", "b"])

    texts = docs.join(members, docs["id"].eqNullSafe(members["id"])).select("block", "pairs", "a", "b", "text")
    sets = texts.mapInArrow(read, "block long, pairs array<struct<cut:long,other:long>>, a long, b long, found binary")
    named = sets.select("block", F.explode("pairs").alias("pair"), F.struct("a", "b").alias("name"), "found")
    links = named.groupBy("block", "pair").applyInArrow(link, "a struct<a:long,b:long>, b struct<a:long,b:long>")
    return links.filter("a != b")


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, and ``component_id``, the smallest id of its group.

    Two documents are linked when their sets of five-word shingles have ``percent`` of their
    union in common; links form groups.  Words are parted by ASCII white space and compared
    without the case of ASCII letters.  A shorter text is a single shingle; one without words
    is alone.  Rows with equal ids stay separate rows.  A null id is never a group's smallest,
    unless it has no other.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows, keys = shingle_table(docs, percent)
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    distinct = rows.filter("n > 0").groupBy("a", "b", "n").agg(F.min("id").alias("id"))
    sets = rows.filter("n > 0").select("a", "n", "sketch").distinct()
    links = join_blocks(docs, distinct.join(blocks_of(keys, sets, percent), "a"), percent)
    groups = connected_components(links)
    named = distinct.withColumn("node", F.struct("a", "b")).join(groups, "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    found = named.join(least, "root").select("a", "b", "component_id")
    return rows.join(found, ["a", "b"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def first_of_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of ``docs``, with its columns: the one with the smallest id, or one
    of those if several rows have it.  Rows without an id come last."""
    docs = number_rows(docs)
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col("__row").alias("row"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), F.col(text_col).alias("text")), percent, "key", "text")
    others = groups.filter("key.row != component_id.row").select(F.col("key.row").alias("__row"))
    return docs.join(others, "__row", "left_anti").drop("__row")
