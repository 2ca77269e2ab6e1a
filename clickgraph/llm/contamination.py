"""Find the words of documents that repeat passages of benchmark items.

An item is cut into windows of consecutive words; a document is contaminated where it has
all words of a window in order.  This is a set join with a prefix filter:

1. Items are small, so their windows are cut into shingles of a few words, and every
   shingle is counted in all documents.
2. A window can only occur where its rarest shingle does, so that one is its prefix, and
   no other shingle is joined.  Windows with a shingle that no document has are dropped.
3. Where a document has the prefix, the window's place follows from the shingle's position
   in it.  It must lie inside the document, and all its words must be equal.

Documents are never shuffled: blocks of windows of a bounded size are sent to them.
Everything is a built-in expression.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgraph.session import number_rows, scratch_path

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SHINGLE = 3
#: Bytes of window text that are sent to every executor at once.
BLOCK_BYTES = 16 << 20


def split_words(text: Column) -> Column:
    """ASCII digits, lower-cased ASCII letters and other characters; null text has no words."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def count_words(text: Column) -> Column:
    """How many words ``split_words`` gives; letters need no lower-casing for that."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), ""))


def shingles(words: Column, size: int) -> Column:
    """All runs of ``size`` words, as structs w0, w1, ... in order of their positions."""
    count = F.greatest(F.size(words) - (size - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(words, i + 1, count).alias(f"w{i}") for i in range(size)))


def with_shingles(docs: DataFrame, size: int) -> DataFrame:
    """A row for each shingle: ``at`` is its position, and w0, w1, ... are its words."""
    exploded = docs.select("*", F.posexplode(shingles(F.col("words"), size)).alias("at", "shingle"))
    return exploded.select(*docs.columns, "at", *(F.col("shingle")[f"w{i}"].alias(f"w{i}") for i in range(size)))


def item_windows(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item`` and ``window``; an item with fewer words than a window is one itself."""
    words = items.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), split_words(F.col(text_col)).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    return words.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start"), F.lit(WINDOW)).alias("window")
    )


def rarest_shingles(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """The windows that may occur, each with its rarest shingle and that one's position."""
    words = [f"w{i}" for i in range(size)]
    cut = with_shingles(windows.withColumnRenamed("window", "words"), size)
    known = cut.select(*words).distinct()
    counts = with_shingles(docs.select("words"), size).select(*words).join(F.broadcast(known), words).groupBy(*words).count()
    rated = cut.join(counts, words, "left").groupBy("window_id").agg(
        F.min_by(F.struct("at", *words, "words"), F.struct(F.coalesce("count", F.lit(0)).alias("count"), "at")).alias("rarest"),
        F.min(F.coalesce("count", F.lit(0))).alias("count"),
    )
    return rated.filter("count > 0").select(
        "window_id", F.col("rarest.at").alias("offset"), F.col("rarest.words").alias("window"),
        *(F.col(f"rarest.{w}").alias(w) for w in words),
    )


def find_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Where windows occur, as ``doc``, ``start``, ``length`` (in words) and ``window_id``;
    and the ``item`` or items that each ``window_id`` belongs to."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "passages")
    item_windows(items, item_col, item_text_col).groupBy("window").agg(F.collect_set("item").alias("items")).select(
        F.monotonically_increasing_id().alias("window_id"), F.least(F.size("window"), F.lit(SHINGLE)).alias("size"), "*"
    ).write.parquet(f"{path}/windows")
    stored = spark.read.parquet(f"{path}/windows")
    texts = docs.select(F.col(id_col).alias("doc"), split_words(F.col(text_col)).alias("words"))
    found = []
    for size, total in stored.groupBy("size").agg(F.sum(F.octet_length(F.array_join("window", " ")))).collect():
        blocks = math.ceil(total / BLOCK_BYTES)
        for block in range(blocks):
            windows = stored.filter((F.col("size") == size) & (F.pmod(F.col("window_id"), F.lit(blocks)) == block))
            place = f"{path}/prefixes-{size}-{block}"
            rarest_shingles(texts, windows.select("window_id", "window"), size).write.parquet(place)
            start = F.col("at") - F.col("offset")
            found.append(
                with_shingles(texts, size)
                .join(F.broadcast(spark.read.parquet(place)), [f"w{i}" for i in range(size)])
                .filter((start >= 0) & (start + F.size("window") <= F.size("words")))
                .filter(F.slice("words", start + 1, F.size("window")) == F.col("window"))
                .select("doc", start.alias("start"), F.size("window").alias("length"), "window_id")
            )
    none = texts.limit(0).select("doc", *(F.lit(0).alias(c) for c in ("start", "length")), F.lit(0).cast("long").alias("window_id"))
    return reduce(DataFrame.union, found or [none]), stored.select("window_id", F.explode("items").alias("item"))


def covered_words(passages: Column) -> Column:
    """Words inside any of the (start, length) passages."""
    step = lambda s, p: F.struct(
        F.greatest(s["end"], p["start"] + p["length"]).alias("end"),
        (s["words"] + F.greatest(F.lit(0), p["start"] + p["length"] - F.greatest(s["end"], p["start"]))).alias("words"),
    )
    return F.aggregate(F.array_sort(passages), F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), step, lambda s: s["words"])


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Per document id: ``n_words``, ``n_hit`` (words inside passages of items) and
    ``items``, the sorted ids, as strings, of the items that they come from.

    Null texts have no words.  Rows with one id, or without an id, are taken together: the
    most words of any of them, and all their passages.  An item without an id is named ''.
    """
    passages, owners = find_passages(docs, items, id_col, text_col, item_col, item_text_col)
    path = scratch_path(docs.sparkSession, "found-passages")
    passages.write.parquet(path)
    passages = docs.sparkSession.read.parquet(path)
    hit = passages.select("doc", F.lit(None).cast("int").alias("n_words"), F.struct("start", "length").alias("passage"),
                          F.lit(None).cast("string").alias("item"))
    owned = passages.select("doc", "window_id").distinct().join(owners, "window_id").select("doc", "item").distinct().select(
        "doc", F.lit(None).cast("int"), F.lit(None).cast(hit.schema["passage"].dataType), "item")
    every = docs.select(F.col(id_col), count_words(F.col(text_col)),
                        F.lit(None).cast(hit.schema["passage"].dataType), F.lit(None).cast("string"))
    return hit.union(owned).union(every).groupBy("doc").agg(
        F.max("n_words").cast("long").alias("n_words"),
        covered_words(F.collect_set("passage")).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"),
    ).withColumnRenamed("doc", id_col)


def clean_documents(docs: DataFrame, items: DataFrame, text_col: str = "text", **item_cols: str) -> DataFrame:
    """The rows of ``docs`` without any passage of an item, with their columns, whatever ids they have."""
    docs = number_rows(docs)
    passages, _ = find_passages(docs, items, "__row", text_col, **item_cols)
    return docs.join(passages.select(F.col("doc").alias("__row")).distinct(), "__row", "left_anti").drop("__row")
