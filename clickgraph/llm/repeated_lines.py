"""Drop lines that an earlier document holds already.

Every line becomes a small row: its hash, its document and its place.  The rows are dealt
out by ranges of the hash and sorted by document and place behind it, so that one pass over
the sorted rows meets the first occurrence of a line before all others.  What comes back for
a document is not text but a keep bitmap, compressed to the runs of lines that stay.

A line that makes up a large share of a corpus would fill one task.  A sketch over all rows
names such lines.  There are few of them, so their first documents are found by partial
minima and sent to all tasks, and their rows are never dealt out.

Everything is a built-in expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickgraph.session import scratch_path

BLANKS = " \t\n\x0b\x0c\r"
#: Shorter lines, such as brackets and dates, repeat by chance and always stay.
MIN_CHARS = 10
#: The frequent lines are sought in so many parts of the hashes, at most so many in each,
#: by sketches of so many counters.
PARTS, FREQUENT, COUNTERS = 16, 100, 4096


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without blanks around it and with lower-case ASCII letters."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def text_mark(text: Column) -> Column:
    """Tells apart documents that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def stored_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per line that may go: ``doc``, its place ``line``, and two hashes of its key."""
    path = scratch_path(docs.sparkSession, "lines")
    doc = F.struct(F.col(id_col).alias("id"), text_mark(F.col(text_col)).alias("mark")).alias("doc")
    docs.select(doc, F.posexplode(split_lines(F.col(text_col))).alias("line", "text")).select(
        "doc", "line", line_key(F.col("text")).alias("key")
    ).filter(F.char_length("key") >= MIN_CHARS).select(
        "doc", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def frequent_lines(lines: DataFrame) -> DataFrame:
    """The first document of each line that is a sizeable share of all: at most PARTS * FREQUENT."""
    found = lines.groupBy(F.pmod("h1", F.lit(PARTS))).agg(F.expr(f"approx_top_k(h1, {FREQUENT}, {COUNTERS})").alias("top"))
    hashes = found.select(F.explode("top.item").alias("h1")).distinct()
    return lines.join(F.broadcast(hashes), "h1").groupBy("h1", "h2").agg(F.min("doc").alias("first"))


def dropped_lines(lines: DataFrame) -> DataFrame:
    """``doc`` and ``line`` of every line that a smaller document has as well."""
    spark, path = lines.sparkSession, scratch_path(lines.sparkSession, "frequent-lines")
    frequent_lines(lines).write.parquet(path)
    frequent = F.broadcast(spark.read.parquet(path))
    order = Window.partitionBy("h1", "h2").orderBy("doc", "line")
    rare = lines.join(frequent, ["h1", "h2"], "left_anti").repartitionByRange("h1", "h2").withColumn("first", F.first("doc").over(order))
    return lines.join(frequent, ["h1", "h2"]).unionByName(rare).filter("doc != first").select("doc", "line")


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``text_mark``, ``n_lines`` and ``keep``.

    ``keep`` lists the runs of lines that stay as ``start`` (from 0) and ``length``.  Lines
    are equal if their ``line_key`` is; of at least MIN_CHARS characters, they stay only in
    the smallest document that has them, with all their occurrences there.

    Documents are ordered by id, those without one first.  Rows with one id and different
    texts are documents of their own, ordered by ``text_mark``; rows that repeat both id and
    text are one document with one bitmap.
    """
    every = docs.select(
        F.struct(F.col(id_col).alias("id"), text_mark(F.col(text_col)).alias("mark")).alias("doc"),
        F.lit(None).cast("int").alias("line"), F.size(split_lines(F.col(text_col))).alias("n_lines"),
    )
    dropped = dropped_lines(stored_lines(docs, id_col, text_col)).withColumn("n_lines", F.lit(None).cast("int"))
    marked = every.unionByName(dropped).groupBy("doc").agg(
        F.max("n_lines").alias("n_lines"), F.array_sort(F.collect_set("line")).alias("dropped")
    )
    gaps = F.zip_with(
        F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array("n_lines")),
        lambda before, behind: F.struct((before + 1).alias("start"), (behind - before - 1).alias("length")),
    )
    return marked.select(
        F.col("doc.id").alias(id_col), F.col("doc.mark").alias("text_mark"), "n_lines",
        F.filter(gaps, lambda run: run["length"] > 0).alias("keep"),
    )


def kept_text(text: Column, n_lines: Column, keep: Column) -> Column:
    """The lines of ``text`` in the runs of ``keep``, joined again."""
    lines = F.flatten(F.transform(keep, lambda run: F.slice(split_lines(text), run["start"] + 1, run["length"])))
    whole = (F.size(keep) == 1) & (keep[0]["length"] == n_lines)
    return F.when(whole, F.coalesce(text, F.lit(""))).otherwise(F.array_join(lines, "\n"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``doc`` (all its columns), ``n_lines``, ``n_dropped`` and
    ``kept``, its text without lines that ``keep_bitmaps`` drops."""
    bitmaps = keep_bitmaps(docs, id_col, text_col).select(F.col(id_col).alias("id"), "text_mark", "n_lines", "keep")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    text = F.col("doc")[text_col]
    joined = rows.join(bitmaps, F.col("doc")[id_col].eqNullSafe(F.col("id")) & (text_mark(text) == F.col("text_mark")))
    kept_lines = F.aggregate("keep", F.lit(0), lambda total, run: total + run["length"])
    return joined.select(
        "doc", F.col("n_lines").cast("long").alias("n_lines"), (F.col("n_lines") - kept_lines).cast("long").alias("n_dropped"),
        kept_text(text, F.col("n_lines"), F.col("keep")).alias("kept"),
    )
