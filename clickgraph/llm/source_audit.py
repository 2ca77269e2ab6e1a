"""Measure how the wording of each source differs from the other sources of its language.

A source's terms are a sparse row of a matrix of sources and terms.  Comparing all sources
is a product of that matrix with its transpose, computed row by row (Gustavson's method): a
source follows each of its terms through the term-major index to the sources that share it,
and adds what the two differ there to a dense accumulator with one cell for each source.  No
row for a term and two sources is ever written.

Terms that a source lacks count as well, as smoothing gives them a share.  They would fill
the matrix, so they are summed by their few distinct shares, and the index corrects the sum
where both sources have the term.

The index is dealt out in blocks of terms of a bounded size.  A block holds all that its
terms add to any pair, so a large language only has more blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickgraph.llm.units import slices
from clickgraph.session import scratch_path

#: Lower-cases ASCII letters and blanks all other ASCII characters.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 31_250, 32_000
#: Bytes of a block of the index, of a piece of text, and of text that a task counts at once;
#: terms that it counts at once; cells of an intermediate table.
BLOCK_BYTES, PIECE_BYTES, HELD_BYTES, HELD_TERMS, CELLS = 32 << 20, 1 << 20, 128 << 20, 250_000, 1 << 20
COUNTS = "lang string, source string, term string, n long, docs long"
PARTS = "lang string, source string, part string, item string, value long"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, piece by piece."""
    plain, start = text.translate(LETTERS), 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over the task."""
    held, seen, size = defaultdict(lambda: (Counter(), Counter())), 0, 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
            columns = [terms, pa.array(n.values(), pa.int64()), pa.array(map(docs.__getitem__, n), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), *columns], ["lang", "source", "term", "n", "docs"]
            )
        held.clear()

    for batch in batches:
        for part in slices(batch, "text"):
            groups = zip(part.column("lang").to_pylist(), part.column("source").to_pylist())
            for group, text in zip(groups, part.column("text").to_pylist()):
                n, docs = held[group]
                before, distinct = len(n), set()
                for terms in terms_of(text):
                    n.update(terms)
                    distinct.update(terms)
                docs.update(distinct)
                seen, size = seen + len(text), size + len(n) - before
                if seen > HELD_BYTES or size > HELD_TERMS:
                    yield from counted()
                    seen = size = 0
    yield from counted()


def scaled(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * count / total)``, exact below 2 * 10**14."""
    whole, rest = np.divmod(count * SCALE[0], total)
    return 1 + whole * SCALE[1] + rest * SCALE[1] // total


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def against_zeros(shares: np.ndarray, zero: int, zeros: np.ndarray) -> np.ndarray:
    """What terms of these shares add against sources that lack them, beyond what they
    would add if the source lacked them too."""
    distinct, times = np.unique(shares, return_counts=True)
    total, step = -len(shares) * divergence(zero, zeros), max(CELLS // len(zeros), 1)
    for i in range(0, len(distinct), step):
        total += times[i:i + step] @ divergence(distinct[i:i + step, None], zeros)
    return total


def compare_block(groups: pa.Table, index: pa.Table) -> pa.Table:
    """What one block of terms adds to each pair of sources, and its terms that set a source
    apart from its language.

    The sum of both directions of a pair is the pair's value.
    """
    sources, totals = groups.column("source").combine_chunks(), groups.column("total").to_numpy()
    terms, postings = index.column("term").combine_chunks(), index.column("sources").combine_chunks()
    kept = groups.column("kept_terms")[0].as_py()
    names, counts = postings.flatten().flatten()
    peer, count = pc.index_in(names, value_set=sources).to_numpy().astype(np.int64), counts.to_numpy()
    sizes = postings.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    term = np.repeat(np.arange(len(terms)), sizes)
    smoothed = np.maximum(totals + 2 * kept, 1)
    zeros = scaled(np.full(len(sources), 2), smoothed)
    share = scaled(count + 2, smoothed[peer])
    in_lang = np.add.reduceat(count, starts) if len(terms) else count
    usual = scaled(in_lang + 2, np.int64(max(totals.sum() + 2 * kept, 1)))
    by_source = np.argsort(peer, kind="stable")
    ends = np.searchsorted(peer[by_source], np.arange(len(sources) + 1))
    out = []

    def add(row: int, part: str, items: pa.Array, values: np.ndarray) -> None:
        group = [pa.repeat(value, len(items)) for value in (groups.column("lang")[0], sources[row], pa.scalar(part))]
        out.append(pa.Table.from_arrays([*group, items, pa.array(values)], ["lang", "source", "part", "item", "value"]))

    for row in range(len(sources)):
        own = by_source[ends[row]:ends[row + 1]]
        sums = against_zeros(share[own], zeros[row], zeros)
        # Each shared term once: the other source's row leaves it out.
        sums[row + 1:] += len(terms) * divergence(zeros[row], zeros[row + 1:])
        step = max(CELLS // len(sources), 1)
        for i in range(0, len(own), step):
            mine = own[i:i + step]
            n = sizes[term[mine]]
            at = np.repeat(starts[term[mine]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            p = np.repeat(share[mine], n)[peer[at] > row]
            at = at[peer[at] > row]
            q, p0, q0 = share[at], zeros[row], zeros[peer[at]]
            both = divergence(p, q) - divergence(p, q0) - divergence(p0, q) + divergence(p0, q0)
            # Sums stay far below 2**53, so doubles hold them exactly.
            sums += np.bincount(peer[at], both, len(sources)).astype(np.int64)
        others = np.arange(len(sources)) != row
        add(row, "pair", sources.filter(pa.array(others)), sums[others])
        more = own[share[own] > usual[term[own]]]
        value = divergence(share[more], usual[term[more]])
        if len(value) > TOP_TERMS:
            top = value >= np.partition(value, -TOP_TERMS)[-TOP_TERMS]
            more, value = more[top], value[top]
        add(row, "term", terms.take(pa.array(term[more])), value)
    return pa.concat_tables(out)


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per language and source: its difference to each other source (``part`` is pair), and
    the TOP_TERMS terms that it uses more than its language does (term).

    Columns ``lang, source, part, item, value, rank``; ``item`` is the other source or the
    term.  A term is a run of ASCII letters and non-ASCII characters, in lower case where
    ASCII, found in at least MIN_DOCS documents of its language.  Nulls count as empty
    strings, repeated rows as documents of their own.  Sources without terms are compared
    too; where a language has no terms, all differences are 0.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "source-terms")
    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col))
    texts = docs.select(lang.alias("lang"), source.alias("source"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    (
        texts.mapInArrow(count_terms, COUNTS).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .filter(F.col("docs") >= MIN_DOCS).select("lang", "term", "sources").write.parquet(path)
    )
    index = spark.read.parquet(path)
    size = F.octet_length("term") + 32 * F.size("sources")
    langs = index.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.ceil(F.sum(size) / BLOCK_BYTES).alias("blocks"))
    totals = index.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    groups = (
        texts.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
        .fillna({"kept_terms": 0, "blocks": 1, "total": 0})
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    )
    dealt = index.join(langs.select("lang", "blocks"), "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    compared = groups.groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block")).applyInArrow(compare_block, PARTS)
    compared.write.parquet(f"{path}-compared")
    parts = spark.read.parquet(f"{path}-compared")
    pairs = (
        parts.filter("part = 'pair'").groupBy("lang", "part", F.array_sort(F.array("source", "item")).alias("pair"))
        .agg(F.sum("value").alias("value"))
        .select("lang", "part", "value", F.explode(F.array("pair", F.reverse("pair"))).alias("pair"))
        .select("lang", F.col("pair")[0].alias("source"), "part", F.col("pair")[1].alias("item"), "value")
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    found = pairs.unionByName(parts.filter("part = 'term'")).withColumn("rank", F.row_number().over(order))
    return found.filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
