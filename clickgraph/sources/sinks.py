"""Text outputs of the ranking jobs, written by the executors (nothing is collected).

* rank and links: ``page⇥rank⇥t1,t2,…`` with the rank to 4 decimals;
* sorted ranks: ``('page', rank)`` in descending rank order (quotes and backslashes in
  titles escaped), one file set whose part files follow the sort order;
* score and weighted links: ``page⇥score⇥dst:weight,…`` in page order, full precision.

Titles may contain commas and colons, so these files are for reading by people;
anything read back by a job is stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.functions.text import fixed_decimals
from clickgraph.operators.ranking import rank_order


def rank_links_lines(ranked: DataFrame, digits: int = 4) -> DataFrame:
    """``page⇥rank⇥links`` lines from ``(page, rank, links array<string>)``."""
    return ranked.select(
        F.concat_ws(
            "\t", F.col("page"), fixed_decimals(F.col("rank"), digits), F.array_join(F.col("links"), ",")
        ).alias("value")
    )


def write_rank_links(ranked: DataFrame, path: str, digits: int = 4) -> None:
    rank_links_lines(ranked, digits).write.mode("overwrite").text(path)


def quoted_title(col) -> F.Column:
    escaped = F.regexp_replace(F.regexp_replace(col, r"\\", r"\\\\"), "'", r"\\'")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def sorted_rank_lines(ranks: DataFrame) -> DataFrame:
    """``('page', rank)`` lines, in the order of ``ranking.sort_by_rank``."""
    line = F.concat(F.lit("("), quoted_title(F.col("page")), F.lit(", "), F.col("rank").cast("string"), F.lit(")"))
    return ranks.orderBy(rank_order(F.col("rank")).desc(), F.col("page").asc()).select(line.alias("value"))


def write_sorted_ranks(ranks: DataFrame, path: str) -> None:
    sorted_rank_lines(ranks).write.mode("overwrite").text(path)


def score_links_lines(scored: DataFrame) -> DataFrame:
    """``page⇥score⇥dst:weight,…`` lines in page order."""
    links = F.array_join(
        F.transform(F.col("links"), lambda l: F.concat(l["dst"], F.lit(":"), l["weight"].cast("string"))), ","
    )
    line = F.concat_ws("\t", F.col("page"), F.col("score").cast("string"), links)
    return scored.orderBy("page").select(line.alias("value"))


def write_score_links(scored: DataFrame, path: str) -> None:
    score_links_lines(scored).write.mode("overwrite").text(path)


def labelled_top_lines(top: DataFrame) -> DataFrame:
    """The ``label`` column of a labelled top-k table, in position order."""
    return top.orderBy("position").select(F.col("label").alias("value"))
