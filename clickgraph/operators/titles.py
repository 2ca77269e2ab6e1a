"""Finding page titles that the link graph treats as different pages but a reader would not.

Two stored titles are variants of each other when they agree after Unicode NFC
normalisation, removal of surrounding spaces and full case folding.  Spark has no
built-in NFC normalisation or full case folding, so the variant key is computed by a
small Arrow-batched pandas UDF, and only once per distinct title.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def variant_key_of(title: str | None) -> str | None:
    """NFC form, surrounding spaces removed, fully case-folded."""
    if title is None:
        return None
    return unicodedata.normalize("NFC", title).strip(" ").casefold()


@F.pandas_udf(StringType())
def variant_key(titles: pd.Series) -> pd.Series:
    return titles.map(variant_key_of)


def title_variant_groups(records: DataFrame, lang: str = "zh") -> DataFrame:
    """Variant keys held by two or more distinct stored titles of one wiki.

    Columns: ``variant_key``, ``titles`` (the distinct stored titles, sorted by code
    point) and ``row_count`` (rows of the wiki in which any of them is the source or
    the target, each row counted once).
    """
    rows = records.where(F.col("lang") == lang).select("prev_page", "curr_page")
    titles = (
        rows.select(F.col("prev_page").alias("title"))
        .union(rows.select(F.col("curr_page").alias("title")))
        .where(F.col("title").isNotNull() & (F.col("title") != ""))
        .distinct()
    )
    keyed = titles.select("title", variant_key(F.col("title")).alias("variant_key"))
    groups = keyed.groupBy("variant_key").agg(
        F.sort_array(F.collect_list("title")).alias("titles"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= 2)
    members = keyed.join(groups.select("variant_key"), "variant_key", "left_semi")
    # Rows are first merged per distinct (source, target) pair so that the joins
    # below see each pair once, whatever its number of copies.
    pairs = rows.groupBy("prev_page", "curr_page").agg(F.count(F.lit(1)).alias("copies"))
    src_m = members.select(F.col("title").alias("prev_page"), F.col("variant_key").alias("k_src"))
    dst_m = members.select(F.col("title").alias("curr_page"), F.col("variant_key").alias("k_dst"))
    tagged = pairs.join(src_m, "prev_page", "left").join(dst_m, "curr_page", "left")
    tagged = tagged.where(F.col("k_src").isNotNull() | F.col("k_dst").isNotNull())
    keys = F.array_distinct(F.filter(F.array("k_src", "k_dst"), lambda k: k.isNotNull()))
    counts = tagged.select(F.explode(keys).alias("variant_key"), "copies").groupBy("variant_key").agg(
        F.sum("copies").alias("row_count")
    )
    return groups.join(counts, "variant_key", "left").select(
        "variant_key", "titles", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
