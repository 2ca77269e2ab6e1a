"""Deriving the monthly clickstream from single page views.

Each view event (counted once per ``view_id``) becomes a (previous page, page) pair:
within a visitor's UTC calendar day, views are ordered by ``(ts, view_id)``; a view
that followed a link and has an earlier view that day takes that view's page as its
source, every other view gets a pseudo-source naming how the visitor arrived.  Pairs
are then counted per wiki and month.

One crawler can hold a large share of all views, so no window is keyed by visitor and
day alone: each day is cut into hourly chunks (see ``operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgraph.functions.text import strip_spaces
from clickgraph.operators.sequences import with_previous

CHUNK_SECONDS = 3600
SECONDS_PER_DAY = 86400

# How a view without a followed link is attributed: referrer kind -> (source, link type).
PSEUDO_SOURCES = {
    "search": ("other-search", "external"),
    "external": ("other-external", "external"),
    "empty": ("other-empty", "other"),
    "internal": ("other-internal", "other"),
    "link": ("other-internal", "other"),
}
UNKNOWN_SOURCE = ("other-other", "other")


def utc_period(ts: Column) -> Column:
    """yyyymm of a timestamp's UTC date, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def clean_views(views: DataFrame) -> DataFrame:
    """Views counted once per id, without empty pages, titles trimmed."""
    once = views.dropDuplicates(["view_id"])
    page = strip_spaces(F.col("page"))
    return once.where(page.isNotNull() & (page != "")).withColumn("page", page)


def with_previous_page(views: DataFrame) -> DataFrame:
    """Add ``prev_view_page``: the page of the visitor's previous view that UTC day."""
    secs = F.unix_seconds(F.col("ts"))
    by_day = views.withColumn("_day", F.floor(secs / SECONDS_PER_DAY))
    found = with_previous(by_day, ["user_id", "_day"], ["ts", "view_id"], F.floor(secs / CHUNK_SECONDS), ["page"])
    return found.select(*views.columns, F.col("prev_page").alias("prev_view_page"))


def followed_link() -> Column:
    """Whether a view followed a link from the visitor's previous view that day."""
    return F.coalesce(F.col("referrer_kind") == "link", F.lit(False)) & F.col("prev_view_page").isNotNull()


def view_pairs(views_with_prev: DataFrame, *extra: str) -> DataFrame:
    """Each view as a clickstream row (before counting), plus any ``extra`` columns."""
    kind = F.col("referrer_kind")
    followed = followed_link()
    source = F.lit(UNKNOWN_SOURCE[0])
    link_type = F.lit(UNKNOWN_SOURCE[1])
    for name, (pseudo, ltype) in PSEUDO_SOURCES.items():
        source = F.when(kind == name, F.lit(pseudo)).otherwise(source)
        link_type = F.when(kind == name, F.lit(ltype)).otherwise(link_type)
    return views_with_prev.select(
        *extra,
        "lang",
        utc_period(F.col("ts")).alias("period"),
        F.when(followed, F.col("prev_view_page")).otherwise(source).alias("prev_page"),
        F.col("page").alias("curr_page"),
        F.when(followed, F.lit("link")).otherwise(link_type).alias("link_type"),
    )


def count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("lang", "period", "prev_page", "curr_page", "link_type").agg(
        F.count(F.lit(1)).cast("double").alias("clicks")
    )


def views_to_clickstream(views: DataFrame) -> DataFrame:
    """Monthly counted clickstream pairs: ``lang, period, prev_page, curr_page, link_type, clicks``."""
    return count_pairs(view_pairs(with_previous_page(clean_views(views))))


def navigation_trails(views: DataFrame) -> DataFrame:
    """The pages each visitor went through by following links, one row per trail.

    A view that followed a link continues the trail of the visitor's previous view that
    UTC day; any other view starts one.  A view finds its trail's first view as the
    latest start up to it: in its own hourly chunk, else in an earlier chunk of the day.
    """
    secs = F.unix_seconds(F.col("ts"))
    series = ["user_id", "_day"]
    place = F.struct("ts", "view_id")
    marked = (
        with_previous_page(clean_views(views))
        .withColumn("_day", F.floor(secs / SECONDS_PER_DAY))
        .withColumn("_chunk", F.floor(secs / CHUNK_SECONDS))
        .withColumn("_start", F.when(~followed_link(), place))
    )
    so_far = Window.partitionBy(*series, "_chunk").orderBy("ts", "view_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*series).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(*series, "_chunk").agg(F.max("_start").alias("_last")).select(
        *series, "_chunk", F.max("_last").over(earlier).alias("_carry")
    )
    trails = (
        marked.withColumn("_own", F.max("_start").over(so_far))
        .join(carried, [*series, "_chunk"])
        .withColumn("trail_id", F.coalesce("_own", "_carry")["view_id"])
    )
    return trails.groupBy("trail_id", "user_id").agg(
        F.min_by("lang", place).alias("lang"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.transform(F.sort_array(F.collect_list(F.struct("ts", "view_id", "page"))), lambda v: v["page"]).alias("pages"),
    )
