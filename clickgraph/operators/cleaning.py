"""Validation and cleaning of clickstream records.

A record is *valid* when its click count is a non-negative, non-NaN number and both
titles are non-empty after removing surrounding spaces; valid records carry trimmed
titles.  Cleaning then removes, in one fused filter:

* traffic from outside the site (``link_type = 'external'``);
* the pseudo-sources ``other-empty`` and ``other-internal``;
* targets that are system pages (titles starting ``Help:`` or ``File:``);
* self-loops.

Titles are compared exactly after the trim: letter case and Unicode composition
matter.  Repeated rows and repeated pairs stay separate rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgraph.functions.text import strip_spaces

EXTERNAL_LINK_TYPE = "external"
# Pseudo-sources that do not name a real referring page.
INVALID_SOURCES = ("other-empty", "other-internal")
# Title prefixes of system pages that are not articles.
SYSTEM_PREFIXES = ("Help:", "File:")
RECORD_COLUMNS = ("prev_page", "curr_page", "link_type", "clicks", "period", "lang")


@dataclass(frozen=True)
class CleaningRules:
    """Which cleaning rules to apply; the defaults are the standard cleaning."""

    drop_external: bool = True
    invalid_sources: tuple[str, ...] = INVALID_SOURCES
    system_prefixes: tuple[str, ...] = SYSTEM_PREFIXES
    drop_self_loops: bool = True


def is_external(link_type: Column) -> Column:
    """True for 'external' traffic; false (never null) otherwise."""
    return link_type.eqNullSafe(F.lit(EXTERNAL_LINK_TYPE))


def is_invalid_source(prev_page: Column, names: tuple[str, ...] = INVALID_SOURCES) -> Column:
    return F.coalesce(strip_spaces(prev_page).isin(*names), F.lit(False))


def is_system_target(curr_page: Column, prefixes: tuple[str, ...] = SYSTEM_PREFIXES) -> Column:
    title = strip_spaces(curr_page)
    test = F.lit(False)
    for prefix in prefixes:
        test = test | title.startswith(prefix)
    return F.coalesce(test, F.lit(False))


def is_self_loop(prev_page: Column, curr_page: Column) -> Column:
    return F.coalesce(strip_spaces(prev_page) == strip_spaces(curr_page), F.lit(False))


def drop_external(records: DataFrame) -> DataFrame:
    """Rows whose link type is not exactly 'external' (null link types are kept)."""
    return records.where(~is_external(F.col("link_type")))


def drop_invalid_sources(records: DataFrame, names: tuple[str, ...] = INVALID_SOURCES) -> DataFrame:
    """Rows whose trimmed source is not one of the invalid pseudo-sources."""
    return records.where(~is_invalid_source(F.col("prev_page"), names))


def drop_system_targets(records: DataFrame, prefixes: tuple[str, ...] = SYSTEM_PREFIXES) -> DataFrame:
    """Rows whose trimmed target does not start with a system-page prefix."""
    return records.where(~is_system_target(F.col("curr_page"), prefixes))


def drop_self_loops(records: DataFrame) -> DataFrame:
    """Rows whose trimmed source and target differ (null targets are kept)."""
    return records.where(~is_self_loop(F.col("prev_page"), F.col("curr_page")))


def valid_condition(df: DataFrame | None = None) -> Column:
    clicks = F.col("clicks")
    prev_t, curr_t = strip_spaces(F.col("prev_page")), strip_spaces(F.col("curr_page"))
    return (
        clicks.isNotNull()
        & ~F.isnan(clicks)
        & (clicks >= 0)
        & prev_t.isNotNull()
        & (prev_t != "")
        & curr_t.isNotNull()
        & (curr_t != "")
    )


def valid_rows(records: DataFrame, lang: str | None = None) -> DataFrame:
    """Valid records with trimmed titles, for one wiki or (``lang=None``) all of them."""
    df = records if lang is None else records.where(F.col("lang") == lang)
    rest = [c for c in df.columns if c not in ("prev_page", "curr_page")]
    return df.where(valid_condition()).select(
        strip_spaces(F.col("prev_page")).alias("prev_page"),
        strip_spaces(F.col("curr_page")).alias("curr_page"),
        *rest,
    )


def rule_condition(rules: CleaningRules = CleaningRules()) -> Column:
    """True for valid rows that survive every enabled cleaning rule."""
    keep = F.lit(True)
    if rules.drop_external:
        keep = keep & ~is_external(F.col("link_type"))
    if rules.invalid_sources:
        keep = keep & ~is_invalid_source(F.col("prev_page"), rules.invalid_sources)
    if rules.system_prefixes:
        keep = keep & ~is_system_target(F.col("curr_page"), rules.system_prefixes)
    if rules.drop_self_loops:
        keep = keep & ~is_self_loop(F.col("prev_page"), F.col("curr_page"))
    return keep


def clean_clickstream(
    records: DataFrame, lang: str | None = "zh", rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Valid, cleaned records of one wiki (all wikis for ``lang=None``): the edge rows."""
    return valid_rows(records, lang).where(rule_condition(rules))


def to_edges(clean: DataFrame, *extra: str) -> DataFrame:
    """Cleaned records as ``(src, dst, weight)`` edges, plus any ``extra`` columns."""
    return clean.select(
        *extra,
        F.col("prev_page").alias("src"),
        F.col("curr_page").alias("dst"),
        F.col("clicks").alias("weight"),
    )


def cleaning_rule_counts(records: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Per wiki: raw rows, invalid rows, rows matching each rule, and kept rows.

    One pass with conditional counts; the rules overlap, so a row can count under
    several of them.
    """
    valid = valid_condition()
    prev_t, curr_t = F.col("prev_page"), F.col("curr_page")
    return records.groupBy("lang").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~valid).alias("invalid_rows"),
        F.count_if(valid & is_external(F.col("link_type"))).alias("external_rows"),
        F.count_if(valid & is_invalid_source(prev_t, rules.invalid_sources)).alias("invalid_source_rows"),
        F.count_if(valid & is_system_target(curr_t, rules.system_prefixes)).alias("system_target_rows"),
        F.count_if(valid & is_self_loop(prev_t, curr_t)).alias("self_loop_rows"),
        F.count_if(valid & rule_condition(rules)).alias("kept_rows"),
    )
