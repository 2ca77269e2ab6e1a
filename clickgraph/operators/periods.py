"""Choosing and merging monthly clickstream batches (periods are yyyymm integers)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_PERIOD = 202304
LAST_PERIOD = 202411
# Month counts of the data-size experiment.
MONTH_WINDOWS = (6, 9, 12, 15, 18)


def add_months(period: int, months: int) -> int:
    """The yyyymm period ``months`` months after ``period`` (negative goes back)."""
    year, month = divmod(period, 100)
    index = year * 12 + (month - 1) + months
    return (index // 12) * 100 + index % 12 + 1


def window_last_period(months: int, first: int = FIRST_PERIOD) -> int:
    """Last period of a window of ``months`` consecutive months starting at ``first``."""
    return add_months(first, months - 1)


def select_periods(records: DataFrame, first: int, last: int) -> DataFrame:
    """Rows with ``first <= period <= last``; a partition filter on period-partitioned data."""
    return records.where(F.col("period").between(first, last))


def merge_periods(valid: DataFrame, first: int = FIRST_PERIOD, last: int = LAST_PERIOD) -> DataFrame:
    """Merge monthly batches: one row per (prev_page, curr_page, link_type).

    ``clicks`` sums every row of the group, repeats included; ``months`` counts the
    periods in which the group occurs.  A null link type forms its own group.
    """
    return (
        select_periods(valid, first, last)
        .groupBy("prev_page", "curr_page", "link_type")
        .agg(F.sum("clicks").alias("clicks"), F.count_distinct("period").alias("months"))
    )


def in_window(months: int, first: int = FIRST_PERIOD) -> Column:
    """Whether a row's period is among the first ``months`` months."""
    return F.col("period").between(first, window_last_period(months, first))
