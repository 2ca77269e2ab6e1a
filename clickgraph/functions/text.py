"""Column expressions for titles, dump lines and click counts.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A click count must be a plain unsigned decimal: digits, an optional fraction and an
# optional exponent ("12", "12.0", "1e3").  Signs, thousands separators, "NaN" and
# "inf" are refused.
PLAIN_COUNT_PATTERN = r"^[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Leading and trailing spaces, carriage returns and newlines around a dump line; tabs
# are field separators and are kept.
LINE_EDGE_PATTERN = r"^[ \r\n]+|[ \r\n]+$"

# Dump file names look like clickstream-<lang>wiki-<yyyy>-<mm>-<piece>.tsv
DUMP_FILE_PATTERN = r"clickstream-(.+?)wiki-([0-9]{4})-([0-9]{2})"


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters (only U+0020, not tabs)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def strip_line(col: Column | str) -> Column:
    """Remove spaces, carriage returns and newlines around a raw dump line."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, LINE_EDGE_PATTERN, "")


def parse_count(text: Column) -> Column:
    """The count text as a finite non-negative double, or null when it is not one."""
    t = F.trim(text)
    value = t.try_cast("double")
    ok = t.rlike(PLAIN_COUNT_PATTERN) & value.isNotNull() & ~F.isnan(value)
    ok = ok & (value < F.lit(float("inf")))
    return F.when(ok, value)


def dump_lang(file_name: Column) -> Column:
    """Wiki language code of a dump file name, e.g. 'zh' for clickstream-zhwiki-...."""
    return F.regexp_extract(file_name, DUMP_FILE_PATTERN, 1)


def dump_period(file_name: Column) -> Column:
    """Month of a dump file name as yyyymm."""
    year = F.regexp_extract(file_name, DUMP_FILE_PATTERN, 2).try_cast("int")
    month = F.regexp_extract(file_name, DUMP_FILE_PATTERN, 3).try_cast("int")
    return (year * 100 + month).cast("int")


def fixed_decimals(value: Column, digits: int) -> Column:
    """A number printed with exactly ``digits`` decimals and no thousands separators."""
    return F.format_string(f"%.{digits}f", value)
