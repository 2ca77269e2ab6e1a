"""Column expressions for the resource samplers' text fields.

Container samples store CPU and memory as text ("1250.31%", "1.5GiB / 16GiB");
these expressions turn them into numbers, giving null for anything unreadable
(such as "--" for a stopped container).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_PATTERN = r"^\s*([0-9]+(\.[0-9]+)?)\s*%\s*$"
SIZE_PATTERN = r"^\s*([0-9]+(\.[0-9]+)?)\s*(B|KiB|MiB|GiB)\s*$"
USAGE_PATTERN = r"^([^/]*)/([^/]*)$"

# Byte multiples used by the container sampler's memory column.
UNIT_FACTORS = {"B": 1, "KiB": 1024, "MiB": 1024**2, "GiB": 1024**3}


def percent_value(text: Column) -> Column:
    """The number before '%', or null if the text is not a percentage."""
    ok = text.rlike(PERCENT_PATTERN)
    return F.when(ok, F.regexp_extract(text, PERCENT_PATTERN, 1).try_cast("double"))


def size_bytes(text: Column) -> Column:
    """A size such as '1.5GiB' in bytes, rounded half up; null if unreadable."""
    ok = text.rlike(SIZE_PATTERN)
    number = F.regexp_extract(text, SIZE_PATTERN, 1).try_cast("decimal(38,6)")
    unit = F.regexp_extract(text, SIZE_PATTERN, 3)
    factor = F.lit(None).cast("bigint")
    for name, mult in UNIT_FACTORS.items():
        factor = F.when(unit == name, F.lit(mult).cast("bigint")).otherwise(factor)
    # Decimal arithmetic keeps '1.968GiB' exact before rounding half up.
    return F.when(ok, F.round(number * factor, 0).try_cast("bigint"))


def usage_part(text: Column, index: int) -> Column:
    """Side ``index`` (1 = used, 2 = limit) of a 'used / limit' memory text."""
    return F.when(text.rlike(USAGE_PATTERN), F.regexp_extract(text, USAGE_PATTERN, index))


def run_from_file(file_name: Column, prefix: str, suffix: str = ".csv") -> Column:
    """The run name inside a sampler file name such as docker_stats_<run>.csv."""
    pattern = "^" + prefix.replace(".", r"\.") + "(.*)" + suffix.replace(".", r"\.") + "$"
    return F.regexp_extract(file_name, pattern, 1)
