"""Declared schemas.  Nothing in this package infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# The four tab-separated fields of a clickstream dump line, in order.  The dump's
# header calls the last field "count"; it is exposed as ``clicks``.
DUMP_FIELDS = ("prev_page", "curr_page", "link_type", "clicks")
HEADER_COUNT_FIELD = "count"

CLICKSTREAM_SCHEMA = T.StructType(
    [
        T.StructField("prev_page", T.StringType()),
        T.StructField("curr_page", T.StringType()),
        T.StructField("link_type", T.StringType()),
        T.StructField("clicks", T.DoubleType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("lang", T.StringType()),
    ]
)

DUMP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

LINK_STRUCT = T.StructType(
    [T.StructField("dst", T.StringType()), T.StructField("weight", T.DoubleType())]
)

# Container sampler CSV: TIME,CONTAINER,CPU%,MEM USAGE/LIMIT,MEM %
CONTAINER_CSV_SCHEMA = T.StructType(
    [
        T.StructField("time_s", T.LongType()),
        T.StructField("container", T.StringType()),
        T.StructField("cpu_perc", T.StringType()),
        T.StructField("mem_usage", T.StringType()),
        T.StructField("mem_perc", T.StringType()),
    ]
)

CONTAINER_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("time_s", T.LongType()),
        T.StructField("container", T.StringType()),
        T.StructField("cpu_perc", T.StringType()),
        T.StructField("mem_usage", T.StringType()),
        T.StructField("mem_perc", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CONTAINER_STATS_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("container", T.StringType()),
        T.StructField("cpu_pct", T.DoubleType()),
        T.StructField("mem_bytes", T.LongType()),
        T.StructField("mem_limit_bytes", T.LongType()),
        T.StructField("mem_pct", T.DoubleType()),
    ]
)

# Disk sampler CSV: TIME,DISK,READ(B/s),WRITE(B/s)
DISK_CSV_SCHEMA = T.StructType(
    [
        T.StructField("time_s", T.LongType()),
        T.StructField("disk", T.StringType()),
        T.StructField("read_bps", T.LongType()),
        T.StructField("write_bps", T.LongType()),
    ]
)

DISK_COUNTERS_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("time_s", T.LongType()),
        T.StructField("disk", T.StringType()),
        T.StructField("read_sectors", T.LongType()),
        T.StructField("write_sectors", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PAGE_VIEWS_SCHEMA = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("referrer_kind", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
