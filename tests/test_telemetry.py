"""Disk rates from counters, in batch and as a stream across a restart."""

from __future__ import annotations

import datetime as dt

import pytest

from clickgraph.operators import telemetry
from clickgraph.streaming import disk_rates

SCHEMA = "run_name string, time_s long, disk string, read_sectors long, write_sectors long, received_at timestamp"
T0 = 1_700_000_000


def counters(spark, rows):
    return spark.createDataFrame(
        [("r1", T0 + s, "sdc", rd, wr, dt.datetime.fromtimestamp(T0 + s + lag, dt.timezone.utc).replace(tzinfo=None))
         for s, rd, wr, lag in rows],
        SCHEMA,
    )


def rates(df):
    return [(r["read_bps"], r["write_bps"]) for r in df.orderBy("ts").collect()]


def test_counter_rates_example(spark):
    df = counters(spark, [(0, 100, 1000, 0), (3, 100, 1008, 0), (7, 106, 1040, 0), (10, 0, 0, 0)])
    assert rates(telemetry.counter_rates(df)) == [(0, 0), (0, 1365), (1024, 5461), (None, None)]


def test_null_counter_gives_null_rate(spark):
    df = counters(spark, [(0, 100, 1000, 0), (3, None, 1003, 0), (6, 103, 1006, 0)])
    assert rates(telemetry.counter_rates(df)) == [(0, 0), (None, 512), (None, 512)]


def test_stream_equals_batch_across_restart(spark, tmp_path):
    rows = [(s * 3, 100 + s * 7, 1000 + s * 11, 0) for s in range(12)]
    rows[5] = (15, 10, 1000 + 5 * 11, 0)  # a counter reset
    df = counters(spark, rows)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    df.where("time_s < %d" % (T0 + 18)).coalesce(1).write.parquet(landing)
    disk_rates.start_disk_rate_stream(spark, landing, out, ck).awaitTermination()
    # The stream stops; more files land, including a re-delivered copy and a straggler.
    df.where("time_s >= %d" % (T0 + 18)).coalesce(1).write.mode("append").parquet(landing)
    counters(spark, [(6, 114, 1022, 500), (1, 1, 1, 900)]).coalesce(1).write.mode("append").parquet(landing)
    disk_rates.start_disk_rate_stream(spark, landing, out, ck).awaitTermination()
    streamed = rates(spark.read.parquet(out))
    assert streamed == rates(telemetry.counter_rates(df))
