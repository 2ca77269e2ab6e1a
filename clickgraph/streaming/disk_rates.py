"""Streaming disk rates from cumulative sector counters, with per-device state.

Counter samples arrive in ``received_at`` order.  For every (run, disk) the job keeps
the last accepted sample in streaming state, which survives micro-batch boundaries
and restarts (it is stored with the query's checkpoint).  A sample is accepted only
if it is newer than that last sample; re-delivered copies and stragglers are dropped.
Rates follow the disk sampler's rule (see ``rates_from_previous``): 0 for a device's
first sample, difference × 512 divided by the nominal 3 s interval (truncating),
null for both rates after a counter reset, null where a counter is missing.

One device's samples of a micro-batch are held in memory together, so a backlog is read
in micro-batches of a limited number of files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickgraph.operators.telemetry import NOMINAL_INTERVAL_S, SECTOR_BYTES
from clickgraph.schemas import DISK_COUNTERS_SCHEMA

OUTPUT_SCHEMA = "run_name string, disk string, time_s long, read_bps long, write_bps long"
STATE_SCHEMA = "last_time_s long, last_read long, last_write long"


COUNTERS = ["time_s", "read_sectors", "write_sectors"]


def advance_counters(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, interval: int = NOMINAL_INTERVAL_S
) -> Iterator[pd.DataFrame]:
    """Consume one device's new samples in arrival order and emit their rates."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "time_s"], kind="stable")
    samples = rows[COUNTERS].astype("Int64")
    known = state.exists
    if known:  # the last accepted sample goes first
        samples = pd.concat([pd.DataFrame([state.get], columns=COUNTERS).astype("Int64"), samples])
    samples = samples.reset_index(drop=True)
    newest = samples["time_s"].cummax().shift()
    samples = samples[(samples["time_s"] > newest).fillna(True)]
    state.update(tuple(None if pd.isna(v) else int(v) for v in samples.iloc[-1]))

    sectors = samples[COUNTERS[1:]]
    change = sectors - sectors.shift()
    reset = (change < 0).fillna(False).any(axis=1)
    rates = (change * SECTOR_BYTES // interval).mask(reset)
    rates.iloc[0] = 0
    out = pd.DataFrame({
        "run_name": key[0], "disk": key[1], "time_s": samples["time_s"],
        "read_bps": rates["read_sectors"], "write_bps": rates["write_sectors"],
    })
    yield out.iloc[1:] if known else out


def disk_rate_stream(stream: DataFrame) -> DataFrame:
    """Rates for a stream of counter rows: ``run_name, disk, ts, read_bps, write_bps``."""
    rates = stream.groupBy("run_name", "disk").applyInPandasWithState(
        advance_counters, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return rates.select(
        "run_name", "disk", F.timestamp_seconds(F.col("time_s")).alias("ts"), "read_bps", "write_bps"
    )


def start_disk_rate_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 100,
    available_now: bool = True,
    interval: str = "3 seconds",
) -> StreamingQuery:
    reader = spark.readStream.schema(DISK_COUNTERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rates = disk_rate_stream(reader.parquet(source_dir))
    writer = rates.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(output_dir)
