"""Benchmark resource samples: typed loading, per-run profiles and disk rates.

Container samples come as the sampler writes them (CPU and memory as text); disk
samples either as rates or as cumulative sector counters.  Runs are named by the
sampler's file names (``docker_stats_<run>.csv``, ``disk_io_stats_<run>.csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgraph.functions.samples import percent_value, run_from_file, size_bytes, usage_part
from clickgraph.operators.sequences import with_previous

CONTAINER_PREFIX = "docker_stats_"
DISK_PREFIX = "disk_io_stats_"
SECTOR_BYTES = 512
# The disk sampler divides counter differences by its nominal polling interval.
NOMINAL_INTERVAL_S = 3
SERIES_CHUNK_S = 3600

CONTAINER_FIELDS = ["file_name", "time_s", "container", "cpu_perc", "mem_usage", "mem_perc"]
STATS_COLUMNS = ["run", "ts", "container", "cpu_pct", "mem_bytes", "mem_limit_bytes", "mem_pct"]


def parse_container_samples(samples: DataFrame, distinct: bool = True) -> DataFrame:
    """Each distinct sample with its typed values; ``readable`` tells whether all parse.

    With ``distinct=False`` the rows are typed as they come (a stream removes copies
    with its own watermark-bounded state).
    """
    rows = samples.dropDuplicates(CONTAINER_FIELDS) if distinct else samples
    usage = F.col("mem_usage")
    typed = rows.select(
        "file_name",
        "time_s",
        "container",
        "cpu_perc",
        "mem_usage",
        "mem_perc",
        run_from_file(F.col("file_name"), CONTAINER_PREFIX).alias("run"),
        (F.col("ts") if "ts" in rows.columns else F.timestamp_seconds(F.col("time_s"))).alias("ts"),
        percent_value(F.col("cpu_perc")).alias("cpu_pct"),
        size_bytes(usage_part(usage, 1)).alias("mem_bytes"),
        size_bytes(usage_part(usage, 2)).alias("mem_limit_bytes"),
        percent_value(F.col("mem_perc")).alias("mem_pct"),
    )
    readable = F.lit(True)
    for c in ["ts", "container", "cpu_pct", "mem_bytes", "mem_limit_bytes", "mem_pct"]:
        readable = readable & F.col(c).isNotNull()
    return typed.withColumn("readable", readable)


def container_stats(samples: DataFrame) -> DataFrame:
    """Typed container samples: readable rows only, one per distinct sample."""
    return parse_container_samples(samples).where(F.col("readable")).select(*STATS_COLUMNS)


def refused_container_samples(samples: DataFrame) -> DataFrame:
    """Distinct samples that could not be read, as they arrived."""
    return parse_container_samples(samples).where(~F.col("readable")).select(*CONTAINER_FIELDS)


def disk_stats(rates: DataFrame) -> DataFrame:
    """Typed disk rate samples: one row per distinct sample, values as given."""
    return rates.distinct().select(
        run_from_file(F.col("file_name"), DISK_PREFIX).alias("run"),
        F.timestamp_seconds(F.col("time_s")).alias("ts"),
        "disk",
        "read_bps",
        "write_bps",
    )


def elapsed_steps(samples: DataFrame, step: int) -> DataFrame:
    """Add ``elapsed_s``: time since the run's first sample, floored to ``step`` seconds."""
    starts = samples.groupBy("run").agg(F.min("ts").alias("run_start"))
    secs = F.unix_seconds(F.col("ts")) - F.unix_seconds(F.col("run_start"))
    return samples.join(starts, "run").withColumn(
        "elapsed_s", (F.floor(secs / F.lit(step)) * F.lit(step)).cast("bigint")
    )


def cpu_profile(stats: DataFrame, step: int = 10) -> DataFrame:
    stepped = elapsed_steps(stats, step)
    return stepped.groupBy("run", "container", "elapsed_s").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("cpu_pct").alias("mean_cpu_pct"),
        F.max("cpu_pct").alias("peak_cpu_pct"),
    )


def memory_profile(stats: DataFrame, step: int = 10) -> DataFrame:
    stepped = elapsed_steps(stats, step)
    return stepped.groupBy("run", "container", "elapsed_s").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("mem_bytes").alias("mean_mem_bytes"),
        F.max("mem_bytes").alias("peak_mem_bytes"),
    )


def disk_io_profile(disk: DataFrame, step: int = 10) -> DataFrame:
    stepped = elapsed_steps(disk, step)
    return stepped.groupBy("run", "disk", "elapsed_s").agg(
        F.avg("read_bps").alias("mean_read_bps"),
        F.avg("write_bps").alias("mean_write_bps"),
        F.max("write_bps").alias("peak_write_bps"),
    )


def rates_from_previous(
    cur_read, cur_write, prev_read, prev_write, has_prev, gap_s, interval: int | None = NOMINAL_INTERVAL_S
):
    """Byte rates from two consecutive counter samples (columns), as the sampler computes them.

    The first sample has rates 0; a counter that fell (a reset) makes both rates null;
    a null counter makes its own rate null.  Differences are divided by the nominal
    interval (or by the real gap when ``interval`` is None), truncating.
    """
    reset = F.coalesce(cur_read < prev_read, F.lit(False)) | F.coalesce(cur_write < prev_write, F.lit(False))
    divisor = F.lit(interval).cast("bigint") if interval else gap_s.cast("bigint")

    def rate(cur, prev):
        # Differences are non-negative here (a fall is a reset), so floor truncates.
        delta = (cur - prev) * F.lit(SECTOR_BYTES)
        value = F.when(divisor > 0, F.floor(delta / divisor))
        return F.when(~has_prev, F.lit(0)).when(reset, F.lit(None)).otherwise(value).cast("bigint")

    return rate(cur_read, prev_read), rate(cur_write, prev_write)


def counter_rates(counters: DataFrame, interval: int | None = NOMINAL_INTERVAL_S) -> DataFrame:
    """Read and write bytes per second between consecutive counter samples of a disk."""
    distinct = counters.groupBy("run_name", "time_s", "disk", "read_sectors", "write_sectors").agg(
        F.min("received_at").alias("received_at")
    )
    ordered = with_previous(
        distinct,
        ["run_name", "disk"],
        ["time_s", "received_at"],
        F.floor(F.col("time_s") / SERIES_CHUNK_S),
        ["time_s", "read_sectors", "write_sectors"],
    )
    read_bps, write_bps = rates_from_previous(
        F.col("read_sectors"),
        F.col("write_sectors"),
        F.col("prev_read_sectors"),
        F.col("prev_write_sectors"),
        F.col("has_prev"),
        F.col("time_s") - F.col("prev_time_s"),
        interval,
    )
    return ordered.select(
        "run_name", "disk", F.timestamp_seconds(F.col("time_s")).alias("ts"),
        read_bps.alias("read_bps"), write_bps.alias("write_bps"),
    )


def worker_load_share(stats: DataFrame) -> DataFrame:
    """Each container's share of its run's summed CPU, ranked within the run."""
    per = stats.groupBy("run", "container").agg(F.sum("cpu_pct").alias("cpu_sum"))
    totals = per.groupBy("run").agg(F.sum("cpu_sum").alias("run_total"))
    share = F.when(F.col("run_total") != 0, F.col("cpu_sum") / F.col("run_total"))
    shared = per.join(totals, "run").withColumn("share", share)
    # One row per (run, container): a run's containers are few.
    w = Window.partitionBy("run").orderBy(F.col("share").desc_nulls_last(), F.col("container"))
    return shared.select(
        "run", "container", "cpu_sum", "share", F.row_number().over(w).cast("int").alias("position")
    )


def sample_gaps(stats: DataFrame, threshold_s: int = 8) -> DataFrame:
    """Consecutive distinct sample times of a container further apart than ``threshold_s``."""
    times = stats.select("run", "container", F.unix_seconds("ts").alias("t")).distinct()
    ordered = with_previous(times, ["run", "container"], ["t"], F.floor(F.col("t") / SERIES_CHUNK_S), ["t"])
    gaps = ordered.where(F.col("has_prev") & ((F.col("t") - F.col("prev_t")) > threshold_s))
    return gaps.select(
        "run",
        "container",
        F.timestamp_seconds(F.col("prev_t")).alias("gap_start"),
        F.timestamp_seconds(F.col("t")).alias("gap_end"),
        (F.col("t") - F.col("prev_t")).cast("bigint").alias("gap_s"),
    )


def run_resource_report(runs: DataFrame, stats: DataFrame, disk: DataFrame) -> DataFrame:
    """Per run: containers sampled, sampled span, and peak CPU, memory and disk write."""
    c = stats.groupBy(F.col("run").alias("run_name")).agg(
        F.count_distinct("container").alias("containers"),
        (F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).cast("bigint").alias("sampled_seconds"),
        F.max("cpu_pct").alias("peak_cpu_pct"),
        F.max("mem_bytes").alias("peak_mem_bytes"),
    )
    d = disk.groupBy(F.col("run").alias("run_name")).agg(F.max("write_bps").alias("peak_write_bps"))
    return runs.join(c, "run_name", "left").join(d, "run_name", "left").select(
        "run_id",
        "run_name",
        "engine",
        "months",
        "nodes",
        F.coalesce(F.col("containers"), F.lit(0)).cast("bigint").alias("containers"),
        "sampled_seconds",
        "peak_cpu_pct",
        "peak_mem_bytes",
        "peak_write_bps",
    )


def run_duration_by_config(report: DataFrame) -> DataFrame:
    """Per (engine, months, nodes): runs, sampled runs, mean span and peak CPU."""
    return report.groupBy("engine", "months", "nodes").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("sampled_seconds").alias("sampled_runs"),
        F.avg("sampled_seconds").alias("mean_sampled_seconds"),
        F.max("peak_cpu_pct").alias("max_peak_cpu_pct"),
    )


def arrival_lags(container_samples: DataFrame, disk_counters: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per sample source and run: rows, late rows, largest lag and rows that arrived
    after a newer sample of the same run (out of order)."""
    containers = container_samples.distinct().select(
        F.lit("container").alias("source"),
        run_from_file(F.col("file_name"), CONTAINER_PREFIX).alias("run"),
        "time_s",
        "received_at",
    )
    disks = disk_counters.distinct().select(
        F.lit("disk").alias("source"), F.col("run_name").alias("run"), "time_s", "received_at"
    )
    rows = containers.unionByName(disks).withColumn("recv_us", F.unix_micros("received_at"))
    lag = F.col("recv_us") / F.lit(1e6) - F.col("time_s")
    chunk = F.floor(F.col("recv_us") / F.lit(SERIES_CHUNK_S * 1_000_000))
    flagged = _newer_seen_before(rows, ["source", "run"], chunk)
    return flagged.groupBy("source", "run").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(lag > late_after_s).alias("late_rows"),
        F.max(lag).alias("max_lag_s"),
        F.count_if(F.col("time_s") < F.col("max_before")).alias("out_of_order"),
    )


def _newer_seen_before(rows: DataFrame, keys: list[str], chunk) -> DataFrame:
    """Add ``max_before``: the largest ``time_s`` among rows of the same series received
    strictly earlier (by ``recv_us``), computed per chunk plus a carried prefix maximum."""
    base = rows.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("recv_us").rangeBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_local_max", F.max("time_s").over(in_chunk))
    chunk_max = base.groupBy(*keys, "_chunk").agg(F.max("time_s").alias("_cmax"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*keys, "_chunk", F.max("_cmax").over(earlier).alias("_carry"))
    joined = local.join(carry, [*keys, "_chunk"], "left")
    return joined.withColumn("max_before", F.greatest(F.col("_local_max"), F.col("_carry")))


def run_resource_totals(runs: DataFrame, stats: DataFrame, counters: DataFrame) -> DataFrame:
    """Per run, the processor time, memory time and disk traffic it used.

    A container sample counts until the container's next one; a rise between a disk's
    consecutive readings counts as traffic, a fall (a counter reset) as none.  A run
    without samples or readings has nulls.
    """
    samples = stats.groupBy("run", "container", F.unix_seconds("ts").alias("t")).agg(
        F.max("cpu_pct").alias("cpu"), F.max("mem_bytes").alias("mem")
    )
    # Each sample counts for the time since the one before it, at that one's values.
    spans = with_previous(
        samples, ["run", "container"], ["t"], F.floor(F.col("t") / SERIES_CHUNK_S), ["t", "cpu", "mem"]
    )
    seconds = F.col("t") - F.col("prev_t")
    used = spans.groupBy(F.col("run").alias("run_name")).agg(
        F.sum(F.coalesce(F.col("prev_cpu") / 100 * seconds, F.lit(0.0))).alias("cpu_core_seconds"),
        F.sum(F.coalesce(F.col("prev_mem") / 1024**3 * seconds, F.lit(0.0))).alias("mem_gib_seconds"),
    )
    totals = runs.join(used, "run_name", "left")
    for column, name in (("read_sectors", "read_bytes"), ("write_sectors", "written_bytes")):
        totals = totals.join(_counter_rises(counters, column, name), "run_name", "left")
    return totals.select(
        "run_id", "run_name", "engine", "months", "nodes",
        "cpu_core_seconds", "mem_gib_seconds", "read_bytes", "written_bytes",
    )


def _counter_rises(counters: DataFrame, column: str, name: str) -> DataFrame:
    """Bytes by which a run's sector counter rose over all its disks: ``run_name, <name>``."""
    readings = counters.where(F.col(column).isNotNull()).groupBy("run_name", "disk", "time_s").agg(
        F.max(column).alias("sectors")
    )
    steps = with_previous(
        readings, ["run_name", "disk"], ["time_s"], F.floor(F.col("time_s") / SERIES_CHUNK_S), ["sectors"]
    )
    rise = F.greatest(F.col("sectors") - F.coalesce("prev_sectors", "sectors"), F.lit(0))
    return steps.groupBy("run_name").agg(F.sum(rise * SECTOR_BYTES).alias(name))


def engine_speedup(runs: DataFrame, stats: DataFrame) -> DataFrame:
    """Per months of data and nodes, both engines' mean times, Spark's speedup over
    MapReduce, and each engine's gain over one node."""
    times = stats.groupBy(F.col("run").alias("run_name")).agg(
        (F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).alias("seconds")
    )
    timed = runs.join(times, "run_name", "left")
    engines = ("spark", "mapreduce")
    of_engine = {e: F.when(F.col("engine") == e, F.col("seconds")) for e in engines}
    means = timed.groupBy("months", "nodes").agg(
        *[F.count(of_engine[e]).alias(f"{e}_runs") for e in engines],
        *[F.avg(of_engine[e]).alias(f"{e}_seconds") for e in engines],
    )
    # One row per configuration: both windowed and grouped data are tiny.
    same_months = Window.partitionBy("months")
    scaling = [
        F.try_divide(F.max(F.when(F.col("nodes") == 1, F.col(f"{e}_seconds"))).over(same_months), f"{e}_seconds")
        .alias(f"{e}_scaling")
        for e in engines
    ]
    return means.select(
        *means.columns, F.try_divide("mapreduce_seconds", "spark_seconds").alias("speedup"), *scaling
    )
