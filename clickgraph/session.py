"""Session helpers: building a session, finding the shared checkpoint folder, reading tables.

Jobs in this package cut long lineages with reliable checkpoints and stage their
intermediate tables in the folder that ``spark.checkpoint.dir`` names.  On a cluster
that folder must be shared storage (HDFS, S3, ...), so it is read from the session and
never invented; only a local-mode session without the setting gets a private
temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "clickgraph",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run
    time, skew-join handling splits oversized join partitions, and the session time
    zone is pinned to UTC so that date parts of timestamps never depend on the host.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private temporary folder;
    any other session without it is refused, because executors on different machines
    could not read each other's local folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickgraph-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one job's staged tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored_buckets(df: DataFrame, cols: list[str], buckets: int, label: str, placed: bool = False) -> DataFrame:
    """Write ``df`` as a table hash-bucketed by ``cols`` under the checkpoint folder and
    read it back; joins on ``cols`` then keep its partitioning.  Rows that a grouping or join
    on ``cols`` has ``placed`` together are written from where they are.

    Only a catalog table can be bucketed.  Its entry goes as soon as the returned frame
    knows files and buckets; the files stay in the checkpoint folder."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    name = f"{label}_{uuid.uuid4().hex}"
    ((df if placed else df.repartition(buckets, *cols)).write.bucketBy(buckets, *cols)
     .option("path", path).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number in ``__row``, stored so that every later read has the same."""
    path = scratch_path(docs.sparkSession, "numbered")
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    return docs.sparkSession.read.schema(numbered.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` is stored: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
