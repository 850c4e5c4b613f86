"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams keep every seen id; RocksDB holds them outside the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# A task that keeps so many rows in memory needs well under 300 MB for them.
ROWS_PER_PART = 250_000


def build_session(app_name: str = "shoplake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, pass no master and let spark-submit decide; ``spark.checkpoint.dir``
    should then name a shared folder (HDFS, S3, ...) that every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or need scratch space write below it. When the
    setting is absent the session is treated as misconfigured, except in local
    mode, where a folder under the system temporary directory is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile

        configured = tempfile.mkdtemp(prefix="shoplake-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_root(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/shoplake/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage, so that what is built on it neither repeats the work nor
    loses it with an executor.
    """
    path = scratch_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of up to ``rows`` rows, with equal ``keys`` together and few rows in each part.

    Spark sizes the parts of a shuffle by their compressed bytes. Ids compress so well that
    one part can take a gigabyte of memory; with a number of its own, no part grows with the table.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_PART))
    return df.repartition(parts, *keys)
