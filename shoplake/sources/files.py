"""Small-file helpers on the cluster's file system (HDFS, S3A, local, ...).

Commit records and markers are a few hundred bytes; writing them through a
Spark job would cost a whole job each. These helpers use the Hadoop
FileSystem of the session, so they work on every file system Spark reads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails if it already exists (never overwrites)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename the file ``src`` to ``dst``, in place of a file that is there."""
    jvm = spark.sparkContext._jvm
    fs, s = _fs(spark, src)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(s, jvm.org.apache.hadoop.fs.Path(dst), options)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a temporary folder that the calling job created in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
