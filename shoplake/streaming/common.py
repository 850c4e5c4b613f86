"""Stream sources and idempotent batch sinks shared by the streaming jobs.

``foreachBatch`` may run a micro-batch again after a restart (same batch id,
same rows). :class:`BatchLog` makes such replays harmless: each batch writes
into a fresh attempt folder and is published by a commit record written last;
a batch that already has a commit record is skipped. Readers only see
committed attempts, so nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.sources import files
from shoplake.sources.store import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream what lands in ``folder`` as ``<table>*.parquet``, oldest first: files, or folders of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet").select(*SCHEMAS[table].fieldNames())


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class BatchLog:
    """Per-batch output folders under ``root`` with commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[tuple[int, str]]:
        """(batch_id, attempt) of every committed batch, in batch order."""
        out = []
        for name in files.list_names(self.spark, f"{self.root}/_commits"):
            if name.endswith(".json"):
                record = json.loads(files.read_text(self.spark, f"{self.root}/_commits/{name}"))
                out.append((int(record["batch_id"]), record["attempt"]))
        return sorted(out)

    def is_committed(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.root}/_commits/{batch_id}.json")

    def data_path(self, batch_id: int, attempt: str, part: str = "data") -> str:
        return f"{self.root}/{part}/batch_id={batch_id}/attempt={attempt}"

    def write(
        self, batch_id: int, parts: dict[str, DataFrame], split_by: dict[str, str] | None = None, notes: dict | None = None
    ) -> None:
        """Write every part of one batch, then its commit record with ``notes``; skip a committed batch.

        ``split_by`` names a column for some parts, by whose values their files lie in folders.
        """
        if self.is_committed(batch_id):
            return
        attempt = uuid.uuid4().hex[:12]
        for part, df in parts.items():
            writer = df.write.mode("errorifexists")
            if part in (split_by or {}):
                writer = writer.partitionBy(split_by[part])
            writer.parquet(self.data_path(batch_id, attempt, part))
        record = {**(notes or {}), "batch_id": int(batch_id), "attempt": attempt}
        files.write_text(self.spark, f"{self.root}/_commits/{batch_id}.json", json.dumps(record))

    def notes(self, batch_id: int) -> dict:
        """The commit record of a batch."""
        return json.loads(files.read_text(self.spark, f"{self.root}/_commits/{batch_id}.json"))

    def read_latest(self, part: str = "data") -> DataFrame | None:
        done = self.committed()
        if not done:
            return None
        batch_id, attempt = done[-1]
        return self.spark.read.parquet(self.data_path(batch_id, attempt, part))

    def read_all(self, part: str = "data", after: int = -1, schema: StructType | None = None) -> DataFrame | None:
        """The rows of all committed batches later than ``after``, with their ``batch_id``, in one scan.

        With a ``schema``, no file is opened to look for one.
        """
        paths = [self.data_path(b, a, part) for b, a in self.committed() if b > after]
        if not paths:
            return None
        reader = self.spark.read.option("basePath", f"{self.root}/{part}")
        rows = (reader.schema(schema) if schema else reader).parquet(*paths)
        return rows.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long"))
