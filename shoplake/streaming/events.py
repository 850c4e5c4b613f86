"""Streaming ingest of click events and live per-day event counts.

Events arrive as Parquet files. A row is good when event_id, user_id, ts and
event_type are present and the user is a clean user; the first good arrival
of each event_id is kept however late it comes (no watermark, so late rows
are never dropped, and the seen ids live in the state store, checkpointed).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.star import fact_events
from shoplake.sources.store import required_columns
from shoplake.streaming.common import BatchLog, run_to_end, table_stream

REQUIRED = required_columns("store_events")


def _missing_any() -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED])


def good_events(events: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Good rows of an event stream, with re-deliveries."""
    return events.where(~_missing_any()).join(clean_users.select("user_id"), "user_id", "left_semi")


def first_good_events(events: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Good rows of an event stream, first arrival per event_id."""
    return good_events(events, clean_users).dropDuplicates(["event_id"])


def bad_events(events: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Rows that break a rule, with the first rule broken."""
    parents = clean_users.select("user_id", F.lit(True).alias("_known"))
    flagged = events.join(parents, "user_id", "left")
    rule = F.when(_missing_any(), F.lit("not_null")).when(F.col("_known").isNull(), F.lit("orphan_user_id"))
    return flagged.withColumn("rule", rule).where(F.col("rule").isNotNull()).drop("_known")


def ingest_events(
    spark: SparkSession,
    source: str,
    clean_users: DataFrame,
    fact_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append good first arrivals to the event fact and bad rows to quarantine, exactly once.

    Both sinks are Spark file sinks: their commit logs plus the checkpoints
    make a restart resume from the last completed batch without loss or repeats.
    """
    stream = table_stream(spark, source, "store_events", max_files_per_trigger)
    fact = fact_events(first_good_events(stream, clean_users))
    q1 = (
        fact.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/fact")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(fact_path)
    )
    q2 = (
        bad_events(stream, clean_users)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(quarantine_path)
    )
    run_to_end(q1)
    run_to_end(q2)


def daily_counts_plan(events: DataFrame) -> DataFrame:
    """Running (date_key, event_type) -> events, distinct users, from good events with re-deliveries.

    Every event gives two sightings, of itself and (without an event id) of its user on
    that day. One de-duplication lets each sighting through once, however late it comes.
    """
    day = (F.year("ts") * 10000 + F.month("ts") * 100 + F.dayofmonth("ts")).cast("int").alias("date_key")
    either = F.explode(F.array(F.col("event_id"), F.lit(None))).alias("event_id")
    sightings = events.select(day, "event_type", "user_id", either)
    first = sightings.dropDuplicates(["date_key", "event_type", "user_id", "event_id"])
    return first.groupBy("date_key", "event_type").agg(
        F.count("event_id").alias("events"), F.count_if(F.col("event_id").isNull()).alias("users")
    )


def daily_event_counts(
    spark: SparkSession,
    source: str,
    clean_users: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the per-day counts table current; each batch publishes the full table."""
    stream = table_stream(spark, source, "store_events", max_files_per_trigger)
    counts = daily_counts_plan(good_events(stream, clean_users))
    log = BatchLog(spark, out_root)
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: log.write(batch_id, {"data": df}))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def current_daily_counts(spark: SparkSession, out_root: str) -> DataFrame | None:
    return BatchLog(spark, out_root).read_latest()
