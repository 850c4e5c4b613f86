"""Streaming order upserts and live monthly line GMV.

Order records are merged into a stored order table by order id. Each
micro-batch's good records are stored as a change set keyed by batch id; the
table is the newest record per order id over all committed change sets
(merge on read), so a re-sent order replaces its earlier row and a replayed
batch changes nothing. :func:`compact_orders` folds the change sets into a
new base; after that, only the base and later change sets are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.store import SCHEMAS, required_columns
from shoplake.streaming.common import BatchLog, run_to_end, table_stream

ORDER_COLUMNS = SCHEMAS["store_orders"].fieldNames()


def _missing_any(table: str) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required_columns(table)])


def split_orders(batch: DataFrame, clean_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good records, bad records with the rule broken) of one batch of orders."""
    parents = clean_users.select("user_id", F.lit(True).alias("_known"))
    flagged = batch.join(parents, "user_id", "left")
    rule = F.when(_missing_any("store_orders"), F.lit("not_null")).when(F.col("_known").isNull(), F.lit("orphan_user_id"))
    flagged = flagged.withColumn("rule", rule)
    good = flagged.where(F.col("rule").isNull()).select(*ORDER_COLUMNS)
    bad = flagged.where(F.col("rule").isNotNull()).select(*ORDER_COLUMNS, "rule")
    return good, bad


def upsert_orders(
    spark: SparkSession,
    source: str,
    clean_users: DataFrame,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Merge the order stream into the table at ``table_root`` by order id."""
    log = BatchLog(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_orders(batch, clean_users)
        log.write(batch_id, {"data": good.dropDuplicates(["order_id"]), "quarantine": bad})

    query = (
        table_stream(spark, source, "store_orders", max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def current_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """The merged table: for each order id, the record of the newest batch holding it.

    One aggregation by order id with map-side partial aggregation, so an id
    re-sent many times never gathers in one task.
    """
    base = _bases(spark, table_root)
    folded = base.committed()
    changes = BatchLog(spark, table_root).read_all(after=folded[-1][0] if folded else -1)
    if folded:
        merged = base.read_latest().select(*ORDER_COLUMNS)
        if changes is None:
            return merged
        changes = changes.unionByName(merged.withColumn("batch_id", F.lit(-1).cast("long")))
    if changes is None:
        return spark.createDataFrame([], SCHEMAS["store_orders"])
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    newest = changes.groupBy("order_id").agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_row"))
    return newest.select("order_id", *[F.col("_row")[c].alias(c) for c in others])


def _bases(spark: SparkSession, table_root: str) -> BatchLog:
    """Merged tables, each under the number of the last batch that it holds."""
    return BatchLog(spark, f"{table_root.rstrip('/')}/base")


def compact_orders(spark: SparkSession, table_root: str) -> None:
    """Store the merged table as the base from which :func:`current_orders` reads on."""
    done = BatchLog(spark, table_root).committed()
    if done:
        _bases(spark, table_root).write(done[-1][0], {"data": current_orders(spark, table_root)})


def monthly_gmv_plan(lines: DataFrame, clean_orders: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Running (month_label) -> lines, gmv over clean lines, once per order_item_id."""
    good = lines.where(~_missing_any("store_order_items"))
    good = good.join(clean_products.select("sku_id"), "sku_id", "left_semi")
    good = good.join(clean_orders.select("order_id", "order_dt"), "order_id", "inner")
    first = good.dropDuplicates(["order_item_id"])
    return first.groupBy(F.date_format("order_dt", "yyyy-MM").alias("month_label")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"), F.sum("line_amount").alias("gmv_dec")
    )


def monthly_gmv(
    spark: SparkSession,
    source: str,
    clean_orders: DataFrame,
    clean_products: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep monthly line GMV current as lines stream in; each batch publishes the full table."""
    stream = table_stream(spark, source, "store_order_items", max_files_per_trigger)
    plan = monthly_gmv_plan(stream, clean_orders, clean_products)
    log = BatchLog(spark, out_root)
    query = (
        plan.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: log.write(batch_id, {"data": df}))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def current_monthly_gmv(spark: SparkSession, out_root: str) -> DataFrame | None:
    latest = BatchLog(spark, out_root).read_latest()
    if latest is None:
        return None
    return latest.select("month_label", "lines", F.col("gmv_dec").cast("double").alias("gmv"))
