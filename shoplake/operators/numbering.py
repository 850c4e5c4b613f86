"""Dense 1..N numbering of a whole table in a given order, without one task.

``row_number()`` over an unpartitioned window sorts every row in a single
task. Instead the rows are range-partitioned on the ordering columns (Spark
samples the boundaries, so a heavy key spreads over neighbouring partitions
when its other ordering columns vary), sorted inside each partition and
tagged with ``monotonically_increasing_id`` (partition index in the high bits,
position in the low bits). Partition sizes, one row per partition, are
prefix-summed and broadcast back; that table is bounded by the partition count.

The tagged rows are checkpointed to the shared checkpoint folder first, so the
numbers cannot change if a lost executor forces a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import shared_dir

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def number_rows(df: DataFrame, order_cols: list[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... following ``order_cols`` ascending."""
    spark = df.sparkSession
    shared_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    tagged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    position = F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK))
    return numbered.withColumn(name, (F.col("_offset") + position + F.lit(start)).cast("long")).drop(
        "_mid", "_part", "_offset"
    )


def running_total(
    df: DataFrame, order_cols: list[Column | str], value: str, name: str, total_name: str | None = None
) -> DataFrame:
    """Add ``name``: the running sum of ``value`` in ``order_cols`` order, over the whole table.

    Works like :func:`number_rows`, with per-partition sums instead of counts.
    With ``total_name`` the grand total is added too; it travels on the small
    per-partition offsets table, so no one-row relation is joined to every row.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    tagged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    inside = Window.partitionBy(part).orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.sum(value).over(inside))
    sums = tagged.groupBy(part.alias("_part")).agg(F.sum(value).alias("_s"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_s").over(Window.partitionBy()).alias(total_name)] if total_name else []
    offsets = sums.select("_part", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_offset"), *extra)
    out = local.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_mid", "_part", "_offset", "_local")
