"""Sets of products bought together, to build bundles and cart offers."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import stored


def frequent_baskets(lines: DataFrame, min_share: float = 0.0001, min_baskets: int = 5) -> DataFrame:
    """``(others, sku_id, baskets, confidence, lift)`` for each SKU of each frequent set of three or more.

    A set is frequent if at least ``min_baskets`` orders, and ``min_share`` of all orders with
    lines, hold all of it. ``confidence`` is the share of the orders with ``others`` that also
    hold ``sku_id``, and ``lift`` compares it with the share among all orders. Every SKU and every
    pair of a frequent set is frequent too, so these are counted first and the rest of the
    baskets is left out. Frequent-pattern trees are then grown for groups of SKUs in parallel,
    so no task holds all orders.
    """
    items = F.sort_array(F.collect_set("sku_id")).alias("items")
    baskets = stored(lines.groupBy("order_id").agg(items).select("items"), "baskets")
    total = baskets.count()
    least = max(min_baskets, math.ceil(Fraction(str(min_share)) * total), 1)
    often = F.col("baskets") >= least
    bought = baskets.select(F.explode("items").alias("sku_id"))
    skus = stored(bought.groupBy("sku_id").agg(F.count("*").alias("baskets")).where(often), "frequent-skus")
    together = _pairs(baskets, skus)
    pairs = stored(together.groupBy("a", "b").agg(F.count("*").alias("baskets")).where(often), "frequent-pairs")
    linked = together.join(pairs.select("a", "b"), ["a", "b"]).groupBy("basket")
    linked = linked.agg(F.array_union(F.collect_set("a"), F.collect_set("b")).alias("items"))
    linked = stored(linked.select("items").where(F.size("items") > 2), "linked-baskets")
    # Half a basket less keeps the limit clear of rounding.
    model = FPGrowth(minSupport=min((least - 0.5) / max(linked.count(), 1), 1.0)).fit(linked)
    sets = model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").alias("baskets"))
    sets = stored(sets.where(often & (F.size("items") > 2)), "frequent-sets")
    members = sets.select("items", "baskets", F.explode("items").alias("sku_id"))
    members = members.select(F.array_remove("items", F.col("sku_id")).alias("others"), "sku_id", "baskets")
    with_others = sets.unionByName(pairs.select(F.array("a", "b").alias("items"), "baskets")).toDF("others", "of_others")
    singles = skus.select("sku_id", F.col("baskets").alias("of_sku"))
    confidence = F.col("baskets") / F.col("of_others")
    return members.join(with_others, "others").join(singles, "sku_id").select(
        "others", "sku_id", "baskets", confidence.alias("confidence"), (confidence / (F.col("of_sku") / F.lit(total))).alias("lift")
    )


def _pairs(baskets: DataFrame, skus: DataFrame) -> DataFrame:
    """``(basket, a, b)`` for every two of ``skus`` in a basket, the smaller first; ``basket`` numbers the baskets."""
    # However many orders there are, only so many SKUs can be in a given share of them.
    known = F.broadcast(skus.select("sku_id"))
    numbered = baskets.where(F.size("items") > 1).withColumn("basket", F.monotonically_increasing_id())
    first = numbered.select("basket", "items", F.posexplode("items").alias("at", "a")).join(known.toDF("a"), "a")
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return first.select("basket", "a", F.explode(later).alias("b")).join(known.toDF("b"), "b").select("basket", "a", "b")
