"""Constraint checks that report violations as DataFrames instead of failing a load.

All checks run on the tables as given (dirty rows, copies and orphans
included). Per-key checks aggregate by key with map-side partial aggregation;
reference checks use anti joins, so nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import in_small_parts
from shoplake.sources.store import ARMS, CHANNELS, KEYS, RELATIONS, STORE_TABLES, required_columns


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, copies) for every non-null key held by two or more rows."""
    parts = []
    for table in STORE_TABLES:
        key = KEYS[table]
        if key is None:
            continue
        keys = in_small_parts(raw[table].select(key).where(F.col(key).isNotNull()), raw[table].count(), key)
        counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            counts.where(F.col("copies") > 1).select(
                F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"), F.col("copies").cast("long")
            )
        )
    return _union(parts)


def check_not_null(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count) for every required column; one scan per table."""
    parts = []
    for table in STORE_TABLES:
        cols = required_columns(table)
        counts = raw[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in cols]
        )
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(rows)))
    return _union(parts)


DOMAINS = (("store_users", "channel", CHANNELS), ("store_exposures", "grp", ARMS))


def check_domains(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, bad_value, rows) for each non-null value outside its list."""
    parts = []
    for table, column, allowed in DOMAINS:
        bad = raw[table].where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        parts.append(
            bad.groupBy(F.col(column).alias("bad_value"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value", "rows")
        )
    return _union(parts)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (copies included)."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Five rows, one per relation: orphan rows and distinct orphan values."""
    parts = []
    for child, column, parent, parent_column in RELATIONS:
        # One row per value before the join: a value on a great many rows stays small.
        values = raw[child].groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            orphans(values, column, raw[parent], parent_column)
            .agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count(F.lit(1)).cast("long").alias("orphan_values"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union(parts)


def load_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """24 rows (table_name, check_name, violations): the gate before a normalized load.

    primary_key counts rows whose key is on another row too; not_null rows with
    a null required column; domain rows with a bad channel or arm; foreign_key
    rows with at least one reference to a missing parent.
    """
    parts = []
    for table in STORE_TABLES:
        df = raw[table]
        key = KEYS[table]
        if key is None:
            pk = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("violations"))
        else:
            per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            pk = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations"))
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required_columns(table)])
        domain_cond = F.lit(False)
        for t, column, allowed in DOMAINS:
            if t == table:
                domain_cond = F.col(column).isNotNull() & ~F.col(column).isin(*allowed)
        checks = df.agg(
            F.count_if(any_null).cast("long").alias("not_null"),
            F.count_if(domain_cond).cast("long").alias("domain"),
        )
        refs = [(c, p, pc) for ch, c, p, pc in RELATIONS if ch == table]
        if refs:
            # One row per combination of references: a user with a great many events stays small.
            flagged = df.groupBy(*[c for c, *_ in refs]).agg(F.count(F.lit(1)).alias("rows"))
            conds = []
            for i, (column, parent, parent_column) in enumerate(refs):
                flag = f"_ok{i}"
                keys = raw[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
                flagged = flagged.join(keys.withColumn(flag, F.lit(True)), column, "left")
                conds.append(F.col(column).isNotNull() & F.col(flag).isNull())
            missing = F.sum(F.when(reduce(lambda a, b: a | b, conds), F.col("rows")))
            fk = flagged.agg(F.coalesce(missing, F.lit(0)).cast("long").alias("violations"))
        else:
            fk = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("violations"))
        parts += [
            pk.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("check_name"), "violations"),
            checks.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"), F.col("not_null").alias("violations")),
            checks.select(F.lit(table).alias("table_name"), F.lit("domain").alias("check_name"), F.col("domain").alias("violations")),
            fk.select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("check_name"), "violations"),
        ]
    return _union(parts)


# Star-layer checks: (check name, fact, column, dimension or fact it references, key there).
STAR_REFERENCES = (
    ("fk_fact_orders_user_key", "fact_orders", "user_key", "dim_users", "user_key"),
    ("fk_fact_orders_date_key", "fact_orders", "date_key", "dim_date", "date_key"),
    ("fk_fact_order_items_order_key", "fact_order_items", "order_key", "fact_orders", "order_key"),
    ("fk_fact_order_items_sku_key", "fact_order_items", "sku_key", "dim_products", "sku_key"),
    ("fk_fact_order_items_date_key", "fact_order_items", "date_key", "dim_date", "date_key"),
    ("fk_fact_order_items_user_key", "fact_order_items", "user_key", "dim_users", "user_key"),
    ("fk_fact_exposures_user_key", "fact_exposures", "user_key", "dim_users", "user_key"),
    ("fk_fact_exposures_date_key", "fact_exposures", "date_key", "dim_date", "date_key"),
    ("fk_fact_events_user_key", "fact_events", "user_key", "dim_users", "user_key"),
    ("fk_fact_events_date_key", "fact_events", "date_key", "dim_date", "date_key"),
)

STAR_KEYS = (
    ("pk_dim_users", "dim_users", "user_key"),
    ("pk_dim_date", "dim_date", "date_key"),
    ("pk_dim_products", "dim_products", "sku_key"),
    ("pk_fact_orders", "fact_orders", "order_key"),
    ("pk_fact_order_items", "fact_order_items", "order_item_key"),
    ("pk_fact_exposures", "fact_exposures", "exposure_key"),
    ("pk_fact_events", "fact_events", "event_key"),
)


def _key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("long").alias(
            "violations"
        )
    )


def check_star_integrity(star) -> DataFrame:
    """18 rows (check_name, violations); every count is 0 for a correct star layer."""
    parts = []
    for name, table, key in STAR_KEYS:
        parts.append(_key_violations(star.table(table), key).select(F.lit(name).alias("check_name"), "violations"))
    dates = star.dim_date.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    parts.append(
        dates.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations")).select(
            F.lit("unique_dim_date_date").alias("check_name"), "violations"
        )
    )
    for name, table, column, target, target_key in STAR_REFERENCES:
        keys = star.table(target).select(F.col(target_key).alias(column)).where(F.col(column).isNotNull())
        missing = star.table(table).select(column).join(keys, column, "left_anti")
        parts.append(
            missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit(name).alias("check_name"), "violations"
            )
        )
    return _union(parts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS copies "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in KEYS.items()
    if k
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
    f"FROM {t}"
    for t in STORE_TABLES
    for c in required_columns(t)
)

CHECK_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS bad_value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY {c}"
    for t, c, allowed in DOMAINS
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{ch}' AS child_table, '{c}' AS child_column, '{p}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT {c}) AS BIGINT) AS orphan_values "
    f"FROM {ch} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for ch, c, p, pc in RELATIONS
)
