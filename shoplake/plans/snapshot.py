"""Monthly snapshot jobs: clean, model, export and record one run month.

The jobs run in this order for a month (see :func:`refresh_monthly_snapshot`):

1. :func:`quarantine_bad_rows_to` writes each table once, with its clean rows in the
   folder ``state=clean`` and its bad rows, with the first failed rule, in
   ``state=quarantine``. Parents go first and are read back from storage before
   their children are checked, which also cuts the lineage.
2. :func:`build_star_snapshot` reads the stored clean tables and writes the
   seven star tables, plus a daily sales rollup per (day, SKU) that the
   revenue views read instead of the line fact.
3. :func:`export_views_csv` evaluates the nine views over the stored star
   tables and writes one CSV file per view.
4. :func:`write_run_manifest` writes the row count of every table, last.

Tables land in fresh ``run_id=`` folders and are published by a commit
record (:mod:`shoplake.sources.layout`); a stopped run is never visible and a
rerun publishes a complete new snapshot without touching other months. CSV files,
which are for readers outside, and the manifest stand in the month's folder itself,
where a rerun replaces them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.operators import quality
from shoplake.operators import views as V
from shoplake.operators.quarantine import add_rules, collapsed, conflicting_rows, odd_ids, set_repeats_aside, split_rows
from shoplake.operators.star import STAR_TABLES, Star, sales_daily
from shoplake.session import stored
from shoplake.sources import files, layout
from shoplake.sources.csv import read_csv_table, write_csv_folder, write_single_csv
from shoplake.sources.store import KEYS, SCHEMAS, SHORT_NAMES, STORE_TABLES, read_store_tables

NORMALIZED = "normalized"
STAR = "star"
MANIFEST = "manifest"
RAW = "raw"
VIEWS = "views"
LAYOUT = "layout"
RAW_CSV_ROWS = 500_000  # in one file
ROLLUP = "rollup"
CODEC = "zstd"  # of stored tables, which it makes smaller than Spark's default does
CLEAN, QUARANTINE = "clean", "quarantine"  # the two states of a normalized table's rows
REPEATED = "repeated"  # the state of rows that are set aside until their table is written

# Star tables are sorted inside their files so that date and user filters skip row groups.
STAR_SORT = {
    "fact_orders": ["date_key", "user_key"],
    "fact_order_items": ["date_key", "order_key"],
    "fact_exposures": ["user_key", "exp_ts"],
    "fact_events": ["date_key", "user_key", "event_ts"],
}


def _write_parquet(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new folder and return the rows written (observed in the same pass)."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path, compression=CODEC)
    return int(obs.get.get("rows", 0) or 0)


def _rows(spark: SparkSession, data: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(data, schema)


# ------------------------------------------------------------------ step 1


# Tables whose parents are all in earlier waves; a wave's tables are written concurrently.
CLEANING_WAVES = (
    ("store_users", "store_products"),
    ("store_orders", "store_events", "store_exposures"),
    ("store_order_items",),
)


def in_parallel(calls: list) -> list:
    """Run independent Spark jobs from separate threads and return their results in order.

    Spark schedules concurrent jobs of one session side by side, so small
    outputs do not wait for each other; a large job still gets the whole
    cluster. The first failure is raised.
    """
    if len(calls) <= 1:
        return [c() for c in calls]
    with ThreadPoolExecutor(max_workers=min(8, len(calls))) as pool:
        futures = [pool.submit(c) for c in calls]
        return [f.result() for f in futures]


def _split_table(
    table: str, raw: DataFrame, parents: dict[str, DataFrame], path: str, lines: Observation | None = None
) -> tuple:
    """Write one table's clean and bad rows below ``path`` in one pass; returns its counts.

    Rows of repeated keys need each other. That pass sets them aside, and they are split after
    it, so that the whole table is neither shuffled nor read again for them. With ``lines``,
    which observes the lines of a CSV table, ``raw`` has ``_cast_failures``.
    """
    spark, key = raw.sparkSession, KEYS[table]
    odd = odd_ids(table, raw, parents)
    rows = (raw.observe(lines, *line_counts()) if lines else raw).select(*SCHEMAS[table].fieldNames())
    repeated = odd.get(key)
    marked = collapsed(table, rows) if repeated is None else set_repeats_aside(rows, key, repeated)
    counts = _write_split(table, add_rules(table, marked, parents, odd), raw, path)
    aside = f"{path}/state={REPEATED}"
    if files.exists(spark, aside):
        again = spark.read.schema(SCHEMAS[table]).parquet(aside)
        more = _write_split(table, add_rules(table, collapsed(table, again), parents, odd), again, path, "append")
        counts = [a + b for a, b in zip(counts, more)]
        files.remove_own(spark, aside)
    return table, *counts


def _write_split(table: str, marked: DataFrame, raw: DataFrame, path: str, mode: str = "errorifexists") -> list[int]:
    """Write ``marked`` rows, each to the folder of its state; returns raw, clean, bad and repeated rows.

    Rows without ``_copies`` are set aside and not counted.
    """
    good, counts = F.col("_rule").isNull(), F.col("_copies") > 0
    obs = Observation(f"split_{uuid.uuid4().hex[:8]}")
    counted = marked.observe(
        obs,
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count_if(good & counts).cast("long").alias("clean_rows"),
        F.coalesce(F.sum(F.when(~good, F.col("_copies"))), F.lit(0)).cast("long").alias("bad_rows"),
        F.coalesce(F.sum(F.when(good & counts, F.col("_copies") - 1)), F.lit(0)).cast("long").alias("repeat_rows"),
        F.count_if(~good & ~F.col("_agree")).alias("mixed"),
    )
    state = F.when(F.col("copies") == 0, REPEATED).when(F.col("rule").isNull(), CLEAN).otherwise(QUARANTINE)
    split_rows(counted, table).withColumn("state", state).write.mode(mode).partitionBy("state").parquet(path, compression=CODEC)
    split = obs.get
    if split["mixed"]:
        conflicting_rows(marked, table, raw).write.mode("append").parquet(f"{path}/state={QUARANTINE}")
    return [split[name] for name in ("raw_rows", "clean_rows", "bad_rows", "repeat_rows")]


def _read_normalized(spark: SparkSession, table: str, path: str, state: str = CLEAN) -> DataFrame:
    """The rows of one state; the other state's files are not opened."""
    fields = SCHEMAS[table].fieldNames()
    schema = StructType([*SCHEMAS[table].fields, StructField("state", StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("state") == state).select(*fields)


def quarantine_bad_rows_to(
    spark: SparkSession, raw: dict[str, DataFrame], out_root: str, run_month: str, run_id: str, lines: dict[str, Observation] | None = None
) -> DataFrame:
    """Write clean and bad rows of every store table for the run; return the split counts.

    Each table is written once and counted by an observation on the way. Tables go in
    waves, parents before children; a child is checked
    against its parents' clean rows read back from storage, which also cuts
    the lineage. Tables of one wave are written concurrently. ``lines`` has an observation
    for each table that comes from CSV with ``_cast_failures``.
    """
    lines = lines or {}
    paths = {t: layout.table_path(out_root, NORMALIZED, SHORT_NAMES[t], run_month, run_id) for t in STORE_TABLES}
    rows: dict[str, tuple] = {}
    clean: dict[str, DataFrame] = {}
    for wave in CLEANING_WAVES:
        parents = dict(clean)
        results = in_parallel([(lambda t=t: _split_table(t, raw[t], parents, paths[t], lines.get(t))) for t in wave])
        for table, row in zip(wave, results):
            rows[table] = row
            clean[table] = _read_normalized(spark, table, paths[table])
    summaries = [rows[t] for t in STORE_TABLES]
    summary = _rows(
        spark, summaries, "table_name string, raw_rows bigint, clean_rows bigint, bad_rows bigint, repeat_rows bigint"
    )
    layout.commit(spark, out_root, NORMALIZED, run_month, run_id, [dict(zip(summary.columns, r)) for r in summaries])
    return summary


def stored_clean(spark: SparkSession, out_root: str, run_month: str, run_id: str | None = None):
    """The stored clean tables of a month as an object with ``users``, ``orders``, ... attributes."""
    run_id = run_id or layout.latest_run(spark, out_root, NORMALIZED, run_month)
    if run_id is None:
        raise FileNotFoundError(f"no committed normalized tables for {run_month} under {out_root}")

    class _Stored:
        pass

    tables = _Stored()
    for table in STORE_TABLES:
        short = SHORT_NAMES[table]
        path = layout.table_path(out_root, NORMALIZED, short, run_month, run_id)
        setattr(tables, short, _read_normalized(spark, table, path))
    tables.order_lines = tables.order_items.join(
        tables.orders.select("order_id", F.col("user_id").alias("order_user_id"), "order_dt"), "order_id", "inner"
    )
    tables.visits = tables.events.select("user_id", "ts")
    tables.run_id = run_id
    return tables


# ------------------------------------------------------------------ step 2


def build_star_snapshot_to(spark: SparkSession, out_root: str, run_month: str, run_id: str, source_run: str | None = None):
    """Build the seven star tables from the month's stored clean tables; return (table_name, row_count)."""
    clean = stored_clean(spark, out_root, run_month, source_run)
    star = Star.from_clean(clean)

    def write(name: str) -> tuple[str, int]:
        df = star.table(name)
        if name in STAR_SORT:
            df = df.sortWithinPartitions(*STAR_SORT[name])
        return name, _write_parquet(df, layout.table_path(out_root, STAR, name, run_month, run_id))

    counts = in_parallel([(lambda n=n: write(n)) for n in STAR_TABLES])
    lines_path = layout.table_path(out_root, STAR, "fact_order_items", run_month, run_id)
    rollup_rows = _write_parquet(
        sales_daily(spark.read.parquet(lines_path)).sortWithinPartitions("date_key", "sku_key"),
        layout.table_path(out_root, ROLLUP, "sales_daily", run_month, run_id),
    )
    result = _rows(spark, counts, "table_name string, row_count bigint")
    record = [{"table_name": t, "row_count": n} for t, n in counts]
    layout.commit(spark, out_root, STAR, run_month, run_id, record + [{"rollup": "sales_daily", "row_count": rollup_rows}])
    return result


def stored_star(spark: SparkSession, out_root: str, run_month: str, run_id: str | None = None) -> Star:
    """The month's stored star tables, with the daily sales rollup when the run wrote one."""
    run_id = run_id or layout.latest_run(spark, out_root, STAR, run_month)
    if run_id is None:
        raise FileNotFoundError(f"no committed star tables for {run_month} under {out_root}")
    rollup = layout.table_path(out_root, ROLLUP, "sales_daily", run_month, run_id)
    return Star.from_paths(
        spark,
        {t: layout.table_path(out_root, STAR, t, run_month, run_id) for t in STAR_TABLES},
        rollup if files.exists(spark, rollup) else None,
    )


# ------------------------------------------------------------------ step 3


def month_folder(out_root: str, *names: str) -> str:
    """The folder of a month, the last of ``names``, below the others."""
    return "/".join([out_root.rstrip("/"), *names[:-1], f"run_month={names[-1]}"])


def export_views_csv_to(spark: SparkSession, out_root: str, run_month: str, star_run: str | None = None) -> DataFrame:
    """Write each of the nine views as ``views/run_month=<month>/<view>_v.csv``; return (view_name, rows_written)."""
    star = stored_star(spark, out_root, run_month, star_run)
    folder = month_folder(out_root, VIEWS, run_month)
    views = [(name, V.STAR_VIEWS[name](star)) for name in V.VIEW_NAMES]
    written = in_parallel([(lambda n=n, df=df: write_single_csv(spark, df, folder, f"{n}_v.csv")) for n, df in views])
    counts = [(name, rows) for (name, _), rows in zip(views, written)]
    return _rows(spark, counts, "view_name string, rows_written bigint")


# ------------------------------------------------------------------ step 4


MANIFEST_SCHEMA = "run_month string, layer string, table_name string, row_count bigint"


def manifest_rows(spark: SparkSession, run_month: str, clean_counts: DataFrame, star_counts: DataFrame) -> DataFrame:
    """13 rows (run_month, layer, table_name, row_count) from the two steps' small reports."""
    rows = [(run_month, NORMALIZED, SHORT_NAMES[r["table_name"]], int(r["clean_rows"])) for r in clean_counts.collect()]
    rows += [(run_month, STAR, r["table_name"], int(r["row_count"])) for r in star_counts.collect()]
    return _rows(spark, rows, MANIFEST_SCHEMA)


def write_run_manifest(spark: SparkSession, out_root: str, run_month: str, manifest: DataFrame) -> DataFrame:
    """Replace the month's manifest; the month is complete once it has rows."""
    path = month_folder(out_root, MANIFEST, run_month)
    manifest.coalesce(1).write.mode("overwrite").parquet(path)
    return manifest


def read_manifest(spark: SparkSession, out_root: str, run_month: str) -> DataFrame | None:
    """The month's manifest, or None while the month is incomplete."""
    path = month_folder(out_root, MANIFEST, run_month)
    if not files.exists(spark, path):
        return None
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    return None if manifest.isEmpty() else manifest


def refresh_monthly_snapshot_to(
    spark: SparkSession, raw_root: str, out_root: str, run_month: str | None = None
) -> DataFrame:
    """Clean, model, export and record one run month; returns the manifest rows.

    The run month only names folders. The month's old manifest goes first, so
    the month counts as incomplete until the new one is written; an interrupted
    run is simply started again.
    """
    return _refresh(spark, read_store_tables(spark, raw_root), out_root, layout.check_run_month(run_month))[0]


def refresh_month_from_csv_to(spark: SparkSession, csv_root: str, out_root: str, run_month: str | None = None) -> DataFrame:
    """Refresh a month from the raw CSV folders that :func:`export_raw_csv_to` wrote for it below ``csv_root``.

    Returns one row per raw table that accounts for every line read: fields that did not
    parse, and clean, bad and repeated rows. A missing folder or column fails before
    anything is written.
    """
    run_month = layout.check_run_month(run_month)
    raw, _ = read_raw_csv_from(spark, csv_root, run_month, with_failures=True)
    lines = {table: Observation(f"lines_{uuid.uuid4().hex[:8]}") for table in raw}
    _, split = _refresh(spark, raw, out_root, run_month, lines)
    read = {table: observed.get for table, observed in lines.items()}
    counts = [
        (r["table_name"], read[r["table_name"]]["rows_read"], read[r["table_name"]]["cast_failures"],
         r["clean_rows"], r["bad_rows"], r["repeat_rows"])
        for r in split.collect()
    ]
    return _rows(
        spark, counts,
        "table_name string, rows_read bigint, cast_failures bigint, clean_rows bigint, bad_rows bigint, repeat_rows bigint",
    )


def _refresh(
    spark: SparkSession, raw: dict[str, DataFrame], out_root: str, run_month: str, lines: dict[str, Observation] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run all steps of a month over the raw tables; returns the manifest and the split counts."""
    run_id = layout.new_run_id()
    write_run_manifest(spark, out_root, run_month, _rows(spark, [], MANIFEST_SCHEMA))
    clean_counts = quarantine_bad_rows_to(spark, raw, out_root, run_month, run_id, lines)
    star_counts = build_star_snapshot_to(spark, out_root, run_month, run_id, run_id)
    export_views_csv_to(spark, out_root, run_month, run_id)
    manifest = manifest_rows(spark, run_month, clean_counts, star_counts)
    return write_run_manifest(spark, out_root, run_month, manifest), clean_counts


# ------------------------------------------------------------------ other jobs


def ingest_normalized_snapshot_to(spark: SparkSession, raw_root: str, out_root: str, run_month: str | None = None):
    """Load the raw tables as the month's normalized layer only when all 24 checks are 0.

    Every check runs before anything is written; on any violation nothing is
    written and the month's earlier snapshot stays current.
    """
    run_month = layout.check_run_month(run_month)
    raw = read_store_tables(spark, raw_root)
    checks = quality.load_violations(raw)
    rows = checks.collect()
    result = _rows(spark, [tuple(r) for r in rows], "table_name string, check_name string, violations bigint")
    if all(r["violations"] == 0 for r in rows):
        run_id = layout.new_run_id()
        for table in STORE_TABLES:
            path = layout.table_path(out_root, NORMALIZED, SHORT_NAMES[table], run_month, run_id)
            _write_parquet(raw[table], f"{path}/state={CLEAN}")
        layout.commit(spark, out_root, NORMALIZED, run_month, run_id, [r.asDict() for r in rows])
    return result


def export_raw_csv_to(spark: SparkSession, raw: dict[str, DataFrame], out_root: str, run_month: str) -> DataFrame:
    """Write every store table to ``raw/<table>/run_month=<month>`` as header CSV, replacing what a
    former run put there; return rows written."""
    run_month = layout.check_run_month(run_month)
    counts = in_parallel(
        [(lambda t=t: (t, write_csv_folder(raw[t], month_folder(out_root, RAW, t, run_month), RAW_CSV_ROWS))) for t in STORE_TABLES]
    )
    return _rows(spark, counts, "table_name string, rows_written bigint")


def line_counts() -> list[Column]:
    """What is counted of a table read from CSV: its lines, and the fields that did not parse."""
    failures = F.coalesce(F.sum("_cast_failures"), F.lit(0))
    return [F.count(F.lit(1)).cast("long").alias("rows_read"), failures.cast("long").alias("cast_failures")]


def read_raw_csv_from(spark: SparkSession, out_root: str, run_month: str, with_failures: bool = False):
    """Typed tables from the month's raw CSV folders and (table_name, rows_read, cast_failures).

    ``with_failures`` leaves ``_cast_failures`` in the tables, for a job that counts them on its way.
    """
    folders = {table: month_folder(out_root, RAW, table, run_month) for table in STORE_TABLES}
    for folder in folders.values():
        if not files.exists(spark, folder):
            raise FileNotFoundError(folder)
    tables = {}
    parts = []
    for table in STORE_TABLES:
        df = read_csv_table(spark, folders[table], table)
        tables[table] = df if with_failures else df.drop("_cast_failures")
        parts.append(df.agg(*line_counts()).select(F.lit(table).alias("table_name"), "rows_read", "cast_failures"))
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return tables, summary


FACT_LAYOUT_SORT = {
    "fact_orders": ["user_key", "date_key", "order_key"],
    "fact_order_items": ["order_key", "date_key"],
    "fact_exposures": ["user_key", "exp_ts"],
    "fact_events": ["user_key", "event_ts"],
}


def write_fact_layout_to(spark: SparkSession, star: Star, out_root: str, run_month: str) -> DataFrame:
    """Store the four facts split by ``month`` (yyyyMM of the day key); return rows per month.

    Rows are range-partitioned on the month and all sort columns: Spark samples
    the boundaries, so a large month, and even one busy user's month, spreads
    over many tasks and files. Each file holds a contiguous range of one month,
    sorted by key and time. Filters on month prune folders; filters on user, order or day skip
    files and row groups by their min/max statistics.
    """
    run_month = layout.check_run_month(run_month)
    run_id = layout.new_run_id()
    parts = []
    for name in ("fact_orders", "fact_order_items", "fact_exposures", "fact_events"):
        df = star.table(name).withColumn("month", F.floor(F.col("date_key") / 100).cast("int"))
        order = ["month", *FACT_LAYOUT_SORT[name]]
        ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
        path = layout.table_path(out_root, LAYOUT, name, run_month, run_id)
        ordered.write.mode("errorifexists").partitionBy("month").parquet(path)
        parts.append(
            spark.read.parquet(path)
            .groupBy("month")
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.col("month").cast("int"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = [tuple(r) for r in out.collect()]
    layout.commit(spark, out_root, LAYOUT, run_month, run_id, [dict(zip(("table_name", "month", "row_count"), r)) for r in rows])
    return _rows(spark, rows, "table_name string, month int, row_count bigint")


def register_views(spark: SparkSession, star: Star, suffix: str = "_v") -> list[str]:
    """Register the star tables and the nine views as temporary views in the session.

    A user adds a view by registering another DataFrame or SQL text over the
    same names; the views are plain temporary views, queryable with SELECT.
    """
    for name in STAR_TABLES:
        star.table(name).createOrReplaceTempView(name)
    names = []
    for name in V.VIEW_NAMES:
        V.STAR_VIEWS[name](star).createOrReplaceTempView(f"{name}{suffix}")
        names.append(f"{name}{suffix}")
    return names


# Views of a user's own, as name and SQL, that come with every month unless others are given.
USER_VIEWS = (
    (
        "weekday_orders_v",
        "SELECT weekday, channel, COUNT(*) AS orders FROM fact_orders JOIN dim_date USING (date_key) "
        "JOIN dim_users USING (user_key) GROUP BY weekday, channel",
    ),
    ("top_categories_v", "SELECT category, rev FROM category_summary_v WHERE tier = 'Top 3'"),
)


def in_order(df: DataFrame) -> DataFrame:
    """``df`` computed and stored, as one partition with the rows in their order."""
    at = "_row_order"
    rows = stored(df.withColumn(at, F.monotonically_increasing_id()), "ordered-view")
    return rows.coalesce(1).sortWithinPartitions(at).drop(at)


def export_user_views_to(
    spark: SparkSession, out_root: str, run_month: str, user_views: Sequence[tuple[str, str]] = USER_VIEWS
) -> DataFrame:
    """Register and export the nine views and a user's own; returns columns and rows written of each.

    A user's view may read the month's star tables, the nine views and views earlier in the
    list. It cannot take the name of one of these.
    """
    run_month = layout.check_run_month(run_month)
    names = register_views(spark, stored_star(spark, out_root, run_month))
    taken = {name.lower() for name in (*names, *STAR_TABLES)}
    for name, query in user_views:
        if name.lower() in taken:
            raise ValueError(f"there already is a table or view called {name}")
        spark.sql(query).createOrReplaceTempView(f"`{name}`")
        taken.add(name.lower())
        names.append(name)
    folder = month_folder(out_root, VIEWS, run_month)
    own = {name for name, _ in user_views}
    # One's own view may read whole facts; stored first, it runs in many tasks and only its rows go through one.
    frames = [in_order(spark.table(f"`{name}`")) if name in own else spark.table(f"`{name}`") for name in names]
    written = in_parallel([(lambda n=n, df=df: write_single_csv(spark, df, folder, f"{n}.csv")) for n, df in zip(names, frames)])
    rows = [(name, ",".join(df.columns), count) for name, df, count in zip(names, frames, written)]
    return _rows(spark, rows, "view_name string, column_list string, rows_written bigint")


def describe_views(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, column_list, row_count) of registered views, each queried with SELECT."""
    rows = []
    for name in names:
        df = spark.sql(f"SELECT * FROM {name}")
        rows.append((name, ",".join(df.columns), df.count()))
    return _rows(spark, rows, "view_name string, column_list string, row_count bigint")


__all__ = [
    "build_star_snapshot_to",
    "describe_views",
    "export_raw_csv_to",
    "export_user_views_to",
    "export_views_csv_to",
    "ingest_normalized_snapshot_to",
    "manifest_rows",
    "quarantine_bad_rows_to",
    "read_manifest",
    "read_raw_csv_from",
    "refresh_month_from_csv_to",
    "refresh_monthly_snapshot_to",
    "register_views",
    "stored_clean",
    "stored_star",
    "write_fact_layout_to",
    "write_run_manifest",
]
