"""Load jobs: staging the raw CSV extracts, rebuilding the star schema,
publishing fact tables with a layout, exporting to a database, and loading
order lines batch by batch with resumable progress.

Every job replaces what it writes, so a rerun, or a restart after a stop,
leaves the same tables. Batch loads commit each batch with the parts of the table
it rewrote; a restarted job skips the batches already committed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from darkstore.functions import local_date, ntz_literal
from darkstore.operators.dedup import asc, dedup_by_key, desc_nulls_first
from darkstore.plans import reports
from darkstore.plans.star import (
    CLOSING_INVENTORY_SQL,
    DEFAULT_LOAD_TIME,
    DIM_SKU_SQL,
    DIM_STORE_SQL,
    FACT_ORDER_LINES_SQL,
    FACT_ORDERS_SQL,
    closing_inventory,
    dim_sku,
    dim_store,
    fact_order_lines,
    fact_orders,
    order_lines_view,
    table_layout,
)
from darkstore.sources.catalog import ensure_database, publish_table, table_row_counts
from darkstore.sources.csv import (
    INVENTORY_SCHEMA,
    MASTER_ALIASES,
    ORDER_ALIASES,
    SKU_MASTER_SCHEMA,
    STAGED_ORDERS_SCHEMA,
    STORE_MASTER_SCHEMA,
    align_union,
    csv_scan,
)
from darkstore.session import job_dir, new_run_dir
from darkstore.sources.jdbc import jdbc_sink, jdbc_table
from darkstore.sources.parts import PartTable
from darkstore.sources.tables import (
    INVENTORY_SNAPSHOTS,
    ORDER_FEED,
    SKU_MASTER,
    STAGED_ORDER_COLUMNS,
    STORE_MASTER,
    read_table,
)

# The five raw extracts and the staging table each feeds.
RAW_FILES = ("orders_week1", "orders_week2", "store_master", "sku_master",
             "inventory_snapshots")
STAGING_TABLES = ("stg_orders", "stg_store_master", "stg_sku_master", "stg_inventory_snapshots")
STAR_TABLES = ("dim_store", "dim_sku", "closing_inv_snapshot", "orders", "order_lines")
REPORT_TABLES = ("revenue_by_city_category", "top_skus_per_store", "days_of_cover",
                 "daily_trend")


class ModelError(RuntimeError):
    """A star-schema model failed; the message names it."""


# --------------------------------------------------------------------------- staging

def read_order_weeks(spark: SparkSession, week1: str, week2: str,
                     observations: Sequence[Observation] | None = None) -> DataFrame:
    """Both weekly order files as one staged order set, matched by column name.

    Week 1 has no promo column; it gets a NULL one, and both files are
    conformed to week 2's columns.
    """
    obs = list(observations or [None, None])
    w1 = csv_scan(spark, week1, STAGED_ORDERS_SCHEMA, ORDER_ALIASES, observation=obs[0])
    w2 = csv_scan(spark, week2, STAGED_ORDERS_SCHEMA, ORDER_ALIASES, observation=obs[1])
    return align_union([w1, w2], ensure=("promo",), columns="last")


def stage_raw_extracts(spark: SparkSession, files: Mapping[str, str], database: str,
                       root: str) -> tuple[DataFrame, dict[str, dict]]:
    """Load the five raw CSVs into the four staging tables, replacing each.

    ``files`` maps each name in ``RAW_FILES`` to a CSV path. Returns
    (table_name, rows_loaded) and, per source file, the observed row and
    failed-cast counts.
    """
    ensure_database(spark, database, f"{root}/{database}.db")
    obs = {name: Observation(name) for name in RAW_FILES}
    frames = {
        "stg_orders": read_order_weeks(spark, files["orders_week1"], files["orders_week2"],
                                       [obs["orders_week1"], obs["orders_week2"]]),
        "stg_store_master": csv_scan(spark, files["store_master"], STORE_MASTER_SCHEMA,
                                     MASTER_ALIASES["store_master"],
                                     observation=obs["store_master"]),
        "stg_sku_master": csv_scan(spark, files["sku_master"], SKU_MASTER_SCHEMA,
                                   MASTER_ALIASES["sku_master"], observation=obs["sku_master"]),
        "stg_inventory_snapshots": csv_scan(spark, files["inventory_snapshots"],
                                            INVENTORY_SCHEMA,
                                            observation=obs["inventory_snapshots"]),
    }
    for name, df in frames.items():
        publish_table(df, database, name, f"{root}/{name}")
    metrics = {name: o.get for name, o in obs.items()}
    loaded = {
        "stg_orders": metrics["orders_week1"]["rows"] + metrics["orders_week2"]["rows"],
        "stg_store_master": metrics["store_master"]["rows"],
        "stg_sku_master": metrics["sku_master"]["rows"],
        "stg_inventory_snapshots": metrics["inventory_snapshots"]["rows"],
    }
    report = spark.createDataFrame(sorted(loaded.items()), "table_name STRING, rows_loaded BIGINT")
    return report, metrics


ADDRESS_SCHEMA = "store_id STRING, address STRING, region STRING, launched_on DATE"


def stage_multiline_extract(spark: SparkSession, path: str, schema: str, table: str, database: str,
                            root: str) -> tuple[DataFrame, dict[str, int]]:
    """Replace a staging table with a CSV extract whose quoted text may hold line breaks.

    ``path`` is a file or a folder of files, each of which one task reads as a whole. Returns the table
    read by name, and the observed row and failed-cast counts, which the table
    ``<table>_load`` keeps.
    """
    ensure_database(spark, database, f"{root}/{database}.db")
    observed = Observation(table)
    frame = csv_scan(spark, path, schema, observation=observed, multiline=True)
    staged = publish_table(frame, database, table, f"{root}/{table}")
    counts = observed.get
    publish_table(spark.createDataFrame(sorted(counts.items()), "measure string, row_count long"), database,
                  f"{table}_load", f"{root}/{table}_load")
    return staged, counts


# --------------------------------------------------------------------------- star schema

def star_models(orders: DataFrame, stores: DataFrame, skus: DataFrame, snapshots: DataFrame,
                now: dt.datetime | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The five star-schema models over staging frames, by output table name."""
    now = now or DEFAULT_LOAD_TIME
    return {
        "dim_store": lambda: dim_store(stores, now),
        "dim_sku": lambda: dim_sku(skus, now),
        "closing_inv_snapshot": lambda: closing_inventory(snapshots, now),
        "orders": lambda: fact_orders(orders, now),
        "order_lines": lambda: fact_order_lines(orders),
    }


def build_star_schema(spark: SparkSession, orders: DataFrame, stores: DataFrame,
                      skus: DataFrame, snapshots: DataFrame, database: str, root: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """Rebuild the two dimensions and three facts; return each table's row count.

    The dimensions are plain tables; the snapshot fact is partitioned by
    date; order headers and lines are bucketed and sorted by order_id alike,
    so joining them later needs no shuffle. Each table is replaced.
    """
    ensure_database(spark, database, f"{root}/{database}.db")
    for name, model in star_models(orders, stores, skus, snapshots, now).items():
        try:
            publish_table(model(), database, name, f"{root}/{name}", **table_layout(name, orders))
        except Exception as exc:
            raise ModelError(f"star-schema model {name} failed: {exc}") from exc
    return table_row_counts(spark, database, STAR_TABLES)


def stored_table(spark: SparkSession, database: str, root: str, name: str) -> DataFrame:
    """A table by name, or from its folder when this session has not registered it
    (a job restarted in a new session with a session-scoped catalog)."""
    if spark.catalog.tableExists(f"{database}.{name}"):
        return spark.table(f"{database}.{name}")
    return spark.read.parquet(f"{root}/{name}")


def build_star_from_staging(spark: SparkSession, database: str, root: str,
                            now: dt.datetime | None = None) -> DataFrame:
    """Rebuild the star schema from the staging tables of ``database``."""
    def t(name: str) -> DataFrame:
        return stored_table(spark, database, root, name)
    return build_star_schema(spark, t("stg_orders"), t("stg_store_master"), t("stg_sku_master"),
                             t("stg_inventory_snapshots"), database, root, now)


def publish_layout_tables(spark: SparkSession, feed: DataFrame, snapshots: DataFrame,
                          database: str, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Publish the three facts by name with their layout; row counts read back by name."""
    ensure_database(spark, database, f"{root}/{database}.db")
    staged = feed.select("order_id", "order_ts", "store_id", "sku_id", "quantity",
                         "unit_price", "promo")
    models = {"orders": lambda: fact_orders(staged, now),
              "order_lines": lambda: fact_order_lines(staged),
              "closing_inv_snapshot": lambda: closing_inventory(snapshots, now)}
    for name, model in models.items():
        publish_table(model(), database, name, f"{root}/{name}", **table_layout(name, feed))
    return table_row_counts(spark, database, list(models))


# --------------------------------------------------------------------------- end to end

def write_reports(spark: SparkSession, database: str, root: str) -> None:
    """Write the four reports as tables from the published star schema."""
    def t(name: str) -> DataFrame:
        return stored_table(spark, database, root, name)
    lines = t("order_lines")
    results = {
        "revenue_by_city_category": reports.revenue_by_city_category_from_facts(
            t("orders"), lines, t("dim_store"), t("dim_sku")),
        "top_skus_per_store": reports.top_skus_per_store(lines),
        "days_of_cover": reports.days_of_cover(lines, t("closing_inv_snapshot")),
        "daily_trend": reports.daily_trend(lines),
    }
    for name, df in results.items():
        publish_table(df, database, name, f"{root}/{name}")


#: What each report adds up for its control total.
REPORT_TOTALS = {"revenue_by_city_category": "revenue", "top_skus_per_store": "total_units",
                 "days_of_cover": "closing_qty", "daily_trend": "total_revenue"}


def report_totals(spark: SparkSession, database: str) -> DataFrame:
    """report_name, row_count and control_total of the four report tables, read back by name."""
    parts = [spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count"), F.sum(column).cast("decimal(38,2)")
                                                   .alias("control_total"))
             .select(F.lit(name).alias("report_name"), "row_count", "control_total") for name, column in REPORT_TOTALS.items()]
    return reduce(DataFrame.unionByName, parts)


def end_to_end_refresh(spark: SparkSession, files: Mapping[str, str], database: str,
                       root: str, now: dt.datetime | None = None,
                       steps: Sequence[str] = ("stage", "star", "reports")) -> DataFrame:
    """Stage the raw extracts, rebuild the star schema and write the four reports.

    Every step replaces its tables, so running the job again, or again after a
    stop between steps, gives the same thirteen tables. ``steps`` runs a subset
    (a restart may begin at any step whose inputs exist). Returns
    (table_name, row_count) for every table written.
    """
    if "stage" in steps:
        stage_raw_extracts(spark, files, database, root)
    if "star" in steps:
        build_star_from_staging(spark, database, root, now)
    if "reports" in steps:
        write_reports(spark, database, root)
    written = [n for n in STAGING_TABLES + STAR_TABLES + REPORT_TABLES
               if spark.catalog.tableExists(f"{database}.{n}")]
    return table_row_counts(spark, database, written)


# --------------------------------------------------------------------------- database export

def export_order_lines(lines: DataFrame, url: str, table: str, batch_size: int = 1000,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Replace ``table`` in the database at ``url`` with the order lines; read it back."""
    jdbc_sink(lines, url, table, batch_size, properties)
    back = jdbc_table(lines.sparkSession, url, table, properties, split_by="order_id")
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in lines.schema.fields])


# --------------------------------------------------------------------------- batch merges

LINE_KEY = ["order_id", "sku_id"]
# Order ids in one part of a keyed line table: a few million lines.
ORDERS_PER_PART = 1_000_000


def latest_arrival_order() -> list[Column]:
    """A later-arriving version of a line wins; ties fall to the line's values."""
    return [desc_nulls_first("ingested_at"), asc("order_ts"), asc("store_id"),
            asc("quantity"), asc("unit_price"), asc("promo")]


def latest_order_ts_order() -> list[Column]:
    """The order-line fact's rule: the latest order_ts wins (NULL counts as latest)."""
    return [desc_nulls_first("order_ts"), asc("store_id"), asc("quantity"),
            asc("unit_price"), asc("promo")]


def arrival_dates(feed: DataFrame) -> list[dt.date]:
    """The distinct arrival dates of the feed, in order (one batch each)."""
    rows = feed.select(F.to_date("ingested_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def arrival_batch(feed: DataFrame, day: dt.date) -> DataFrame:
    """Feed rows that arrived on ``day``; a range predicate the Parquet scan can use."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return feed.filter((F.col("ingested_at") >= ntz_literal(start))
                       & (F.col("ingested_at") < ntz_literal(end)))


def keep_first(order: Sequence[Column], key: Sequence[str] = tuple(LINE_KEY)) -> Callable[[DataFrame], DataFrame]:
    """Reduce rows to one per key, the first in ``order``.

    Keeping the first row in a total order is associative and idempotent, so merging batches one
    by one equals deduplicating them all at once, and merging a batch twice changes nothing.
    """
    return lambda rows: dedup_by_key(rows, list(key), list(order))


def order_range(width: int = ORDERS_PER_PART) -> Column:
    """The range of ``width`` order ids that a line belongs to. Ids rise with time, so a day has few."""
    return F.floor(F.col("order_id") / width).cast("bigint")


def load_in_batches(feed: DataFrame, root: str, order: Sequence[Column], max_batches: int | None = None,
                    width: int = ORDERS_PER_PART) -> DataFrame:
    """Merge the feed into a keyed table one arrival day at a time, resumably.

    The table below ``root`` is split by ranges of order ids, and a day adds its lines to those it
    has any for; reading keeps one version of each line. Each day is committed with its number of rows. A restarted job goes on with the
    first day that is missing or has other rows by now, and does it and all later days.
    ``max_batches`` bounds the days of one invocation. Returns the current keyed table.
    """
    staged = feed.select("order_id", "order_ts", "store_id", "sku_id", "quantity",
                         "unit_price", "promo", "ingested_at")
    table = PartTable(feed.sparkSession, f"{root}/lines", staged.schema, order_range(width), keep_first(order))
    sizes = {r.day: r.n for r in staged.groupBy(F.to_date("ingested_at").alias("day")).agg(F.count("*").alias("n"))
             .where("day is not null").orderBy("day").collect()}
    done = {commit.batch: commit.size for commit in table.commits()}
    days = list(sizes)
    first = next((i for i, day in enumerate(days) if done.get(day.toordinal()) != sizes[day]), len(days))
    for day in days[first:None if max_batches is None else first + max_batches]:
        table.add(arrival_batch(staged, day), day.toordinal(), sizes[day])
    return table.read()


def upserted_lines_view(state: DataFrame) -> DataFrame:
    """The keyed upsert table with its id, local order date and arrival time."""
    ident = F.concat(F.col("order_id").cast("string"), F.lit("__"), F.col("sku_id"))
    return state.select(ident.alias("id"), "order_id", "store_id", "sku_id", "quantity",
                        "unit_price", "promo", local_date("order_ts").alias("order_date_ist"),
                        "ingested_at")


def upsert_order_lines(feed: DataFrame, root: str, max_batches: int | None = None,
                       width: int = ORDERS_PER_PART) -> DataFrame:
    """Order lines kept current batch by batch: a later-arriving version replaces a line."""
    return upserted_lines_view(load_in_batches(feed, root, latest_arrival_order(), max_batches, width))


def resume_daily_loads(feed: DataFrame, root: str, max_batches: int | None = None,
                       width: int = ORDERS_PER_PART) -> DataFrame:
    """The order-line fact loaded one arrival day at a time, resuming after a stop."""
    return order_lines_view(load_in_batches(feed, root, latest_order_ts_order(), max_batches, width))


# --------------------------------------------------------------------------- query entry points

DATABASE = "darkstore"
EMBEDDED_DB_URL = "jdbc:derby:memory:darkstore_export;create=true"


def build_star_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema from the raw extracts into a fresh run folder."""
    root = new_run_dir(spark, "build_star_schema")
    feed = read_table(spark, folder, ORDER_FEED)
    orders = feed.select(*STAGED_ORDER_COLUMNS)
    return build_star_schema(spark, orders, read_table(spark, folder, STORE_MASTER),
                             read_table(spark, folder, SKU_MASTER),
                             read_table(spark, folder, INVENTORY_SNAPSHOTS), DATABASE, root)


def publish_layout_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_dir(spark, "publish_layout_tables")
    return publish_layout_tables(spark, read_table(spark, folder, ORDER_FEED),
                                 read_table(spark, folder, INVENTORY_SNAPSHOTS), DATABASE, root)


def reports_from_published_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema, then write the four reports from its tables alone."""
    build_star_schema_query(spark, folder)
    write_reports(spark, DATABASE, new_run_dir(spark, "published_reports"))
    return report_totals(spark, DATABASE)


def export_order_lines_to_database_query(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order lines to an embedded in-process database and read them back."""
    lines = fact_order_lines(read_table(spark, folder, ORDER_FEED))
    return export_order_lines(lines, EMBEDDED_DB_URL, "ORDER_LINES")


def upsert_order_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the keyed table of this feed up to date; days that are loaded already stay as they are."""
    return upsert_order_lines(read_table(spark, folder, ORDER_FEED), job_dir(spark, "upsert_order_lines", folder))


def resume_daily_loads_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the days of this feed that are not loaded yet, also after a stop."""
    return resume_daily_loads(read_table(spark, folder, ORDER_FEED), job_dir(spark, "resume_daily_loads", folder))


# --------------------------------------------------------------------------- DuckDB statements

UPSERT_ORDER_LINES_SQL = """
SELECT CAST(order_id AS VARCHAR) || '__' || sku_id AS id, order_id, store_id, sku_id, quantity,
       unit_price, promo, CAST(order_ts + INTERVAL 330 MINUTE AS DATE) AS order_date_ist,
       ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, sku_id
             ORDER BY ingested_at DESC NULLS FIRST, order_ts ASC NULLS LAST,
                      store_id ASC NULLS LAST, quantity ASC NULLS LAST,
                      unit_price ASC NULLS LAST, promo ASC NULLS LAST) AS rn
      FROM order_feed)
WHERE rn = 1
"""

RESUME_DAILY_LOADS_SQL = FACT_ORDER_LINES_SQL
EXPORT_ORDER_LINES_TO_DATABASE_SQL = FACT_ORDER_LINES_SQL

BUILD_STAR_SCHEMA_SQL = f"""
SELECT 'dim_store' AS table_name, count(*) AS row_count FROM ({DIM_STORE_SQL})
UNION ALL SELECT 'dim_sku', count(*) FROM ({DIM_SKU_SQL})
UNION ALL SELECT 'closing_inv_snapshot', count(*) FROM ({CLOSING_INVENTORY_SQL})
UNION ALL SELECT 'orders', count(*) FROM ({FACT_ORDERS_SQL})
UNION ALL SELECT 'order_lines', count(*) FROM ({FACT_ORDER_LINES_SQL})
"""

REPORTS_FROM_PUBLISHED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count, CAST(sum({column}) AS DECIMAL(38,2)) AS control_total FROM ({sql})"
    for (name, column), sql in zip(REPORT_TOTALS.items(), (
        reports.REVENUE_BY_CITY_CATEGORY_SQL, reports.TOP_SKUS_PER_STORE_SQL, reports.DAYS_OF_COVER_SQL, reports.DAILY_TREND_SQL)))

PUBLISH_LAYOUT_TABLES_SQL = f"""
SELECT 'orders' AS table_name, count(*) AS row_count FROM ({FACT_ORDERS_SQL})
UNION ALL SELECT 'order_lines', count(*) FROM ({FACT_ORDER_LINES_SQL})
UNION ALL SELECT 'closing_inv_snapshot', count(*) FROM ({CLOSING_INVENTORY_SQL})
"""
