"""Star-schema models: two dimensions and three facts built from staging.

* ``dim_store`` / ``dim_sku``: one current row per id from duplicated masters.
* ``closing_inventory``: one closing-stock row per day and store × SKU.
* ``fact_order_lines``: one row per order and SKU after removing repeated lines.
* ``fact_orders``: order headers (units, revenue, line count) from those lines.

Line deduplication is a ``row_number() == 1`` window on (order_id, sku_id).
Spark plans it with a partial WindowGroupLimit before the shuffle, so repeated
copies of a line collapse on the map side: a line re-sent millions of times
costs one row of shuffle per map task. Order headers are a grouped aggregate
with map-side partial sums, so even an order holding a large share of all
lines is combined before its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.functions import line_revenue, local_date, local_time, ntz_literal
from darkstore.operators.dedup import asc, dedup_by_key, desc_nulls_first
from darkstore.session import new_run_dir, shared_dir
from darkstore.sources.catalog import ensure_database, publish_table
from darkstore.sources.tables import (
    INVENTORY_SNAPSHOTS,
    ORDER_FEED,
    SKU_MASTER,
    STORE_MASTER,
    read_table,
    staged_orders,
)

# Load time stamped on rebuilt tables when the caller gives none; fixed so that
# reruns produce identical tables.
DEFAULT_LOAD_TIME = dt.datetime(2026, 4, 15, 0, 0, 0)

ORDER_LINE_COLUMNS = ("id", "order_id", "store_id", "sku_id", "quantity", "unit_price",
                      "promo", "order_date_ist")


def _stamp(now: dt.datetime | None):
    return local_time(ntz_literal(now or DEFAULT_LOAD_TIME)).alias("updated_timestamp")


# --------------------------------------------------------------------------- dimensions

def dim_store(store_master: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One row per store_id: the first by name, city, region, launched_on (NULLs last)."""
    kept = dedup_by_key(store_master, ["store_id"],
                        [asc("name"), asc("city"), asc("region"), asc("launched_on")])
    return kept.select("store_id", "name", "city", "region", "launched_on", _stamp(now))


def dim_sku(sku_master: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One row per sku_id: the first by name, category, mrp, pack_size (NULLs last).

    Category casing and spaces are kept as delivered; reports lower-case it.
    """
    kept = dedup_by_key(sku_master, ["sku_id"],
                        [asc("name"), asc("category"), asc("mrp"), asc("pack_size")])
    return kept.select("sku_id", "name", "category", "mrp", "pack_size", _stamp(now))


# --------------------------------------------------------------------------- snapshot fact

def closing_inventory(snapshots: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One row per (snapshot_date, store_id, sku_id) with the lowest reported quantity.

    ``min`` skips NULLs, so the result is NULL only when every report is NULL.
    A plain aggregate (map-side partial min) rather than a window: repeated keys
    are combined before the shuffle.
    """
    agg = (snapshots.groupBy("snapshot_date", "store_id", "sku_id")
                    .agg(F.min("closing_qty").alias("closing_qty")))
    ident = F.concat(F.date_format("snapshot_date", "yyyy-MM-dd"), F.lit("__"),
                     F.col("store_id"), F.lit("__"), F.col("sku_id"))
    return agg.select(ident.alias("id"), "store_id", "sku_id", "snapshot_date",
                      F.col("closing_qty").cast("bigint").alias("closing_qty"), _stamp(now))


# --------------------------------------------------------------------------- order facts

def dedup_lines(staged: DataFrame) -> DataFrame:
    """Staged lines reduced to one per (order_id, sku_id), keeping order_ts.

    The latest order_ts wins (a NULL order_ts counts as latest); ties go to
    store_id, quantity, unit_price, promo ascending with NULLs last.
    """
    return dedup_by_key(staged, ["order_id", "sku_id"],
                        [desc_nulls_first("order_ts"), asc("store_id"), asc("quantity"),
                         asc("unit_price"), asc("promo")])


def lines_from_feed(feed: DataFrame) -> DataFrame:
    """Deduplicated order lines (with order_ts) straight from the order feed."""
    return dedup_lines(staged_orders(feed))


def order_lines_view(kept: DataFrame) -> DataFrame:
    """Deduplicated lines in the published order-line layout."""
    ident = F.concat(F.col("order_id").cast("string"), F.lit("__"), F.col("sku_id"))
    return kept.select(ident.alias("id"), "order_id", "store_id", "sku_id", "quantity",
                       "unit_price", "promo", local_date("order_ts").alias("order_date_ist"))


def fact_order_lines(feed: DataFrame) -> DataFrame:
    """The order-line fact: one row per (order_id, sku_id) with its local order date."""
    return order_lines_view(lines_from_feed(feed))


def order_headers(kept: DataFrame, now: dt.datetime | None = None,
                  with_stamp: bool = True) -> DataFrame:
    """Order headers from kept lines: one row per (order_id, order_ts, store_id).

    ``sku_count`` counts lines, not distinct SKUs; an order whose lines carry two
    timestamps or stores yields two headers, which the key audit reports.
    """
    agg = (kept.groupBy("order_id", "order_ts", "store_id")
               .agg(F.sum("quantity").alias("units_sold"),
                    F.sum(line_revenue()).alias("total_revenue"),
                    F.count(F.lit(1)).alias("sku_count")))
    cols = [F.col("order_id"), F.col("order_ts"), F.col("store_id"),
            F.col("units_sold").cast("bigint").alias("units_sold"),
            F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
            F.col("sku_count").cast("bigint").alias("sku_count"),
            local_time("order_ts").alias("order_ts_ist"),
            local_date("order_ts").alias("order_date_ist")]
    if with_stamp:
        cols.append(_stamp(now))
    return agg.select(*cols)


def fact_orders(feed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The order header fact built from the deduplicated order lines."""
    return order_headers(lines_from_feed(feed), now)


def fact_orders_literal_dedup(feed: DataFrame) -> DataFrame:
    """Order headers when lines are deduplicated per (store_id, sku_id).

    This keeps only the latest line ever sold per store and SKU, so most lines
    vanish. It exists to measure how much revenue such a store × SKU rule loses
    against line-level deduplication; ``fact_orders`` is the accurate fact.
    """
    staged = staged_orders(feed)
    kept = dedup_by_key(staged, ["store_id", "sku_id"],
                        [desc_nulls_first("order_ts"), asc("order_id"), asc("quantity"),
                         asc("unit_price"), asc("promo")])
    return order_headers(kept, with_stamp=False)


# --------------------------------------------------------------------------- query entry points
# Each model query writes its table with the model's layout into a fresh run
# folder under the shared folder, and returns the table read back by name.

DATABASE = "darkstore"
ORDER_LAYOUT = {"partition_by": ["order_date_ist"], "bucket_by": ["order_id"],
                "sort_by": ["order_id"]}

# Lines in one bucket of the order facts, all dates together. One task of a join by order_id reads them.
LINES_PER_BUCKET = 4_000_000

LAYOUT = {
    "dim_store": {},
    "dim_sku": {},
    "closing_inv_snapshot": {"partition_by": ["snapshot_date"]},
    "orders": ORDER_LAYOUT,
    "order_lines": ORDER_LAYOUT,
    "allocation_ledger": {},
}


def table_layout(name: str, feed: DataFrame) -> dict:
    """The layout of table ``name``, with the buckets that the lines of ``feed`` call for."""
    layout = LAYOUT[name]
    if "bucket_by" not in layout:
        return layout
    return {**layout, "buckets": feed.count() // LINES_PER_BUCKET + 1}


def publish_model(spark: SparkSession, df: DataFrame, name: str, feed: DataFrame | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` in its layout; return it read back by name.

    Order facts need the ``feed`` that they come from, to set their buckets.
    """
    root = new_run_dir(spark, name)
    ensure_database(spark, DATABASE, f"{shared_dir(spark)}/darkstore/{DATABASE}.db")
    return publish_table(df, DATABASE, name, f"{root}/{name}", **(LAYOUT[name] if feed is None else table_layout(name, feed)))


def dim_store_query(spark: SparkSession, folder: str) -> DataFrame:
    return publish_model(spark, dim_store(read_table(spark, folder, STORE_MASTER)), "dim_store")


def dim_sku_query(spark: SparkSession, folder: str) -> DataFrame:
    return publish_model(spark, dim_sku(read_table(spark, folder, SKU_MASTER)), "dim_sku")


def closing_inventory_query(spark: SparkSession, folder: str) -> DataFrame:
    return publish_model(spark, closing_inventory(read_table(spark, folder, INVENTORY_SNAPSHOTS)),
                         "closing_inv_snapshot")


def fact_order_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_table(spark, folder, ORDER_FEED)
    return publish_model(spark, fact_order_lines(feed), "order_lines", feed)


def fact_orders_query(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_table(spark, folder, ORDER_FEED)
    return publish_model(spark, fact_orders(feed), "orders", feed)


def fact_orders_literal_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    return fact_orders_literal_dedup(read_table(spark, folder, ORDER_FEED))


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over views named like the raw tables; tests compare each
# model with its statement.

STAGED_LINES_SQL = """
WITH ranked AS (
  SELECT order_id, order_ts, store_id, sku_id, quantity, unit_price, promo,
         row_number() OVER (PARTITION BY order_id, sku_id
                            ORDER BY order_ts DESC NULLS FIRST, store_id ASC NULLS LAST,
                                     quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                                     promo ASC NULLS LAST) AS rn
  FROM order_feed)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

FACT_ORDER_LINES_SQL = f"""
WITH kept AS ({STAGED_LINES_SQL})
SELECT CAST(order_id AS VARCHAR) || '__' || sku_id AS id, order_id, store_id, sku_id,
       quantity, unit_price, promo,
       CAST(order_ts + INTERVAL 330 MINUTE AS DATE) AS order_date_ist
FROM kept
"""

FACT_ORDERS_SQL = f"""
WITH kept AS ({STAGED_LINES_SQL})
SELECT order_id, order_ts, store_id,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_revenue,
       count(*) AS sku_count,
       order_ts + INTERVAL 330 MINUTE AS order_ts_ist,
       CAST(order_ts + INTERVAL 330 MINUTE AS DATE) AS order_date_ist,
       TIMESTAMP '2026-04-15 05:30:00' AS updated_timestamp
FROM kept GROUP BY order_id, order_ts, store_id
"""

FACT_ORDERS_LITERAL_DEDUP_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, sku_id
                               ORDER BY order_ts DESC NULLS FIRST, order_id ASC NULLS LAST,
                                        quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                                        promo ASC NULLS LAST) AS rn
  FROM order_feed)
SELECT order_id, order_ts, store_id,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_revenue,
       count(*) AS sku_count,
       order_ts + INTERVAL 330 MINUTE AS order_ts_ist,
       CAST(order_ts + INTERVAL 330 MINUTE AS DATE) AS order_date_ist
FROM ranked WHERE rn = 1 GROUP BY order_id, order_ts, store_id
"""

DIM_STORE_SQL = """
SELECT store_id, name, city, region, launched_on,
       TIMESTAMP '2026-04-15 05:30:00' AS updated_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY store_id
             ORDER BY name NULLS LAST, city NULLS LAST, region NULLS LAST,
                      launched_on NULLS LAST) AS rn FROM store_master)
WHERE rn = 1
"""

DIM_SKU_SQL = """
SELECT sku_id, name, category, mrp, pack_size,
       TIMESTAMP '2026-04-15 05:30:00' AS updated_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY sku_id
             ORDER BY name NULLS LAST, category NULLS LAST, mrp NULLS LAST,
                      pack_size NULLS LAST) AS rn FROM sku_master)
WHERE rn = 1
"""

CLOSING_INVENTORY_SQL = """
SELECT strftime(snapshot_date, '%Y-%m-%d') || '__' || store_id || '__' || sku_id AS id,
       store_id, sku_id, snapshot_date, CAST(min(closing_qty) AS BIGINT) AS closing_qty,
       TIMESTAMP '2026-04-15 05:30:00' AS updated_timestamp
FROM inventory_snapshots GROUP BY snapshot_date, store_id, sku_id
"""
