"""Store stock analytics from closing-stock snapshots and sales.

Per store × SKU histories are short (one row per day), so windows partitioned
by the pair are bounded by the calendar, never by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.plans.star import (
    CLOSING_INVENTORY_SQL,
    DIM_SKU_SQL,
    FACT_ORDER_LINES_SQL,
    closing_inventory,
    dim_sku,
    fact_order_lines,
)
from darkstore.sources.tables import INVENTORY_SNAPSHOTS, ORDER_FEED, SKU_MASTER, read_table

AS_OF = dt.date(2026, 4, 14)
WINDOW_START = dt.date(2026, 4, 1)
PAIR = ["store_id", "sku_id"]


def stockout_days(closing: DataFrame) -> DataFrame:
    """Pairs that closed with zero stock: days snapshotted, stock-out days, first one."""
    zero = F.col("closing_qty") == 0
    agg = closing.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("snapshot_days"),
        F.count_if(zero).alias("stockout_days"),
        F.min(F.when(zero, F.col("snapshot_date"))).alias("first_stockout"))
    return agg.filter(F.col("stockout_days") > 0).select(
        *PAIR, F.col("snapshot_days").cast("bigint").alias("snapshot_days"),
        F.col("stockout_days").cast("bigint").alias("stockout_days"), "first_stockout")


def daily_units(lines: DataFrame) -> DataFrame:
    """Units sold per (store, SKU, local date)."""
    return (lines.groupBy(*PAIR, F.col("order_date_ist").alias("snapshot_date"))
                 .agg(F.sum("quantity").alias("units_sold")))


def implied_receipts(closing: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock received per pair and day: closing − previous day's closing + units sold."""
    w = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    with_prev = (closing.select(*PAIR, "snapshot_date", "closing_qty")
                        .withColumn("_prev_date", F.lag("snapshot_date").over(w))
                        .withColumn("prev_closing_qty", F.lag("closing_qty").over(w)))
    consecutive = with_prev.filter(
        (F.datediff("snapshot_date", "_prev_date") == 1)
        & F.col("closing_qty").isNotNull() & F.col("prev_closing_qty").isNotNull())
    joined = consecutive.join(daily_units(lines), PAIR + ["snapshot_date"], "left")
    sold = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    return joined.select(
        *PAIR, "snapshot_date", "prev_closing_qty", "closing_qty", sold.alias("units_sold"),
        (F.col("closing_qty") - F.col("prev_closing_qty") + sold).cast("bigint").alias("receipts"))


def store_stock_age(closing: DataFrame, receipts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """How long the units on hand on ``as_of`` have been in the store, by day of receipt.

    ``receipts`` comes from ``implied_receipts``. Stores sell their oldest units first, so those on
    hand came last: going back from ``as_of``, each day's receipts account for units until the closing
    stock is reached. The rest is older or untraced and has a NULL day.
    """
    held = closing.where((F.col("snapshot_date") == F.lit(as_of)) & (F.col("closing_qty") > 0)).select(
        *PAIR, F.col("closing_qty").alias("held"))
    came = receipts.where((F.col("receipts") > 0) & (F.col("snapshot_date") <= F.lit(as_of))).select(
        *PAIR, F.col("snapshot_date").alias("received_on"), "receipts")
    # One more row per pair, older than all others, takes what no receipt accounts for.
    both = came.join(held, PAIR).unionByName(held.select(
        *PAIR, F.lit(None).cast("date").alias("received_on"), F.col("held").alias("receipts"), "held"))
    back = (Window.partitionBy(*PAIR).orderBy(F.col("received_on").desc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.sum("receipts").over(back) - F.col("receipts")
    return (both.withColumn("units", F.least("receipts", F.col("held") - before)).where("units > 0")
            .select(*PAIR, "received_on", F.datediff(F.lit(as_of), "received_on").alias("age_days"), "units"))


def snapshot_gaps(closing: DataFrame) -> DataFrame:
    """Calendar days missing between a pair's first and last snapshot.

    Each gap between consecutive snapshots expands to exactly its missing
    days, so the work is proportional to the output.
    """
    w = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    prev = F.lag("snapshot_date").over(w)
    gaps = (closing.select(*PAIR, "snapshot_date").withColumn("_prev", prev)
                   .filter(F.datediff("snapshot_date", "_prev") > 1))
    days = F.sequence(F.date_add("_prev", 1), F.date_sub("snapshot_date", 1))
    return gaps.select(*PAIR, F.explode(days).alias("missing_date"))


def _window_units(lines: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    d = F.col("order_date_ist")
    return lines.filter((d >= F.lit(start)) & (d < F.lit(end_exclusive)))


def sell_through_rate(closing: DataFrame, lines: DataFrame, as_of: dt.date = AS_OF,
                      start: dt.date = WINDOW_START) -> DataFrame:
    """Share of available units sold over the window: sold / (sold + final stock)."""
    final = closing.filter(F.col("snapshot_date") == F.lit(as_of)).select(*PAIR, "closing_qty")
    sold = (_window_units(lines, start, as_of + dt.timedelta(days=1))
            .groupBy(*PAIR).agg(F.sum("quantity").alias("units_sold")))
    joined = final.join(sold, PAIR, "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    denom = units + F.col("closing_qty")
    rate = F.when(F.col("closing_qty").isNotNull() & (denom > 0),
                  units.cast("double") / denom.cast("double"))
    return joined.select(*PAIR, units.alias("units_sold"), "closing_qty",
                         rate.alias("sell_through"))


def dead_stock_pairs(closing: DataFrame, lines: DataFrame, skus: DataFrame,
                     as_of: dt.date = AS_OF, start: dt.date = WINDOW_START) -> DataFrame:
    """Pairs with stock on ``as_of`` and no order line at all in the window."""
    held = closing.filter((F.col("snapshot_date") == F.lit(as_of)) & (F.col("closing_qty") > 0))
    sold = _window_units(lines, start, as_of + dt.timedelta(days=1)).select(*PAIR)
    dead = held.select(*PAIR, "closing_qty").join(sold, PAIR, "left_anti")
    cats = skus.select("sku_id", F.lower("category").alias("category"))
    return dead.join(cats, "sku_id", "left").select(*PAIR, "closing_qty", "category")


def unsnapshotted_selling_pairs(closing: DataFrame, lines: DataFrame, as_of: dt.date = AS_OF,
                                days: int = 7) -> DataFrame:
    """Pairs that sold in the ``days`` before ``as_of`` but have no snapshot that day."""
    recent = _window_units(lines, as_of - dt.timedelta(days=days), as_of).filter(
        F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
    sold = recent.groupBy(*PAIR).agg(F.sum("quantity").cast("bigint").alias("units_7d"),
                                     F.count(F.lit(1)).cast("bigint").alias("lines_7d"))
    snap = closing.filter(F.col("snapshot_date") == F.lit(as_of)).select(*PAIR)
    return sold.join(snap, PAIR, "left_anti")


# --------------------------------------------------------------------------- query entry points

def _closing(spark, folder):
    return closing_inventory(read_table(spark, folder, INVENTORY_SNAPSHOTS))


def _lines(spark, folder):
    return fact_order_lines(read_table(spark, folder, ORDER_FEED))


def stockout_days_query(spark: SparkSession, folder: str) -> DataFrame:
    return stockout_days(_closing(spark, folder))


def implied_receipts_query(spark: SparkSession, folder: str) -> DataFrame:
    return implied_receipts(_closing(spark, folder), _lines(spark, folder))


def store_stock_age_query(spark: SparkSession, folder: str) -> DataFrame:
    closing = _closing(spark, folder)
    return store_stock_age(closing, implied_receipts(closing, _lines(spark, folder)))


def snapshot_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_gaps(_closing(spark, folder))


def sell_through_rate_query(spark: SparkSession, folder: str) -> DataFrame:
    return sell_through_rate(_closing(spark, folder), _lines(spark, folder))


def dead_stock_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    return dead_stock_pairs(_closing(spark, folder), _lines(spark, folder),
                            dim_sku(read_table(spark, folder, SKU_MASTER)))


def unsnapshotted_selling_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    return unsnapshotted_selling_pairs(_closing(spark, folder), _lines(spark, folder))


# --------------------------------------------------------------------------- DuckDB statements

_CL = f"closing AS ({CLOSING_INVENTORY_SQL}), lines AS ({FACT_ORDER_LINES_SQL})"

STOCKOUT_DAYS_SQL = f"""
WITH {_CL}
SELECT store_id, sku_id, count(*) AS snapshot_days,
       count(*) FILTER (WHERE closing_qty = 0) AS stockout_days,
       min(snapshot_date) FILTER (WHERE closing_qty = 0) AS first_stockout
FROM closing GROUP BY store_id, sku_id HAVING count(*) FILTER (WHERE closing_qty = 0) > 0
"""

IMPLIED_RECEIPTS_SQL = f"""
WITH {_CL},
sales AS (SELECT store_id, sku_id, order_date_ist, sum(quantity) AS units
          FROM lines GROUP BY ALL)
SELECT c.store_id, c.sku_id, c.snapshot_date, p.closing_qty AS prev_closing_qty, c.closing_qty,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       CAST(c.closing_qty - p.closing_qty + coalesce(s.units, 0) AS BIGINT) AS receipts
FROM closing c
JOIN closing p ON p.store_id = c.store_id AND p.sku_id = c.sku_id
 AND p.snapshot_date = c.snapshot_date - 1
LEFT JOIN sales s ON s.store_id = c.store_id AND s.sku_id = c.sku_id
 AND s.order_date_ist = c.snapshot_date
WHERE c.closing_qty IS NOT NULL AND p.closing_qty IS NOT NULL
"""

STORE_STOCK_AGE_SQL = f"""
WITH held AS (SELECT store_id, sku_id, closing_qty FROM ({CLOSING_INVENTORY_SQL})
              WHERE snapshot_date = DATE '2026-04-14' AND closing_qty > 0),
came AS (SELECT r.store_id, r.sku_id, h.closing_qty AS held, r.snapshot_date AS received_on, r.receipts,
                sum(r.receipts) OVER (PARTITION BY r.store_id, r.sku_id ORDER BY r.snapshot_date DESC) AS total
         FROM ({IMPLIED_RECEIPTS_SQL}) r JOIN held h USING (store_id, sku_id)
         WHERE r.receipts > 0 AND r.snapshot_date <= DATE '2026-04-14'),
traced AS (SELECT store_id, sku_id, received_on, least(receipts, held - total + receipts) AS units FROM came)
SELECT store_id, sku_id, received_on, CAST(DATE '2026-04-14' - received_on AS INTEGER) AS age_days, CAST(units AS BIGINT) AS units
FROM traced WHERE units > 0
UNION ALL
SELECT store_id, sku_id, NULL, NULL, CAST(closing_qty - coalesce(units, 0) AS BIGINT)
FROM held LEFT JOIN (SELECT store_id, sku_id, sum(units) AS units FROM traced WHERE units > 0 GROUP BY ALL) USING (store_id, sku_id)
WHERE closing_qty > coalesce(units, 0)
"""

SNAPSHOT_GAPS_SQL = f"""
WITH {_CL},
span AS (SELECT store_id, sku_id, min(snapshot_date) AS lo, max(snapshot_date) AS hi
         FROM closing GROUP BY store_id, sku_id),
days AS (SELECT store_id, sku_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
         FROM span)
SELECT d.store_id, d.sku_id, d.d AS missing_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM closing c WHERE c.store_id = d.store_id
                  AND c.sku_id = d.sku_id AND c.snapshot_date = d.d)
"""

SELL_THROUGH_RATE_SQL = f"""
WITH {_CL},
sold AS (SELECT store_id, sku_id, sum(quantity) AS units FROM lines
         WHERE order_date_ist BETWEEN DATE '2026-04-01' AND DATE '2026-04-14' GROUP BY ALL)
SELECT c.store_id, c.sku_id, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold, c.closing_qty,
       CASE WHEN c.closing_qty IS NOT NULL AND coalesce(s.units, 0) + c.closing_qty > 0
            THEN CAST(coalesce(s.units, 0) AS DOUBLE) / (coalesce(s.units, 0) + c.closing_qty)
       END AS sell_through
FROM closing c LEFT JOIN sold s ON s.store_id = c.store_id AND s.sku_id = c.sku_id
WHERE c.snapshot_date = DATE '2026-04-14'
"""

DEAD_STOCK_PAIRS_SQL = f"""
WITH {_CL}, dim_sku AS ({DIM_SKU_SQL})
SELECT c.store_id, c.sku_id, c.closing_qty, lower(d.category) AS category
FROM closing c LEFT JOIN dim_sku d ON d.sku_id = c.sku_id
WHERE c.snapshot_date = DATE '2026-04-14' AND c.closing_qty > 0
  AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.store_id = c.store_id AND l.sku_id = c.sku_id
                  AND l.order_date_ist BETWEEN DATE '2026-04-01' AND DATE '2026-04-14')
"""

UNSNAPSHOTTED_SELLING_PAIRS_SQL = f"""
WITH {_CL}
SELECT store_id, sku_id, CAST(sum(quantity) AS BIGINT) AS units_7d, count(*) AS lines_7d
FROM lines l
WHERE order_date_ist >= DATE '2026-04-07' AND order_date_ist < DATE '2026-04-14'
  AND store_id IS NOT NULL AND sku_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM closing c WHERE c.store_id = l.store_id AND c.sku_id = l.sku_id
                  AND c.snapshot_date = DATE '2026-04-14')
GROUP BY store_id, sku_id
"""
