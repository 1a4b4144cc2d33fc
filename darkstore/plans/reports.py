"""The business reports: revenue by city and category, top SKUs per store,
days of stock cover and the daily revenue trend, plus their variants.

Reports aggregate as early as possible. Revenue reports reduce order lines to
store × SKU totals before joining the dimensions, so the dimension joins run on
a table whose size follows the catalogue, not the order history. Dimension
joins carry no broadcast hint: Spark broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.functions import drop_flag, line_revenue, local_date
from darkstore.plans.star import (
    CLOSING_INVENTORY_SQL,
    DIM_SKU_SQL,
    DIM_STORE_SQL,
    FACT_ORDER_LINES_SQL,
    STAGED_LINES_SQL,
    closing_inventory,
    dim_sku,
    dim_store,
    lines_from_feed,
    order_lines_view,
)
from darkstore.sources.tables import (
    INVENTORY_SNAPSHOTS,
    ORDER_FEED,
    SKU_MASTER,
    STORE_MASTER,
    read_table,
)

AS_OF = dt.date(2026, 4, 14)
WINDOW_START = dt.date(2026, 4, 1)
WINDOW_END = dt.date(2026, 4, 14)
COVER_SENTINEL = 9999.0


# --------------------------------------------------------------------------- revenue by city, category

def header_store_revenue(headers: DataFrame, lines: DataFrame, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Line revenue per (header store, sku_id), lines joined to their order headers.

    An order with two header rows (two timestamps or stores) counts its lines once
    per header, each time under that header's store. When both sides are
    partitioned (or bucketed) on order_id the join adds no shuffle. Optional
    inclusive bounds filter headers by their local order date.
    """
    if start is not None:
        headers = headers.filter(F.col("order_date_ist") >= F.lit(start))
    if end is not None:
        headers = headers.filter(F.col("order_date_ist") <= F.lit(end))
    priced = lines.select("order_id", "sku_id", line_revenue().alias("revenue"))
    joined = headers.select("order_id", "store_id").join(priced, "order_id")
    return joined.groupBy("store_id", "sku_id").agg(F.sum("revenue").alias("revenue"))


def revenue_by_city_category_from_facts(headers: DataFrame, lines: DataFrame,
                                        stores: DataFrame, skus: DataFrame,
                                        start: dt.date | None = None,
                                        end: dt.date | None = None) -> DataFrame:
    """Revenue per (city, lower-cased category) from order headers and lines.

    Highest revenue first; orphan stores and SKUs form NULL groups.
    """
    return _city_category(header_store_revenue(headers, lines, start, end), stores, skus)


def line_header_revenue(kept: DataFrame, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Line revenue per (header store, sku_id) from deduplicated lines with order_ts.

    Each line is counted once per header of its order, under that header's
    store. Headers are counted per (order, store) before they meet the lines,
    so an order id with very many timestamps gives a line one row per store,
    not one per header. Adaptive execution splits the join if one order is hot.
    Both sides read the same deduplication shuffle, which Spark reuses.
    """
    headers = kept.select("order_id", "order_ts", "store_id").distinct()
    if start is not None:
        headers = headers.filter(local_date("order_ts") >= F.lit(start))
    if end is not None:
        headers = headers.filter(local_date("order_ts") <= F.lit(end))
    per_store = headers.groupBy("order_id", "store_id").agg(F.count(F.lit(1)).alias("_headers"))
    priced = kept.select("order_id", "sku_id", line_revenue().alias("revenue"))
    return (priced.join(per_store, "order_id").groupBy("store_id", "sku_id")
                  .agg(F.sum(F.col("revenue") * F.col("_headers")).alias("revenue")))


def _city_category(pairs: DataFrame, stores: DataFrame, skus: DataFrame) -> DataFrame:
    joined = (pairs.join(skus.select("sku_id", F.lower("category").alias("category")),
                         "sku_id", "left")
                   .join(stores.select("store_id", "city"), "store_id", "left"))
    out = (joined.groupBy("city", "category")
                 .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    return out.orderBy(F.col("revenue").desc_nulls_first(), F.col("city").asc_nulls_last(),
                       F.col("category").asc_nulls_last())


def revenue_by_city_category(kept: DataFrame, stores: DataFrame, skus: DataFrame,
                             start: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Revenue per (city, lower-cased category) from deduplicated lines with order_ts.

    Highest revenue first; orphan stores and SKUs form NULL groups. Optional
    inclusive bounds keep headers whose local order date lies between them.
    """
    return _city_category(line_header_revenue(kept, start, end), stores, skus)


# --------------------------------------------------------------------------- top SKUs

def top_skus_per_store(lines: DataFrame, n: int = 3) -> DataFrame:
    """Per store, SKUs in the top ``n`` distinct unit totals (dense rank, ties kept).

    The rank filter becomes a WindowGroupLimit, which trims each store to its
    top ranks before the shuffle, so a hot store does not ship all its SKUs.
    """
    totals = lines.groupBy("store_id", "sku_id").agg(F.sum("quantity").alias("total_units"))
    return _dense_top(totals, "store_id", n)


def _dense_top(totals: DataFrame, group: str, n: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col("total_units").desc_nulls_first())
    ranked = totals.withColumn("sales_rank", F.dense_rank().over(w))
    return (ranked.filter(F.col("sales_rank") <= n)
                  .select(group, "sku_id", F.col("total_units").cast("bigint").alias("total_units"),
                          F.col("sales_rank").cast("int").alias("sales_rank"))
                  .orderBy(F.col(group).asc_nulls_last(), "sales_rank",
                           F.col("sku_id").asc_nulls_last()))


def top_skus_per_city(lines: DataFrame, stores: DataFrame, n: int = 5) -> DataFrame:
    """Per store city (as written), SKUs in the top ``n`` distinct unit totals."""
    per_store = lines.groupBy("store_id", "sku_id").agg(F.sum("quantity").alias("units"))
    with_city = per_store.join(stores.select("store_id", "city"), "store_id", "left")
    totals = with_city.groupBy("city", "sku_id").agg(F.sum("units").alias("total_units"))
    return _dense_top(totals, "city", n)


# --------------------------------------------------------------------------- days of cover

def _cover_columns(closing, sales, days: int, sentinel: float):
    avg = F.coalesce(sales.cast("double") / F.lit(float(days)), F.lit(0.0))
    cover = F.when((avg == 0) | closing.isNull(), F.lit(sentinel)).otherwise(
        (closing * F.lit(days)).cast("double") / sales.cast("double"))
    return avg.alias("avg_daily_sales"), cover.alias("days_of_cover")


def days_of_cover(lines: DataFrame, snapshot: DataFrame, as_of: dt.date = AS_OF,
                  days: int = 7, sentinel: float = COVER_SENTINEL) -> DataFrame:
    """Closing stock on ``as_of`` over average daily units sold in the ``days`` before.

    Sales are always divided by ``days``; no sales gives average 0 and the
    sentinel cover. Pairs with sales but no snapshot on ``as_of`` are absent.
    """
    start = as_of - dt.timedelta(days=days)
    sales = (lines.filter((F.col("order_date_ist") >= F.lit(start))
                          & (F.col("order_date_ist") < F.lit(as_of)))
                  .groupBy("store_id", "sku_id").agg(F.sum("quantity").alias("sales")))
    inv = snapshot.filter(F.col("snapshot_date") == F.lit(as_of)).select(
        "store_id", "sku_id", "closing_qty")
    joined = inv.join(sales, ["store_id", "sku_id"], "left")
    avg, cover = _cover_columns(F.col("closing_qty"), F.col("sales"), days, sentinel)
    return joined.select("store_id", "sku_id", "closing_qty", avg, cover)


def days_of_cover_by_date(lines: DataFrame, snapshot: DataFrame, days: int = 7,
                          sentinel: float = COVER_SENTINEL) -> DataFrame:
    """Days of cover for every snapshot row, against the ``days`` days before its date.

    Daily sales and snapshot rows are unioned per store × SKU and a RANGE frame
    of ``days`` preceding days sums the sales before each snapshot date. Each
    window partition holds one pair's calendar, so no partition can grow hot.
    """
    daily = (lines.groupBy("store_id", "sku_id", "order_date_ist")
                  .agg(F.sum("quantity").alias("units"))
                  .filter(F.col("order_date_ist").isNotNull())
                  .select("store_id", "sku_id", F.col("order_date_ist").alias("day"),
                          F.col("units").alias("units"),
                          F.lit(None).cast("bigint").alias("closing_qty"),
                          F.lit(False).alias("is_snapshot")))
    snaps = snapshot.select("store_id", "sku_id", F.col("snapshot_date").alias("day"),
                            F.lit(None).cast("bigint").alias("units"), "closing_qty",
                            F.lit(True).alias("is_snapshot"))
    both = daily.unionByName(snaps)
    w = (Window.partitionBy("store_id", "sku_id").orderBy(F.unix_date("day"))
               .rangeBetween(-days, -1))
    summed = both.withColumn("sales", F.sum("units").over(w)).filter("is_snapshot")
    avg, cover = _cover_columns(F.col("closing_qty"), F.col("sales"), days, sentinel)
    return summed.select(F.col("day").alias("snapshot_date"), "store_id", "sku_id",
                         "closing_qty", avg, cover)


def low_cover_alerts(cover: DataFrame, skus: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Pairs whose days of cover is below ``threshold`` (the sentinel never is)."""
    low = cover.filter(F.col("days_of_cover") < F.lit(threshold))
    cats = skus.select("sku_id", F.lower("category").alias("category"))
    return low.join(cats, "sku_id", "left").select(
        "store_id", "sku_id", "category", "closing_qty", "avg_daily_sales", "days_of_cover")


# --------------------------------------------------------------------------- daily trend

def daily_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    return (lines.groupBy(*keys)
                 .agg(F.count_distinct("order_id").alias("total_orders"),
                      F.sum("quantity").alias("total_units"),
                      F.sum(line_revenue()).alias("total_revenue")))


def _trend_flags(daily: DataFrame, partition: list[str], threshold: str) -> DataFrame:
    order = F.col("sales_date").asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    prev = F.lag("total_revenue").over(w)
    out = daily.withColumn("prev_day_revenue", prev)
    return out.select(*partition, "sales_date",
                      F.col("total_orders").cast("bigint").alias("total_orders"),
                      F.col("total_units").cast("bigint").alias("total_units"),
                      F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
                      F.col("prev_day_revenue").cast("decimal(38,2)").alias("prev_day_revenue"),
                      drop_flag("prev_day_revenue", "total_revenue", threshold)
                      .alias("is_20_pct_drop_flag"))


def daily_trend(lines: DataFrame, threshold: str = "0.20") -> DataFrame:
    """Orders, units and revenue per local date, with the previous sales date's
    revenue and a flag for drops above ``threshold``.

    The lag window is unpartitioned on purpose: it sees one row per date.
    """
    daily = daily_totals(lines, ["order_date_ist"]).withColumnRenamed(
        "order_date_ist", "sales_date")
    return _trend_flags(daily, [], threshold).orderBy(F.col("sales_date").asc_nulls_last())


def trend_of_totals(totals: DataFrame, threshold: str = "0.20") -> DataFrame:
    """The daily trend from ``daily_totals`` of groups that have no order in common."""
    sums = [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in ("total_orders", "total_units", "total_revenue")]
    daily = totals.groupBy(F.col("order_date_ist").alias("sales_date")).agg(*sums)
    return _trend_flags(daily, [], threshold)


def daily_trend_by_store(lines: DataFrame, threshold: str = "0.20") -> DataFrame:
    """The daily trend and its drop flag computed separately for every store."""
    daily = daily_totals(lines, ["store_id", "order_date_ist"]).withColumnRenamed(
        "order_date_ist", "sales_date")
    return _trend_flags(daily, ["store_id"], threshold)


# --------------------------------------------------------------------------- query entry points

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines_view(lines_from_feed(read_table(spark, folder, ORDER_FEED)))


def revenue_by_city_category_query(spark: SparkSession, folder: str) -> DataFrame:
    kept = lines_from_feed(read_table(spark, folder, ORDER_FEED))
    return revenue_by_city_category(kept, dim_store(read_table(spark, folder, STORE_MASTER)),
                                    dim_sku(read_table(spark, folder, SKU_MASTER)))


def revenue_by_city_category_window_query(spark: SparkSession, folder: str) -> DataFrame:
    kept = lines_from_feed(read_table(spark, folder, ORDER_FEED))
    return revenue_by_city_category(kept, dim_store(read_table(spark, folder, STORE_MASTER)),
                                    dim_sku(read_table(spark, folder, SKU_MASTER)),
                                    start=WINDOW_START, end=WINDOW_END)


def top_skus_per_store_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_skus_per_store(_lines(spark, folder))


def top_skus_per_city_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_skus_per_city(_lines(spark, folder), dim_store(read_table(spark, folder, STORE_MASTER)))


def days_of_cover_query(spark: SparkSession, folder: str) -> DataFrame:
    return days_of_cover(_lines(spark, folder),
                         closing_inventory(read_table(spark, folder, INVENTORY_SNAPSHOTS)))


def days_of_cover_by_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return days_of_cover_by_date(_lines(spark, folder),
                                 closing_inventory(read_table(spark, folder, INVENTORY_SNAPSHOTS)))


def low_cover_alerts_query(spark: SparkSession, folder: str) -> DataFrame:
    cover = days_of_cover_query(spark, folder)
    return low_cover_alerts(cover, dim_sku(read_table(spark, folder, SKU_MASTER)))


def daily_trend_query(spark: SparkSession, folder: str) -> DataFrame:
    return daily_trend(_lines(spark, folder))


def daily_trend_by_store_query(spark: SparkSession, folder: str) -> DataFrame:
    return daily_trend_by_store(_lines(spark, folder))


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over views named like the raw tables; tests compare each
# report with its statement. The model statements of ``star`` are inlined.

DAILY_TREND_SQL = """
WITH lines AS ({lines}),
daily AS (
  SELECT order_date_ist AS sales_date, count(DISTINCT order_id) AS total_orders,
         CAST(sum(quantity) AS BIGINT) AS total_units,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_revenue
  FROM lines GROUP BY order_date_ist),
lagged AS (
  SELECT *, lag(total_revenue) OVER (ORDER BY sales_date ASC NULLS LAST) AS prev_day_revenue
  FROM daily)
SELECT sales_date, total_orders, total_units, total_revenue, prev_day_revenue,
       CASE WHEN prev_day_revenue > 0
             AND prev_day_revenue - total_revenue > 0.20 * prev_day_revenue
            THEN 1 ELSE 0 END AS is_20_pct_drop_flag
FROM lagged
"""

DAILY_TREND_BY_STORE_SQL = """
WITH lines AS ({lines}),
daily AS (
  SELECT store_id, order_date_ist AS sales_date, count(DISTINCT order_id) AS total_orders,
         CAST(sum(quantity) AS BIGINT) AS total_units,
         CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_revenue
  FROM lines GROUP BY store_id, order_date_ist),
lagged AS (
  SELECT *, lag(total_revenue) OVER (PARTITION BY store_id
                                     ORDER BY sales_date ASC NULLS LAST) AS prev_day_revenue
  FROM daily)
SELECT store_id, sales_date, total_orders, total_units, total_revenue, prev_day_revenue,
       CASE WHEN prev_day_revenue > 0
             AND prev_day_revenue - total_revenue > 0.20 * prev_day_revenue
            THEN 1 ELSE 0 END AS is_20_pct_drop_flag
FROM lagged
"""

_REVENUE_BY_CITY_CATEGORY = """
WITH kept AS ({kept}),
headers AS (SELECT DISTINCT order_id, order_ts, store_id FROM kept),
dim_store AS ({dim_store}),
dim_sku AS ({dim_sku})
SELECT st.city, lower(sk.category) AS category,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue
FROM headers h
LEFT JOIN kept l ON h.order_id = l.order_id
LEFT JOIN dim_sku sk ON sk.sku_id = l.sku_id
LEFT JOIN dim_store st ON st.store_id = h.store_id
{where}
GROUP BY st.city, lower(sk.category)
"""

TOP_SKUS_PER_STORE_SQL = """
WITH lines AS ({lines}),
totals AS (SELECT store_id, sku_id, CAST(sum(quantity) AS BIGINT) AS total_units
           FROM lines GROUP BY store_id, sku_id),
ranked AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY store_id
                          ORDER BY total_units DESC NULLS FIRST) AS INTEGER) AS sales_rank
           FROM totals)
SELECT store_id, sku_id, total_units, sales_rank FROM ranked WHERE sales_rank <= 3
"""

TOP_SKUS_PER_CITY_SQL = """
WITH lines AS ({lines}), dim_store AS ({dim_store}),
totals AS (SELECT s.city, l.sku_id, CAST(sum(l.quantity) AS BIGINT) AS total_units
           FROM lines l LEFT JOIN dim_store s ON s.store_id = l.store_id
           GROUP BY s.city, l.sku_id),
ranked AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY city
                          ORDER BY total_units DESC NULLS FIRST) AS INTEGER) AS sales_rank
           FROM totals)
SELECT city, sku_id, total_units, sales_rank FROM ranked WHERE sales_rank <= 5
"""

DAYS_OF_COVER_SQL = """
WITH lines AS ({lines}), inv AS ({closing}),
sales AS (SELECT store_id, sku_id, sum(quantity) AS sales FROM lines
          WHERE order_date_ist >= DATE '2026-04-07' AND order_date_ist < DATE '2026-04-14'
          GROUP BY store_id, sku_id)
SELECT i.store_id, i.sku_id, i.closing_qty,
       coalesce(CAST(s.sales AS DOUBLE) / 7.0, 0.0) AS avg_daily_sales,
       CASE WHEN coalesce(CAST(s.sales AS DOUBLE) / 7.0, 0.0) = 0 OR i.closing_qty IS NULL
            THEN 9999.0 ELSE CAST(i.closing_qty * 7 AS DOUBLE) / CAST(s.sales AS DOUBLE)
       END AS days_of_cover
FROM inv i LEFT JOIN sales s ON i.store_id = s.store_id AND i.sku_id = s.sku_id
WHERE i.snapshot_date = DATE '2026-04-14'
"""

DAYS_OF_COVER_BY_DATE_SQL = """
WITH lines AS ({lines}), inv AS ({closing}),
sales AS (SELECT i.snapshot_date, i.store_id, i.sku_id, sum(l.quantity) AS sales
          FROM inv i JOIN lines l ON l.store_id = i.store_id AND l.sku_id = i.sku_id
           AND l.order_date_ist >= i.snapshot_date - 7 AND l.order_date_ist < i.snapshot_date
          GROUP BY i.snapshot_date, i.store_id, i.sku_id)
SELECT i.snapshot_date, i.store_id, i.sku_id, i.closing_qty,
       coalesce(CAST(s.sales AS DOUBLE) / 7.0, 0.0) AS avg_daily_sales,
       CASE WHEN coalesce(CAST(s.sales AS DOUBLE) / 7.0, 0.0) = 0 OR i.closing_qty IS NULL
            THEN 9999.0 ELSE CAST(i.closing_qty * 7 AS DOUBLE) / CAST(s.sales AS DOUBLE)
       END AS days_of_cover
FROM inv i LEFT JOIN sales s ON i.snapshot_date = s.snapshot_date
 AND i.store_id = s.store_id AND i.sku_id = s.sku_id
"""

LOW_COVER_ALERTS_SQL = """
WITH cover AS ({cover}), dim_sku AS ({dim_sku})
SELECT c.store_id, c.sku_id, lower(d.category) AS category, c.closing_qty,
       c.avg_daily_sales, c.days_of_cover
FROM cover c LEFT JOIN dim_sku d ON d.sku_id = c.sku_id
WHERE c.days_of_cover < 2.0
"""

_models = dict(lines=FACT_ORDER_LINES_SQL, kept=STAGED_LINES_SQL, dim_store=DIM_STORE_SQL,
               dim_sku=DIM_SKU_SQL, closing=CLOSING_INVENTORY_SQL)
DAILY_TREND_SQL = DAILY_TREND_SQL.format(**_models)
DAILY_TREND_BY_STORE_SQL = DAILY_TREND_BY_STORE_SQL.format(**_models)
TOP_SKUS_PER_STORE_SQL = TOP_SKUS_PER_STORE_SQL.format(**_models)
TOP_SKUS_PER_CITY_SQL = TOP_SKUS_PER_CITY_SQL.format(**_models)
DAYS_OF_COVER_SQL = DAYS_OF_COVER_SQL.format(**_models)
DAYS_OF_COVER_BY_DATE_SQL = DAYS_OF_COVER_BY_DATE_SQL.format(**_models)
LOW_COVER_ALERTS_SQL = LOW_COVER_ALERTS_SQL.format(cover=DAYS_OF_COVER_SQL, **_models)
REVENUE_BY_CITY_CATEGORY_SQL = _REVENUE_BY_CITY_CATEGORY.format(where="", **_models)
REVENUE_BY_CITY_CATEGORY_WINDOW_SQL = _REVENUE_BY_CITY_CATEGORY.format(
    where="WHERE CAST(h.order_ts + INTERVAL 330 MINUTE AS DATE) "
          "BETWEEN DATE '2026-04-01' AND DATE '2026-04-14'", **_models)
