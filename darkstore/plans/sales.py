"""Sales analytics over the order-line and order-header facts.

All of these start from the deduplicated order lines. Per-order measures
(basket size, order value) are aggregates on order_id with map-side partial
merging. Catalogue joins come after the lines are reduced to per-SKU or
per-store totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.functions import is_blank, line_revenue, safe_ratio
from darkstore.operators.running import skew_safe_running_sum
from darkstore.plans.star import (
    DIM_SKU_SQL,
    DIM_STORE_SQL,
    FACT_ORDER_LINES_SQL,
    FACT_ORDERS_SQL,
    dim_sku,
    dim_store,
    lines_from_feed,
    order_headers,
    order_lines_view,
)
from darkstore.session import shared_dir
from darkstore.sources.tables import ORDER_FEED, ORDER_STATUS, SKU_MASTER, STORE_MASTER, read_table

WEEK1 = (dt.date(2026, 4, 1), dt.date(2026, 4, 7))
WEEK2 = (dt.date(2026, 4, 8), dt.date(2026, 4, 14))


def store_daily_revenue(lines: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue per (store, local date); orphans kept."""
    return (lines.groupBy("store_id", F.col("order_date_ist").alias("sales_date"))
                 .agg(F.count_distinct("order_id").cast("bigint").alias("orders"),
                      F.count(F.lit(1)).cast("bigint").alias("lines"),
                      F.sum("quantity").cast("bigint").alias("units"),
                      F.sum(line_revenue()).cast("decimal(38,2)").alias("revenue")))


#: What became of an order line; the first that any message states counts.
OUTCOMES = ("cancelled", "refunded", "delivered")


def settled_revenue(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Revenue per store and local date, in all and by what became of the lines.

    ``messages`` are status messages about orders (NULL sku_id) and single lines. They are reduced to one
    row per order and line before they meet the lines, so no line counts twice. Lines without a
    known outcome are open.
    """
    status = F.array_position(F.array(*map(F.lit, OUTCOMES)), F.lower("status"))
    known = messages.select("order_id", "sku_id", status.alias("outcome")).where("outcome > 0")
    orders = known.where("sku_id is null").groupBy("order_id").agg(F.min("outcome").alias("of_order"))
    single = known.where("sku_id is not null").groupBy("order_id", "sku_id").agg(F.min("outcome").alias("of_line"))
    settled = (lines.select("order_id", "sku_id", "store_id", F.col("order_date_ist").alias("sales_date"), line_revenue().alias("revenue"))
               .join(single, ["order_id", "sku_id"], "left").join(orders, "order_id", "left")
               .withColumn("outcome", F.coalesce(F.least("of_line", "of_order"), F.lit(0))))

    def total(name: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias(f"{name}_revenue")

    number = {name: i for i, name in enumerate(("open", *OUTCOMES))}
    return settled.groupBy("store_id", "sales_date").agg(total("gross", F.lit(True)), *[
        total(name, F.col("outcome") == number[name]) for name in ("delivered", "refunded", "cancelled", "open")])


def hourly_order_profile(headers: DataFrame) -> DataFrame:
    """Orders and revenue per local hour of day (NULL hour for NULL timestamps)."""
    return (headers.groupBy(F.hour("order_ts_ist").cast("int").alias("local_hour"))
                   .agg(F.count_distinct("order_id").cast("bigint").alias("orders"),
                        F.sum("total_revenue").cast("decimal(38,2)").alias("revenue")))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders and revenue per basket size (lines per order)."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("basket_lines"), F.sum(line_revenue()).alias("order_revenue"))
    agg = per_order.groupBy("basket_lines").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_revenue").alias("revenue"))
    return agg.select(F.col("basket_lines").cast("bigint").alias("basket_lines"),
                      F.col("orders").cast("bigint").alias("orders"),
                      F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                      safe_ratio("revenue", "orders").alias("avg_order_value"))


def promo_revenue_share(lines: DataFrame) -> DataFrame:
    """Share of each local date's revenue from lines carrying a promotion code."""
    promo = ~is_blank("promo", any_whitespace=True)
    rev = line_revenue()
    agg = lines.groupBy(F.col("order_date_ist").alias("sales_date")).agg(
        F.count_if(promo).alias("promo_lines"),
        F.sum(F.when(promo, rev)).alias("promo_revenue"),
        F.sum(rev).alias("total_revenue"))
    promo_rev = F.coalesce(F.col("promo_revenue"), F.lit(0)).cast("decimal(38,2)")
    return agg.select("sales_date", F.col("promo_lines").cast("bigint").alias("promo_lines"),
                      promo_rev.alias("promo_revenue"),
                      F.col("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
                      safe_ratio(promo_rev, "total_revenue").alias("promo_share"))


def price_above_mrp(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Lines sold above the SKU's maximum retail price, with the excess charged."""
    priced = lines.join(skus.select("sku_id", "mrp"), "sku_id")
    over = priced.filter(F.col("unit_price").isNotNull() & F.col("mrp").isNotNull()
                         & (F.col("unit_price") > F.col("mrp")))
    excess = line_revenue("quantity", F.col("unit_price") - F.col("mrp"))
    return over.select("order_id", "sku_id", "id", "store_id", "quantity", "unit_price", "mrp",
                       excess.alias("excess"))


def discount_depth_by_category(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Realised price over list price per lower-cased category, weighted by units.

    Lines are reduced to per-SKU sums first; list value is mrp × units, which
    is exact since mrp is one value per SKU.
    """
    sold = lines.filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
    per_sku = sold.groupBy("sku_id").agg(F.count(F.lit(1)).alias("lines"),
                                         F.sum(line_revenue()).alias("revenue"),
                                         F.sum("quantity").alias("units"))
    cats = skus.filter(F.col("mrp").isNotNull()).select(
        "sku_id", "mrp", F.lower("category").alias("category"))
    joined = per_sku.join(cats, "sku_id")
    agg = joined.groupBy("category").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
        F.sum(line_revenue("units", "mrp")).alias("list_value"))
    return agg.select("category", F.col("lines").cast("bigint").alias("lines"),
                      F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                      F.col("list_value").cast("decimal(38,2)").alias("list_value"),
                      safe_ratio("revenue", "list_value").alias("price_ratio"))


def week_over_week_store_revenue(lines: DataFrame, week1=WEEK1, week2=WEEK2) -> DataFrame:
    """Each store's revenue in the two local weeks and the relative change."""
    d = F.col("order_date_ist")
    in1 = d.between(F.lit(week1[0]), F.lit(week1[1]))
    in2 = d.between(F.lit(week2[0]), F.lit(week2[1]))
    rev = line_revenue()
    agg = (lines.filter(in1 | in2).groupBy("store_id")
                .agg(F.count_if(in1).alias("n1"), F.count_if(in2).alias("n2"),
                     F.sum(F.when(in1, rev)).alias("r1"), F.sum(F.when(in2, rev)).alias("r2")))
    w1 = F.when(F.col("n1") == 0, F.lit(0)).otherwise(F.col("r1")).cast("decimal(38,2)")
    w2 = F.when(F.col("n2") == 0, F.lit(0)).otherwise(F.col("r2")).cast("decimal(38,2)")
    out = agg.select("store_id", w1.alias("week1_revenue"), w2.alias("week2_revenue"))
    change = safe_ratio(F.col("week2_revenue") - F.col("week1_revenue"), "week1_revenue")
    return out.withColumn("change_ratio", change)


def sku_abc_classes(lines: DataFrame, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """A/B/C classes by cumulative share of line revenue, largest SKUs first.

    The cumulative revenue is a running sum over every SKU in one global order;
    it is computed chunk by chunk, so no task sees the whole catalogue. The
    revenue per SKU is checkpointed, so the total needs no second pass over the lines.
    """
    shared_dir(lines.sparkSession)
    per_sku = (lines.groupBy("sku_id").agg(F.sum(line_revenue()).alias("revenue"))
                    .filter(F.col("revenue").isNotNull()).checkpoint(eager=True))
    total = per_sku.agg(F.sum("revenue")).scalar()
    cum = skew_safe_running_sum(per_sku, [],
                                [F.col("revenue").desc(), F.col("sku_id").asc_nulls_last()],
                                "revenue", "_cum")
    share = F.col("_cum").cast("double") / total.cast("double")
    cls = (F.when(F.col("cumulative_share") <= a_share, F.lit("A"))
            .when(F.col("cumulative_share") <= b_share, F.lit("B")).otherwise(F.lit("C")))
    return (cum.select("sku_id", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                       share.alias("cumulative_share"))
               .withColumn("abc_class", cls))


def order_baskets(lines: DataFrame) -> DataFrame:
    """The distinct (order_id, sku_id) rows of the lines.

    They stay rows, so an order of any size is spread over tasks. They are
    checkpointed into the shared folder: the affinity job reads them several
    times, and they are far smaller than the lines.
    """
    shared_dir(lines.sparkSession)
    return lines.select("order_id", "sku_id").distinct().checkpoint(eager=True)


def sku_pair_affinity(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """SKU pairs bought together in at least ``min_orders`` orders, with support and lift.

    A pair can only reach ``min_orders`` if both SKUs do, so baskets are first
    cut down to frequent SKUs (a semi-join; Spark broadcasts the SKU list only
    below its size threshold). Pairs are then formed within each order by a
    self-join on order_id, which adaptive execution splits if one order is hot,
    and counted with map-side partial aggregation; an order's pairs grow with
    its number of frequent SKUs, not with the data.
    """
    baskets = order_baskets(lines)
    n_orders = baskets.select("order_id").distinct().count()
    items = baskets.filter(F.col("sku_id").isNotNull())
    per_sku = items.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders_x"))
    frequent = per_sku.filter(F.col("orders_x") >= min_orders)
    kept = items.join(frequent.select("sku_id"), "sku_id", "left_semi")
    a = kept.select("order_id", F.col("sku_id").alias("sku_a"))
    b = kept.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = (a.join(b, "order_id").filter(F.col("sku_a") < F.col("sku_b"))
              .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
              .filter(F.col("orders_together") >= min_orders))
    fa = frequent.select(F.col("sku_id").alias("sku_a"), F.col("orders_x").alias("orders_a"))
    fb = frequent.select(F.col("sku_id").alias("sku_b"), F.col("orders_x").alias("orders_b"))
    joined = pairs.join(fa, "sku_a").join(fb, "sku_b")
    together = F.col("orders_together").cast("double")
    n = F.lit(float(n_orders))
    return joined.select(
        "sku_a", "sku_b", F.col("orders_together").cast("bigint").alias("orders_together"),
        (together / n).alias("support"),
        (together * n / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
        .alias("lift"))


def store_category_mix(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Each store's revenue per lower-cased category, with its share of the store total."""
    per_pair = lines.groupBy("store_id", "sku_id").agg(F.sum(line_revenue()).alias("revenue"))
    cats = skus.select("sku_id", F.lower("category").alias("category"))
    mix = (per_pair.join(cats, "sku_id", "left")
                   .groupBy("store_id", "category").agg(F.sum("revenue").alias("revenue")))
    # One window partition per store holds one row per category.
    joined = mix.withColumn("_store_total",
                            F.sum("revenue").over(Window.partitionBy("store_id")))
    share = safe_ratio("revenue", "_store_total")
    return joined.select("store_id", "category",
                         F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                         share.alias("share"))


def revenue_rollup_region_city(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines, units and revenue by (region, city), region subtotals and a grand total."""
    per_store = lines.groupBy("store_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum("quantity").alias("units"),
                                              F.sum(line_revenue()).alias("revenue"))
    joined = per_store.join(stores.select("store_id", "region", "city"), "store_id", "left")
    rolled = joined.rollup("region", "city").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("city"))
              .when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "region", "city",
                         F.col("lines").cast("bigint").alias("lines"),
                         F.col("units").cast("bigint").alias("units"),
                         F.col("revenue").cast("decimal(38,2)").alias("revenue"))


def revenue_anomaly_days(daily: DataFrame, start: dt.date = WEEK1[0], end: dt.date = WEEK2[1],
                         z_limit: float = 2.5, min_days: int = 3) -> DataFrame:
    """Store days whose revenue lies more than ``z_limit`` sample deviations from
    the store's own mean over the window.

    A store's statistics come from a window over its daily rows, at most one per
    calendar day, so no partition grows with the data.
    """
    rows = daily.filter(F.col("store_id").isNotNull() & F.col("revenue").isNotNull()
                        & F.col("sales_date").between(F.lit(start), F.lit(end)))
    w = Window.partitionBy("store_id")
    rev = F.col("revenue").cast("double")
    stats = (rows.withColumn("mean_revenue", F.avg(rev).over(w))
                 .withColumn("stddev_revenue", F.stddev_samp(rev).over(w))
                 .withColumn("_days", F.count(F.lit(1)).over(w)))
    usable = stats.filter((F.col("_days") >= min_days) & (F.col("stddev_revenue") > 0))
    z = (rev - F.col("mean_revenue")) / F.col("stddev_revenue")
    return (usable.withColumn("z", z).filter(F.abs("z") > z_limit)
                  .select("store_id", "sales_date", "revenue", "mean_revenue",
                          "stddev_revenue", "z"))


# --------------------------------------------------------------------------- query entry points

def _kept(spark, folder):
    return lines_from_feed(read_table(spark, folder, ORDER_FEED))


def _lines(spark, folder):
    return order_lines_view(_kept(spark, folder))


def store_daily_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return store_daily_revenue(_lines(spark, folder))


def settled_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return settled_revenue(_lines(spark, folder), read_table(spark, folder, ORDER_STATUS))


def revenue_anomaly_days_query(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_anomaly_days(store_daily_revenue(_lines(spark, folder)))


def hourly_order_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_order_profile(order_headers(_kept(spark, folder), with_stamp=False))


def basket_size_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_distribution(_lines(spark, folder))


def promo_revenue_share_query(spark: SparkSession, folder: str) -> DataFrame:
    return promo_revenue_share(_lines(spark, folder))


def price_above_mrp_query(spark: SparkSession, folder: str) -> DataFrame:
    return price_above_mrp(_lines(spark, folder), dim_sku(read_table(spark, folder, SKU_MASTER)))


def discount_depth_by_category_query(spark: SparkSession, folder: str) -> DataFrame:
    return discount_depth_by_category(_lines(spark, folder),
                                      dim_sku(read_table(spark, folder, SKU_MASTER)))


def week_over_week_store_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return week_over_week_store_revenue(_lines(spark, folder))


def sku_abc_classes_query(spark: SparkSession, folder: str) -> DataFrame:
    return sku_abc_classes(_lines(spark, folder))


def sku_pair_affinity_query(spark: SparkSession, folder: str) -> DataFrame:
    return sku_pair_affinity(_lines(spark, folder))


def store_category_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    return store_category_mix(_lines(spark, folder), dim_sku(read_table(spark, folder, SKU_MASTER)))


def revenue_rollup_region_city_query(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_rollup_region_city(_lines(spark, folder),
                                      dim_store(read_table(spark, folder, STORE_MASTER)))


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over views named like the raw tables.

_L = f"lines AS ({FACT_ORDER_LINES_SQL})"

STORE_DAILY_REVENUE_SQL = f"""
WITH {_L}
SELECT store_id, order_date_ist AS sales_date, count(DISTINCT order_id) AS orders,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM lines GROUP BY store_id, order_date_ist
"""

SETTLED_REVENUE_SQL = f"""
WITH outcomes AS (
    SELECT l.store_id, l.order_date_ist AS sales_date, coalesce(l.quantity * l.unit_price, 0) AS revenue,
           min(CASE lower(m.status) WHEN 'cancelled' THEN 1 WHEN 'refunded' THEN 2 WHEN 'delivered' THEN 3 END) AS outcome
    FROM ({FACT_ORDER_LINES_SQL}) l LEFT JOIN order_status m ON m.order_id = l.order_id AND (m.sku_id = l.sku_id OR m.sku_id IS NULL)
    GROUP BY l.order_id, l.sku_id, l.store_id, l.order_date_ist, l.quantity, l.unit_price)
SELECT store_id, sales_date, CAST(sum(revenue) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(revenue) FILTER (outcome = 3), 0) AS DECIMAL(38,2)) AS delivered_revenue,
       CAST(coalesce(sum(revenue) FILTER (outcome = 2), 0) AS DECIMAL(38,2)) AS refunded_revenue,
       CAST(coalesce(sum(revenue) FILTER (outcome = 1), 0) AS DECIMAL(38,2)) AS cancelled_revenue,
       CAST(coalesce(sum(revenue) FILTER (outcome IS NULL), 0) AS DECIMAL(38,2)) AS open_revenue
FROM outcomes GROUP BY store_id, sales_date
"""

HOURLY_ORDER_PROFILE_SQL = f"""
WITH headers AS ({FACT_ORDERS_SQL})
SELECT CAST(hour(order_ts_ist) AS INTEGER) AS local_hour, count(DISTINCT order_id) AS orders,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue
FROM headers GROUP BY hour(order_ts_ist)
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_L},
per_order AS (SELECT order_id, count(*) AS basket_lines,
                     sum(quantity * unit_price) AS order_revenue FROM lines GROUP BY order_id)
SELECT basket_lines, count(*) AS orders, CAST(sum(order_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(order_revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM per_order GROUP BY basket_lines
"""

PROMO_REVENUE_SHARE_SQL = f"""
WITH {_L},
flagged AS (SELECT *, promo IS NOT NULL
                   AND regexp_replace(promo, '^\\s+|\\s+$', '', 'g') <> '' AS is_promo
            FROM lines),
agg AS (SELECT order_date_ist AS sales_date, count(*) FILTER (WHERE is_promo) AS promo_lines,
               CAST(coalesce(sum(quantity * unit_price) FILTER (WHERE is_promo), 0)
                    AS DECIMAL(38,2)) AS promo_revenue,
               CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_revenue
        FROM flagged GROUP BY order_date_ist)
SELECT *, CASE WHEN total_revenue = 0 THEN NULL
               ELSE CAST(promo_revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE) END
          AS promo_share
FROM agg
"""

PRICE_ABOVE_MRP_SQL = f"""
WITH {_L}, dim_sku AS ({DIM_SKU_SQL})
SELECT l.order_id, l.sku_id, l.id, l.store_id, l.quantity, l.unit_price, d.mrp,
       CAST((l.unit_price - d.mrp) * l.quantity AS DECIMAL(38,2)) AS excess
FROM lines l JOIN dim_sku d ON d.sku_id = l.sku_id
WHERE l.unit_price IS NOT NULL AND d.mrp IS NOT NULL AND l.unit_price > d.mrp
"""

DISCOUNT_DEPTH_BY_CATEGORY_SQL = f"""
WITH {_L}, dim_sku AS ({DIM_SKU_SQL}),
agg AS (SELECT lower(d.category) AS category, count(*) AS lines,
               CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue,
               CAST(sum(l.quantity * d.mrp) AS DECIMAL(38,2)) AS list_value
        FROM lines l LEFT JOIN dim_sku d ON d.sku_id = l.sku_id
        WHERE l.quantity > 0 AND l.unit_price IS NOT NULL AND d.mrp IS NOT NULL
        GROUP BY lower(d.category))
SELECT *, CASE WHEN list_value = 0 THEN NULL
               ELSE CAST(revenue AS DOUBLE) / CAST(list_value AS DOUBLE) END AS price_ratio
FROM agg
"""

WEEK_OVER_WEEK_STORE_REVENUE_SQL = f"""
WITH {_L},
agg AS (
  SELECT store_id,
    CAST(CASE WHEN count(*) FILTER (WHERE order_date_ist BETWEEN DATE '2026-04-01'
                                     AND DATE '2026-04-07') = 0 THEN 0
         ELSE sum(quantity * unit_price) FILTER (WHERE order_date_ist BETWEEN DATE '2026-04-01'
                                                 AND DATE '2026-04-07') END
         AS DECIMAL(38,2)) AS week1_revenue,
    CAST(CASE WHEN count(*) FILTER (WHERE order_date_ist BETWEEN DATE '2026-04-08'
                                     AND DATE '2026-04-14') = 0 THEN 0
         ELSE sum(quantity * unit_price) FILTER (WHERE order_date_ist BETWEEN DATE '2026-04-08'
                                                 AND DATE '2026-04-14') END
         AS DECIMAL(38,2)) AS week2_revenue
  FROM lines WHERE order_date_ist BETWEEN DATE '2026-04-01' AND DATE '2026-04-14'
  GROUP BY store_id)
SELECT *, CASE WHEN week1_revenue = 0 THEN NULL
               ELSE CAST(week2_revenue - week1_revenue AS DOUBLE) / CAST(week1_revenue AS DOUBLE)
          END AS change_ratio
FROM agg
"""

SKU_ABC_CLASSES_SQL = f"""
WITH {_L},
per_sku AS (SELECT sku_id, sum(quantity * unit_price) AS revenue FROM lines GROUP BY sku_id
            HAVING sum(quantity * unit_price) IS NOT NULL),
cum AS (SELECT sku_id, revenue,
               CAST(sum(revenue) OVER (ORDER BY revenue DESC, sku_id ASC NULLS LAST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_share
        FROM per_sku)
SELECT sku_id, CAST(revenue AS DECIMAL(38,2)) AS revenue, cumulative_share,
       CASE WHEN cumulative_share <= 0.80 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM cum
"""

SKU_PAIR_AFFINITY_SQL = f"""
WITH {_L},
baskets AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE sku_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM lines),
per_sku AS (SELECT sku_id, count(*) AS orders_x FROM baskets GROUP BY sku_id),
pairs AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
          GROUP BY a.sku_id, b.sku_id HAVING count(*) >= 20)
SELECT p.sku_a, p.sku_b, p.orders_together,
       CAST(p.orders_together AS DOUBLE) / n.n AS support,
       CAST(p.orders_together AS DOUBLE) * n.n / (CAST(x.orders_x AS DOUBLE) * y.orders_x) AS lift
FROM pairs p JOIN per_sku x ON x.sku_id = p.sku_a JOIN per_sku y ON y.sku_id = p.sku_b, n
"""

STORE_CATEGORY_MIX_SQL = f"""
WITH {_L}, dim_sku AS ({DIM_SKU_SQL}),
mix AS (SELECT l.store_id, lower(d.category) AS category,
               sum(l.quantity * l.unit_price) AS revenue
        FROM lines l LEFT JOIN dim_sku d ON d.sku_id = l.sku_id
        GROUP BY l.store_id, lower(d.category)),
tot AS (SELECT store_id, sum(revenue) AS total FROM mix GROUP BY store_id)
SELECT m.store_id, m.category, CAST(m.revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN t.total <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM mix m LEFT JOIN tot t ON t.store_id IS NOT DISTINCT FROM m.store_id
"""

REVENUE_ROLLUP_REGION_CITY_SQL = f"""
WITH {_L}, dim_store AS ({DIM_STORE_SQL}),
j AS (SELECT s.region, s.city, l.quantity, l.unit_price
      FROM lines l LEFT JOIN dim_store s ON s.store_id = l.store_id)
SELECT CASE WHEN grouping(region, city) = 0 THEN 'city'
            WHEN grouping(region, city) = 1 THEN 'region' ELSE 'total' END AS level,
       region, city, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM j GROUP BY ROLLUP (region, city)
"""

REVENUE_ANOMALY_DAYS_SQL = f"""
WITH daily AS ({STORE_DAILY_REVENUE_SQL}),
rows AS (SELECT * FROM daily WHERE store_id IS NOT NULL AND revenue IS NOT NULL
         AND sales_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-14'),
stats AS (SELECT *, avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY store_id) AS mean_revenue,
                 stddev_samp(CAST(revenue AS DOUBLE)) OVER (PARTITION BY store_id) AS stddev_revenue,
                 count(*) OVER (PARTITION BY store_id) AS days
          FROM rows)
SELECT store_id, sales_date, revenue, mean_revenue, stddev_revenue,
       (CAST(revenue AS DOUBLE) - mean_revenue) / stddev_revenue AS z
FROM stats WHERE days >= 3 AND stddev_revenue > 0
  AND abs((CAST(revenue AS DOUBLE) - mean_revenue) / stddev_revenue) > 2.5
"""
