"""Data-quality jobs: key audits, orphan and late lines, dedup reconciliation,
and the quarantine of order lines that cannot be trusted.

Key constraints cannot be declared on Parquet tables, so they are checked
instead: an audit returns the offending key values with their counts, and an
empty result means the key holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from darkstore.functions import line_revenue, local_date
from darkstore.operators.dedup import key_audit
from darkstore.plans.star import (
    DATABASE,
    DIM_SKU_SQL,
    DIM_STORE_SQL,
    FACT_ORDER_LINES_SQL,
    FACT_ORDERS_SQL,
    dim_sku,
    dim_store,
    fact_order_lines,
    fact_orders,
)
from darkstore.session import new_run_dir
from darkstore.sources.catalog import ensure_database, name_folder, publish_table
from darkstore.sources.tables import (
    ORDER_FEED,
    ORDER_FEED_COLUMNS,
    SKU_MASTER,
    STORE_MASTER,
    read_table,
)

WINDOW_START = dt.date(2026, 4, 1)
WINDOW_END = dt.date(2026, 4, 14)


# --------------------------------------------------------------------------- key audits

def audit_order_keys(headers: DataFrame) -> DataFrame:
    """Order ids that are NULL or carried by more than one header row."""
    return key_audit(headers, ["order_id"], null_keys_fail=True).select(
        "order_id", F.col("row_count").cast("bigint").alias("row_count"))


def audit_line_keys(feed: DataFrame) -> DataFrame:
    """(order_id, sku_id) values that repeat or have a NULL part, with distinct row counts.

    Exact re-sent copies give one distinct row; corrections give more.
    """
    audit = key_audit(feed, ["order_id", "sku_id"], distinct_col="distinct_rows",
                      null_keys_fail=True)
    return audit.select("order_id", "sku_id", F.col("row_count").cast("bigint").alias("row_count"),
                        F.col("distinct_rows").cast("bigint").alias("distinct_rows"))


def audit_master_keys(store_master: DataFrame, sku_master: DataFrame) -> DataFrame:
    """Repeated ids in the raw masters and whether their rows conflict."""
    def one(df: DataFrame, table: str, key: str) -> DataFrame:
        audit = key_audit(df, [key], distinct_col="distinct_rows")
        return audit.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                            F.col("row_count").cast("bigint").alias("row_count"),
                            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                            (F.col("distinct_rows") > 1).alias("conflicting"))
    return one(store_master, "store_master", "store_id").unionByName(
        one(sku_master, "sku_master", "sku_id"))


# --------------------------------------------------------------------------- orphans, lateness

def orphan_order_lines(lines: DataFrame, stores: DataFrame, skus: DataFrame) -> DataFrame:
    """Lines whose store or SKU is missing from the master data."""
    known_store = stores.select("store_id", F.lit(True).alias("_store_known"))
    known_sku = skus.select("sku_id", F.lit(True).alias("_sku_known"))
    flagged = (lines.join(known_store, "store_id", "left").join(known_sku, "sku_id", "left"))
    no_store = F.col("_store_known").isNull()
    no_sku = F.col("_sku_known").isNull()
    missing = (F.when(no_store & no_sku, F.lit("both")).when(no_store, F.lit("store"))
                .otherwise(F.lit("sku")))
    return flagged.filter(no_store | no_sku).select(
        "order_id", "sku_id", "id", "store_id", line_revenue().alias("revenue"),
        missing.alias("missing"))


def _delay_seconds() -> F.Column:
    return F.unix_micros(F.col("ingested_at").cast("timestamp")) / 1_000_000 - \
        F.unix_micros(F.col("order_ts").cast("timestamp")) / 1_000_000


def late_arrival_lines(feed: DataFrame, late_hours: int = 2) -> DataFrame:
    """Per local order date: lines, lines later than ``late_hours``, lines arriving on
    a later local day, and the largest delay in whole minutes."""
    timed = feed.filter(F.col("order_ts").isNotNull()).select(
        local_date("order_ts").alias("sales_date"), _delay_seconds().alias("_delay"),
        local_date("ingested_at").alias("_arrival_date"))
    agg = timed.groupBy("sales_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_delay") > late_hours * 3600).alias("late_lines"),
        F.count_if(F.col("_arrival_date") > F.col("sales_date")).alias("next_day_lines"),
        F.max("_delay").alias("_max_delay"))
    return agg.select("sales_date", F.col("lines").cast("bigint").alias("lines"),
                      F.col("late_lines").cast("bigint").alias("late_lines"),
                      F.col("next_day_lines").cast("bigint").alias("next_day_lines"),
                      F.floor(F.col("_max_delay") / 60).cast("bigint").alias("max_delay_minutes"))


def dedup_revenue_reconciliation(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per local date, raw revenue against revenue after line deduplication.

    Raw and kept lines are unioned and aggregated once, so no join is needed
    and a NULL date is an ordinary group.
    """
    raw = feed.select(local_date("order_ts").alias("sales_date"),
                      line_revenue().alias("_rev"), F.lit(True).alias("_raw"))
    kept = lines.select(F.col("order_date_ist").alias("sales_date"),
                        line_revenue().alias("_rev"), F.lit(False).alias("_raw"))
    both = raw.unionByName(kept)
    is_raw, is_kept = F.col("_raw"), ~F.col("_raw")
    agg = both.groupBy("sales_date").agg(
        F.count_if(is_raw).alias("raw_lines"), F.count_if(is_kept).alias("kept_lines"),
        F.sum(F.when(is_raw, F.col("_rev"))).alias("raw_revenue"),
        F.sum(F.when(is_kept, F.col("_rev"))).alias("_kept_rev"))
    kept_rev = F.when(F.col("kept_lines") == 0, F.lit(0)).otherwise(
        F.col("_kept_rev")).cast("decimal(38,2)")
    return agg.filter(F.col("raw_lines") > 0).select(
        "sales_date", F.col("raw_lines").cast("bigint").alias("raw_lines"),
        F.col("kept_lines").cast("bigint").alias("kept_lines"),
        F.col("raw_revenue").cast("decimal(38,2)").alias("raw_revenue"),
        kept_rev.alias("kept_revenue"),
        (F.col("raw_revenue") - kept_rev).cast("decimal(38,2)").alias("removed_revenue"))


# --------------------------------------------------------------------------- quarantine

def quarantine_reason(start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> F.Column:
    """The first check an order line fails, or NULL for a clean line."""
    d = local_date("order_ts")
    return (F.when(F.col("store_id").isNull() | F.col("sku_id").isNull(), F.lit("null_key"))
             .when(F.col("order_ts").isNull(), F.lit("null_order_ts"))
             .when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), F.lit("bad_quantity"))
             .when(F.coalesce(F.col("unit_price") <= 0, F.lit(True)), F.lit("bad_price"))
             .when((d < F.lit(start)) | (d > F.lit(end)), F.lit("outside_window")))


def split_order_lines(feed: DataFrame, path: str) -> dict[str, int]:
    """Write clean lines and quarantined lines (with their reason) in one pass.

    Both land in one Parquet table partitioned by ``lane`` (clean / quarantine),
    so the feed is read once. Returns the row count of each lane.
    """
    flagged = feed.select(*ORDER_FEED_COLUMNS, quarantine_reason().alias("reason"))
    lane = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    flagged.withColumn("lane", lane).write.mode("overwrite").partitionBy("lane").parquet(path)
    written = feed.sparkSession.read.parquet(path)
    counts = {r["lane"]: r["n"] for r in written.groupBy("lane").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    return {"clean": counts.get("clean", 0), "quarantine": counts.get("quarantine", 0)}


def quarantine_order_lines(feed: DataFrame, database: str, root: str) -> DataFrame:
    """Replace the tables ``clean_order_lines``, ``quarantined_order_lines`` and ``order_line_lanes``.

    The last one has the row count of the other two. Returns the quarantined lines by name.
    """
    spark, path = feed.sparkSession, f"{root}/order_lines_split"
    ensure_database(spark, database, f"{root}/{database}.db")
    counts = split_order_lines(feed, path)
    schema = feed.select(*ORDER_FEED_COLUMNS).schema
    name_folder(spark, database, "clean_order_lines", f"{path}/lane=clean", schema)
    failed = name_folder(spark, database, "quarantined_order_lines", f"{path}/lane=quarantine",
                         StructType([*schema, StructField("reason", StringType())]))
    publish_table(spark.createDataFrame(sorted(counts.items()), "lane string, row_count long"), database,
                  "order_line_lanes", f"{root}/order_line_lanes")
    return failed


# --------------------------------------------------------------------------- query entry points

def audit_order_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    return audit_order_keys(fact_orders(read_table(spark, folder, ORDER_FEED)))


def audit_line_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    return audit_line_keys(read_table(spark, folder, ORDER_FEED))


def audit_master_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    return audit_master_keys(read_table(spark, folder, STORE_MASTER),
                             read_table(spark, folder, SKU_MASTER))


def orphan_order_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_order_lines(fact_order_lines(read_table(spark, folder, ORDER_FEED)),
                              dim_store(read_table(spark, folder, STORE_MASTER)),
                              dim_sku(read_table(spark, folder, SKU_MASTER)))


def late_arrival_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_lines(read_table(spark, folder, ORDER_FEED))


def dedup_revenue_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_table(spark, folder, ORDER_FEED)
    return dedup_revenue_reconciliation(feed, fact_order_lines(feed))


def order_line_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed into clean and quarantined lines; return the quarantined ones."""
    return quarantine_order_lines(read_table(spark, folder, ORDER_FEED), DATABASE,
                                  new_run_dir(spark, "order_line_quarantine"))


# --------------------------------------------------------------------------- DuckDB statements

AUDIT_ORDER_KEYS_SQL = f"""
WITH headers AS ({FACT_ORDERS_SQL})
SELECT order_id, count(*) AS row_count FROM headers GROUP BY order_id
HAVING count(*) >= 2 OR order_id IS NULL
"""

AUDIT_LINE_KEYS_SQL = """
SELECT order_id, sku_id, count(*) AS row_count,
       count(DISTINCT (order_id, order_ts, store_id, sku_id, quantity, unit_price, promo,
                       src_file, ingested_at)) AS distinct_rows
FROM order_feed GROUP BY order_id, sku_id HAVING count(*) >= 2 OR sku_id IS NULL
"""

AUDIT_MASTER_KEYS_SQL = """
SELECT 'store_master' AS table_name, store_id AS key_value, count(*) AS row_count,
       count(DISTINCT (store_id, name, city, region, launched_on)) AS distinct_rows,
       count(DISTINCT (store_id, name, city, region, launched_on)) > 1 AS conflicting
FROM store_master GROUP BY store_id HAVING count(*) >= 2
UNION ALL
SELECT 'sku_master', sku_id, count(*),
       count(DISTINCT (sku_id, name, category, mrp, pack_size)),
       count(DISTINCT (sku_id, name, category, mrp, pack_size)) > 1
FROM sku_master GROUP BY sku_id HAVING count(*) >= 2
"""

ORPHAN_ORDER_LINES_SQL = f"""
WITH lines AS ({FACT_ORDER_LINES_SQL}), dim_store AS ({DIM_STORE_SQL}), dim_sku AS ({DIM_SKU_SQL}),
f AS (SELECT l.*, s.store_id IS NULL AS no_store, k.sku_id IS NULL AS no_sku
      FROM lines l LEFT JOIN dim_store s ON s.store_id = l.store_id
      LEFT JOIN dim_sku k ON k.sku_id = l.sku_id)
SELECT order_id, sku_id, id, store_id, CAST(quantity * unit_price AS DECIMAL(38,2)) AS revenue,
       CASE WHEN no_store AND no_sku THEN 'both' WHEN no_store THEN 'store' ELSE 'sku' END
         AS missing
FROM f WHERE no_store OR no_sku
"""

LATE_ARRIVAL_LINES_SQL = """
WITH t AS (SELECT CAST(order_ts + INTERVAL 330 MINUTE AS DATE) AS sales_date,
                  epoch(ingested_at) - epoch(order_ts) AS delay,
                  CAST(ingested_at + INTERVAL 330 MINUTE AS DATE) AS arrival
           FROM order_feed WHERE order_ts IS NOT NULL)
SELECT sales_date, count(*) AS lines, count(*) FILTER (WHERE delay > 7200) AS late_lines,
       count(*) FILTER (WHERE arrival > sales_date) AS next_day_lines,
       CAST(floor(max(delay) / 60) AS BIGINT) AS max_delay_minutes
FROM t GROUP BY sales_date
"""

DEDUP_REVENUE_RECONCILIATION_SQL = f"""
WITH lines AS ({FACT_ORDER_LINES_SQL}),
raw AS (SELECT CAST(order_ts + INTERVAL 330 MINUTE AS DATE) AS sales_date, count(*) AS raw_lines,
               sum(quantity * unit_price) AS raw_revenue FROM order_feed GROUP BY 1),
kept AS (SELECT order_date_ist AS sales_date, count(*) AS kept_lines,
                sum(quantity * unit_price) AS kept_revenue FROM lines GROUP BY 1)
SELECT r.sales_date, r.raw_lines, coalesce(k.kept_lines, 0) AS kept_lines,
       CAST(r.raw_revenue AS DECIMAL(38,2)) AS raw_revenue,
       CAST(CASE WHEN k.kept_lines IS NULL THEN 0 ELSE k.kept_revenue END AS DECIMAL(38,2))
         AS kept_revenue,
       CAST(r.raw_revenue - CASE WHEN k.kept_lines IS NULL THEN 0 ELSE k.kept_revenue END
            AS DECIMAL(38,2)) AS removed_revenue
FROM raw r LEFT JOIN kept k ON k.sales_date IS NOT DISTINCT FROM r.sales_date
"""

ORDER_LINE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN store_id IS NULL OR sku_id IS NULL THEN 'null_key'
      WHEN order_ts IS NULL THEN 'null_order_ts'
      WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
      WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
      WHEN CAST(order_ts + INTERVAL 330 MINUTE AS DATE) < DATE '2026-04-01'
        OR CAST(order_ts + INTERVAL 330 MINUTE AS DATE) > DATE '2026-04-14' THEN 'outside_window'
    END AS reason
  FROM order_feed)
WHERE reason IS NOT NULL
"""
