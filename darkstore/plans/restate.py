"""Keeping the published order lines right when lines arrive after their day has closed.

The table ``order_lines`` is laid out by sales date. One pass over the feed tells for every version
of a line from which day of arrivals on it is published, and until which. That gives the sales dates
that each day's arrivals change. Only those dates get new files, which are a filter of the versions;
the table's other partitions stay where they are.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.functions import line_revenue, local_date
from darkstore.plans.loads import LINE_KEY, latest_order_ts_order
from darkstore.plans.star import DATABASE, ORDER_LINE_COLUMNS
from darkstore.session import new_run_dir, shared_dir
from darkstore.sources.catalog import ensure_database
from darkstore.sources.parts import NO_VALUE
from darkstore.sources.tables import ORDER_FEED, STAGED_ORDER_COLUMNS, read_table

DATE = "order_date_ist"


def line_versions(feed: DataFrame) -> DataFrame:
    """Every version of a line that is ever published, from ``run_date`` until ``until`` (exclusive).

    Of the rows that have arrived for an order and SKU, the first by the order-line fact's rule is
    published. So a row is published from its arrival until one before it in that order arrives.
    ``entered`` and ``left`` tell whether that shows in the published columns.
    """
    ranked = Window.partitionBy(*LINE_KEY).orderBy(*latest_order_ts_order(), "run_date")
    line = F.struct("store_id", "quantity", "unit_price", "promo", DATE)
    return (feed.select(*STAGED_ORDER_COLUMNS, local_date("order_ts").alias(DATE), local_date("ingested_at").alias("run_date"))
            .where("run_date is not null")
            .withColumn("until", F.min("run_date").over(ranked.rowsBetween(Window.unboundedPreceding, -1)))
            .where("until is null or run_date < until")
            .withColumns({"entered": ~line.eqNullSafe(F.lead(line).over(ranked)),
                          "left": ~line.eqNullSafe(F.lag(line).over(ranked))})
            .drop("order_ts"))


def day_moves(versions: DataFrame) -> DataFrame:
    """Lines and revenue of every sales date before and after each run that changes it."""
    spans = versions.groupBy(DATE, "run_date", "until").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.max("entered").alias("entered"), F.max("left").alias("left"))
    gained = spans.select("run_date", DATE, "lines", "revenue", F.col("entered").alias("seen"))
    lost = spans.where("until is not null").select(
        F.col("until").alias("run_date"), DATE, -F.col("lines"), -F.col("revenue"), F.col("left").alias("seen"))
    moves = gained.union(lost).groupBy("run_date", DATE).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.max("seen").alias("seen"))
    so_far = Window.partitionBy(DATE).orderBy("run_date")
    after = {c: F.sum(c).over(so_far) for c in ("lines", "revenue")}
    return moves.select("run_date", F.col(DATE).alias("sales_date"), "seen", *[
        value.cast(kind).alias(f"{c}_{side}") for c, kind in (("lines", "bigint"), ("revenue", "decimal(38,2)"))
        for side, value in (("before", after[c] - F.col(c)), ("after", after[c]))]).where("seen").drop("seen")


def write_by_date(lines: DataFrame, path: str) -> None:
    """Write lines below ``path`` by sales date. Each is written several times, so files are packed tightly."""
    lines.sortWithinPartitions(DATE, *LINE_KEY).write.partitionBy(DATE).option("compression", "zstd").parquet(path)


def create_table(spark: SparkSession, database: str, root: str, lines: DataFrame) -> None:
    """Replace ``order_lines`` with an empty table like ``lines`` whose partitions will lie below ``root``."""
    ensure_database(spark, database, f"{shared_dir(spark)}/darkstore/{database}.db")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema)
    spark.sql(f"DROP TABLE IF EXISTS {database}.order_lines")
    spark.sql(f"CREATE TABLE {database}.order_lines ({columns}) USING parquet "
              f"PARTITIONED BY ({DATE}) LOCATION '{root}/none'")


def move_partition(spark: SparkSession, database: str, date: object, folder: str | None) -> None:
    """Point the partition of ``order_lines`` for a date to its new files, if it has any."""
    value = "null" if date is None else f"'{date}'"
    spark.sql(f"ALTER TABLE {database}.order_lines DROP IF EXISTS PARTITION ({DATE}={value})")
    if folder is not None:
        spark.sql(f"ALTER TABLE {database}.order_lines ADD PARTITION ({DATE}={value}) "
                  f"LOCATION '{folder}/{DATE}={NO_VALUE if date is None else date}'")


def restate_closed_days(feed: DataFrame, root: str, database: str = DATABASE) -> DataFrame:
    """Publish the feed's order lines one arrival day after another; report how closed days moved.

    After each run the table ``order_lines`` equals the order-line fact over all lines that have
    arrived. Returns run_date and sales_date, and lines and revenue before and after, for every
    closed date that a run changed. Lines without a date are stored but not reported.
    """
    spark = feed.sparkSession
    shared_dir(spark)
    found = line_versions(feed)
    write_by_date(found, f"{root}/versions")
    versions = spark.read.schema(found.schema).parquet(f"{root}/versions")
    ident = F.concat(F.col("order_id").cast("string"), F.lit("__"), F.col("sku_id")).alias("id")
    create_table(spark, database, root, versions.select(ident, *ORDER_LINE_COLUMNS[1:]))
    moves = day_moves(versions).checkpoint(eager=True)
    for number, (run, moved) in enumerate(groupby(moves.orderBy("run_date").collect(), key=lambda row: row.run_date), 1):
        filled = {row.sales_date: row.lines_after > 0 for row in moved}
        touched = F.col(DATE).isin([date for date in filled if date]) | (F.col(DATE).isNull() & F.lit(None in filled))
        now = (F.col("run_date") <= F.lit(run)) & (F.col("until").isNull() | (F.col("until") > F.lit(run)))
        write_by_date(versions.where(touched & now).select(ident, *ORDER_LINE_COLUMNS[1:]), f"{root}/run={number}")
        for date, has_lines in filled.items():
            move_partition(spark, database, date, f"{root}/run={number}" if has_lines else None)
    return moves.where("sales_date < run_date")


def restate_closed_days_query(spark: SparkSession, folder: str) -> DataFrame:
    """The restatement of all arrival days of the feed, from an empty table."""
    return restate_closed_days(read_table(spark, folder, ORDER_FEED), new_run_dir(spark, "restate_closed_days"))


# --------------------------------------------------------------------------- DuckDB statements

RESTATE_CLOSED_DAYS_SQL = """
WITH feed AS (SELECT *, CAST(ingested_at + INTERVAL 330 MINUTE AS DATE) AS arrived FROM order_feed),
runs AS (SELECT arrived AS run_date, lag(arrived) OVER (ORDER BY arrived) AS earlier FROM (SELECT DISTINCT arrived FROM feed)),
lines AS (
    SELECT run_date, CAST(order_ts + INTERVAL 330 MINUTE AS DATE) AS sales_date,
           order_id, sku_id, store_id, quantity, unit_price, promo
    FROM runs JOIN feed ON arrived <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, order_id, sku_id ORDER BY order_ts DESC NULLS FIRST,
        store_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, promo NULLS LAST) = 1),
held AS (SELECT r.run_date, l.* EXCLUDE (run_date) FROM runs r JOIN lines l ON l.run_date = r.earlier),
changed AS (SELECT DISTINCT run_date, sales_date
            FROM ((SELECT * FROM lines EXCEPT SELECT * FROM held) UNION ALL (SELECT * FROM held EXCEPT SELECT * FROM lines))
            WHERE sales_date < run_date),
totals AS (SELECT run_date, sales_date, count(*) AS lines, coalesce(sum(quantity * unit_price), 0) AS revenue FROM lines GROUP BY ALL),
before AS (SELECT run_date, sales_date, count(*) AS lines, coalesce(sum(quantity * unit_price), 0) AS revenue FROM held GROUP BY ALL)
SELECT run_date, sales_date, coalesce(b.lines, 0) AS lines_before, coalesce(a.lines, 0) AS lines_after,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS revenue_before, CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) AS revenue_after
FROM changed LEFT JOIN totals a USING (run_date, sales_date) LEFT JOIN before b USING (run_date, sales_date)
"""
