"""Approximate monitoring queries that stay cheap over the full order history.

* distinct SKUs per store and day: HyperLogLog (``hll_sketch_agg``),
  a fixed-size sketch per group, merged across partitions;
* order-value quantiles per day: ``percentile_approx`` (a Greenwald–Khanna
  style summary), bounded rank error, no global sort;
* most frequent SKUs: Space-Saving summaries per partition, merged by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.functions import line_revenue
from darkstore.operators.sketches import heavy_hitters
from darkstore.plans.star import fact_order_lines
from darkstore.sources.tables import ORDER_FEED, read_table

# Size of the distinct-count sketch, as a power of two: a standard error of
# about 0.8%, and exact counts for small groups.
DISTINCT_SIZE = 14
# Accuracy of the quantile summary: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_skus_per_store_day(lines: DataFrame, size: int = DISTINCT_SIZE) -> DataFrame:
    """Estimated distinct non-NULL SKUs per (store, local date) that has lines."""
    return (lines.groupBy("store_id", F.col("order_date_ist").alias("sales_date"))
                 .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sku_id", size)), F.lit(0))
                      .cast("double").alias("est_distinct_skus")))


def approx_order_value_quantiles(lines: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile order value per local date, with exact n."""
    per_order = (lines.groupBy("order_id", "order_date_ist")
                      .agg(F.sum(line_revenue()).alias("value"))
                      .filter(F.col("value").isNotNull() & F.col("order_date_ist").isNotNull()))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = per_order.groupBy(F.col("order_date_ist").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("sales_date", F.col("n").cast("bigint").alias("n"),
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_top_skus(lines: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """The ``k`` SKUs on the most order lines, from bounded-memory summaries."""
    top = heavy_hitters(lines.filter(F.col("sku_id").isNotNull()), "sku_id", k, capacity)
    return top.select("sku_id", F.col("est_count").cast("double").alias("est_lines"))


def approx_distinct_skus_per_store_day_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_skus_per_store_day(fact_order_lines(read_table(spark, folder, ORDER_FEED)))


def approx_order_value_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_value_quantiles(fact_order_lines(read_table(spark, folder, ORDER_FEED)))


def approx_top_skus_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_skus(fact_order_lines(read_table(spark, folder, ORDER_FEED)))
