"""Reading the raw extract tables from a folder of Parquet files.

Each table is one Parquet dataset named after it, e.g. ``<folder>/order_feed.parquet``.
Reads are lazy: column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw extracts of the grocery-delivery business.
ORDER_FEED = "order_feed"
ORDER_STATUS = "order_status"
STORE_MASTER = "store_master"
SKU_MASTER = "sku_master"
INVENTORY_SNAPSHOTS = "inventory_snapshots"
EXPIRY_STOCK = "expiry_stock"
PLANNING_BASE = "planning_base"
PURCHASE_ORDERS = "purchase_orders"
SKU_LANES = "sku_lanes"
STORE_LANES = "store_lanes"
DS_REQUIREMENT = "ds_requirement"

RAW_TABLES = (ORDER_FEED, ORDER_STATUS, STORE_MASTER, SKU_MASTER, INVENTORY_SNAPSHOTS, EXPIRY_STOCK,
              PLANNING_BASE, PURCHASE_ORDERS, SKU_LANES, STORE_LANES, DS_REQUIREMENT)

# The seven columns of a staged order line, in staging order.
STAGED_ORDER_COLUMNS = ("order_id", "order_ts", "store_id", "sku_id", "quantity",
                        "unit_price", "promo")

# All nine columns of the order feed, as delivered.
ORDER_FEED_COLUMNS = STAGED_ORDER_COLUMNS + ("src_file", "ingested_at")


# Declared schemas of the raw extracts. Reading with a declared schema skips
# schema inference and fails loudly on drift instead of guessing.
RAW_SCHEMAS = {
    ORDER_FEED: ("order_id BIGINT, order_ts TIMESTAMP_NTZ, store_id STRING, sku_id STRING, "
                 "quantity BIGINT, unit_price DECIMAL(18,2), promo STRING, src_file STRING, "
                 "ingested_at TIMESTAMP_NTZ"),
    ORDER_STATUS: ("order_id BIGINT, sku_id STRING, status STRING, status_ts TIMESTAMP_NTZ, "
                   "ingested_at TIMESTAMP_NTZ"),
    STORE_MASTER: "store_id STRING, name STRING, city STRING, region STRING, launched_on DATE",
    SKU_MASTER: ("sku_id STRING, name STRING, category STRING, mrp DECIMAL(18,2), "
                 "pack_size STRING"),
    INVENTORY_SNAPSHOTS: ("snapshot_date DATE, store_id STRING, sku_id STRING, "
                          "closing_qty BIGINT"),
    EXPIRY_STOCK: ("store_id STRING, sku STRING, picking_date DATE, available_qty BIGINT, "
                   "inv_bucket STRING, store_type STRING"),
    PLANNING_BASE: "store_id STRING, product_variant_id STRING",
    PURCHASE_ORDERS: ("store_id STRING, product_variant_id STRING, mh_id STRING, "
                      "validation_status STRING, store_phase STRING"),
    SKU_LANES: ("store_id STRING, product_variant_id STRING, to_primary_mh STRING, "
                "to_secondary_mh STRING, to_tertiary_mh STRING, to_quaternary_mh STRING"),
    STORE_LANES: ("store_id STRING, to_primary_mh STRING, to_secondary_mh STRING, "
                  "to_tertiary_mh STRING, to_quaternary_mh STRING"),
    DS_REQUIREMENT: "store_id STRING, product_variant_id STRING, requirement BIGINT",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one extract table from ``folder`` (declared schema when known)."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged_orders(feed: DataFrame) -> DataFrame:
    """Order feed rows as staged lines: the seven staging columns, every row kept."""
    return feed.select(*[F.col(c) for c in STAGED_ORDER_COLUMNS])
