"""Moving stock: between the stores of a city, and from dated lots in a warehouse to stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.functions import is_blank
from darkstore.operators.matching import match_in_order
from darkstore.plans.allocation import HORIZON_DAYS, POOL, RUN_DATE, expiry_bucket, is_usable_lot, network_allocation_query
from darkstore.plans.reports import DAYS_OF_COVER_SQL, days_of_cover_query
from darkstore.plans.star import DIM_STORE_SQL, dim_store
from darkstore.session import shared_dir
from darkstore.sources.tables import EXPIRY_STOCK, STORE_MASTER, read_table


def store_stock_transfers(cover: DataFrame, stores: DataFrame, days: int = 7) -> DataFrame:
    """Transfers of a SKU within a city, from stores with surplus to stores that will run short.

    ``cover`` is the days-of-cover report over ``days`` and ``stores`` the store dimension. A
    store needs what it sold in those days. The largest shortage is filled first, from the largest
    surplus. Stores without a city take no part.
    """
    shared_dir(cover.sparkSession)
    sold = F.round(F.coalesce("avg_daily_sales", F.lit(0.0)) * days).cast("long")
    spare = F.col("closing_qty") - F.greatest(sold, F.lit(0))
    city = F.lower(F.trim("city"))
    known = stores.where(~is_blank("city")).select("store_id", city.alias("city"))
    balance = (cover.where("closing_qty is not null").join(known, "store_id")
               .select("city", "sku_id", "store_id", spare.alias("spare")).checkpoint(eager=True))
    givers = balance.select("city", "sku_id", F.col("store_id").alias("from_store_id"), F.col("spare").alias("units"))
    takers = balance.select("city", "sku_id", F.col("store_id").alias("to_store_id"), (-F.col("spare")).alias("units"))
    return match_in_order(givers, takers, ["city", "sku_id"], [F.desc("units"), F.asc("from_store_id")],
                          [F.desc("units"), F.asc("to_store_id")])


def transfer_pick_list(ledger: DataFrame, stock: DataFrame, run_date: dt.date = RUN_DATE,
                       horizon: int = HORIZON_DAYS) -> DataFrame:
    """Which picking dates each store's allocated units are taken from, earliest first.

    ``ledger`` is the allocation ledger and ``stock`` the lots behind it. Within a pool the
    store with the largest requirement picks first; stock without a date goes last.
    """
    lots = (stock.where(is_usable_lot())
            .groupBy(F.col("store_id").alias("mh_id"), F.col("sku").alias("product_variant_id"),
                     expiry_bucket(run_date, horizon).alias("expiry_bucket"), "picking_date")
            .agg(F.sum("available_qty").alias("units")))
    served = ledger.where("final_alloc > 0").select(*POOL, "store_id", "requirement", F.col("final_alloc").alias("units"))
    picks = match_in_order(lots, served, POOL, [F.col("picking_date").asc_nulls_last()],
                           [F.desc("requirement"), F.asc("store_id")])
    return picks.select("mh_id", "store_id", "product_variant_id", "expiry_bucket", "picking_date", "units")


def store_stock_transfers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers that the cover on the report date calls for."""
    return store_stock_transfers(days_of_cover_query(spark, folder), dim_store(read_table(spark, folder, STORE_MASTER)))


def transfer_pick_list_query(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table ``allocation_ledger``, read it back by name and turn it into pick lists."""
    return transfer_pick_list(network_allocation_query(spark, folder), read_table(spark, folder, EXPIRY_STOCK))


# --------------------------------------------------------------------------- DuckDB statements

STORE_STOCK_TRANSFERS_SQL = f"""
WITH balance AS (
    SELECT lower(trim(s.city, ' ')) AS city, c.sku_id, c.store_id,
           c.closing_qty - greatest(0, CAST(round(7 * coalesce(c.avg_daily_sales, 0)) AS BIGINT)) AS spare
    FROM ({DAYS_OF_COVER_SQL}) c JOIN ({DIM_STORE_SQL}) s USING (store_id)
    WHERE c.closing_qty IS NOT NULL AND trim(s.city, ' ') <> ''),
givers AS (
    SELECT *, sum(spare) OVER (PARTITION BY city, sku_id ORDER BY spare DESC, store_id ROWS UNBOUNDED PRECEDING) AS stop
    FROM balance WHERE spare > 0),
takers AS (
    SELECT *, sum(-spare) OVER (PARTITION BY city, sku_id ORDER BY spare, store_id ROWS UNBOUNDED PRECEDING) AS stop
    FROM balance WHERE spare < 0)
SELECT g.city, g.sku_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       CAST(least(g.stop, t.stop) - greatest(g.stop - g.spare, t.stop + t.spare) AS BIGINT) AS units
FROM givers g JOIN takers t ON g.city = t.city AND g.sku_id = t.sku_id
     AND g.stop - g.spare < t.stop AND t.stop + t.spare < g.stop
"""
