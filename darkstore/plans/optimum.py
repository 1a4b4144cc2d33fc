"""How much the greedy allocation leaves on the table.

The network allocation hands out stock in priority order and never takes a unit back, so a
store can stay short while another store holds stock that it could get elsewhere. The optimum
ignores priorities and finds, per SKU, the most units that any allocation could hand out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.operators.flow import maximum_flow
from darkstore.plans.allocation import (
    AllocationInputs,
    build_edges,
    check_requirement,
    priority_tiers,
    with_supply_cap,
    with_waterfall,
)

SKU, STORE, POOL = "product_variant_id", ["store_id"], ["mh_id", "expiry_bucket"]


def optimal_flows(tiered: DataFrame) -> DataFrame:
    """The optimum on every allocatable edge, found from the greedy allocation.

    ``tiered`` has the columns of ``priority_tiers``. Returns its edges with need, stock,
    allocated (greedy units), flow (optimal units) and the levels that prove the optimum.
    """
    greedy = with_supply_cap(with_waterfall(tiered)).select(
        SKU, *STORE, *POOL, F.col("requirement").alias("need"), F.col("mh_inventory_qty").alias("stock"),
        F.col("final_alloc").alias("allocated"), F.col("final_alloc").alias("flow"))
    return maximum_flow(greedy, SKU, STORE, POOL)


def allocation_optimum(flows: DataFrame) -> DataFrame:
    """Per SKU: what stores require, what pools hold, and the best, greedy and lost units."""
    def once(keys: list[str], units: str, name: str) -> DataFrame:
        return flows.groupBy(SKU, *keys).agg(F.max(units).alias(units)).groupBy(SKU).agg(F.sum(units).alias(name))

    totals = flows.groupBy(SKU).agg(F.sum("flow").alias("best_units"), F.sum("allocated").alias("allocated_units"))
    return (once(STORE, "need", "required").join(once(POOL, "stock", "stock"), SKU).join(totals, SKU)
            .withColumn("lost_units", F.col("best_units") - F.col("allocated_units")))


def allocation_optimum_query(spark: SparkSession, folder: str) -> DataFrame:
    """The optimum for the raw allocation inputs."""
    i = AllocationInputs(spark, folder)
    check_requirement(i.requirement)
    edges = build_edges(i.stock, i.base, i.purchase_orders, i.sku_lanes, i.store_lanes, i.requirement)
    return allocation_optimum(optimal_flows(priority_tiers(edges)))
