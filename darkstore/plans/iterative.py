"""Exact two-sided greedy allocation: re-offer shortfalls until nothing changes.

The single-shot allocation caps each pool in pass 2 but never offers a store's
capped shortfall to its other pools. This job repeats both passes in rounds:
each round runs pass 1 and pass 2 over the edges whose pair still needs stock
and whose pool still has stock, using the remaining requirement and the
remaining pool sizes, then subtracts what it handed out. Priority rules are
those of the single shot (tier, larger pool first in pass 1; tier, larger
original requirement, store id in pass 2).

Every round with an eligible edge hands out at least one unit (the first
store of a pool with stock is never capped to zero), so the rounds stop, and
at the end no pair that is still short has stock left in any of its pools.
Round one is exactly the single-shot allocation.

Each round reads only the edges that are still open: their pair is short and
their pool has stock. What a round hands out is kept as its own rows, and the
full edge table is joined with them once, at the end.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.plans.allocation import (
    EDGE,
    PAIR,
    POOL,
    AllocationInputs,
    with_waterfall,
    with_supply_cap,
    build_edges,
    check_requirement,
    priority_tiers,
)
from darkstore.session import shared_dir


def iterative_allocation(tiered: DataFrame) -> DataFrame:
    """Per allocatable edge: single-shot and exact iterative allocation.

    ``tiered`` has the columns of ``priority_tiers``. Returns one row per edge
    with single_pass_alloc (round one), final_alloc (all rounds), rounds (last
    round that gave the edge stock, 0 if none), the pair's total and unmet
    units, and converged (always True: rounds go on until no edge is open).
    """
    shared_dir(tiered.sparkSession)
    edges = tiered.select(*EDGE, "priority_tier", "mh_inventory_qty", "requirement").checkpoint(eager=True)
    still_open, given = edges.withColumns({"need": F.col("requirement"), "stock": F.col("mh_inventory_qty")}), []
    for r in count(1):
        # Pass 1 spreads the remaining requirement; pass 2 orders stores by
        # their original requirement, as in the single shot.
        offered = with_waterfall(still_open.withColumns({"first_req": F.col("requirement"), "requirement": F.col("need"),
                                                         "mh_inventory_qty": F.col("stock")}))
        shared = (with_supply_cap(offered.withColumn("requirement", F.col("first_req")))
                  .select(*EDGE, "priority_tier", "requirement", "need", "stock", "final_alloc").checkpoint(eager=True))
        given.append(shared.where("final_alloc > 0").select(*EDGE, "final_alloc", F.lit(r).alias("round")))
        pair_used = shared.groupBy(*PAIR).agg(F.sum("final_alloc").alias("pair_used"))
        pool_used = shared.groupBy(*POOL).agg(F.sum("final_alloc").alias("pool_used"))
        # A pair once served or a pool once empty stays so: the next round reads none of their edges.
        still_open = (shared.join(pair_used.where("pair_used > 0"), PAIR, "left").join(pool_used.where("pool_used > 0"), POOL, "left")
                      .withColumns({"need": F.col("need") - F.coalesce("pair_used", F.lit(0)),
                                    "stock": F.col("stock") - F.coalesce("pool_used", F.lit(0))})
                      .where("need > 0 and stock > 0").withColumn("mh_inventory_qty", F.col("stock"))
                      .drop("final_alloc", "pair_used", "pool_used").checkpoint(eager=True))
        if still_open.isEmpty():
            break
    units = reduce(DataFrame.unionByName, given).groupBy(*EDGE).agg(
        F.sum(F.when(F.col("round") == 1, F.col("final_alloc"))).alias("single_pass_alloc"),
        F.sum("final_alloc").alias("final_alloc"), F.max("round").alias("rounds"))
    none = F.lit(0).cast("bigint")
    total = F.sum("final_alloc").over(Window.partitionBy(*PAIR))
    return (edges.join(units, EDGE, "left")
            .withColumns({c: F.coalesce(c, none) for c in ("single_pass_alloc", "final_alloc")})
            .select(*EDGE, "priority_tier", "mh_inventory_qty", "requirement", "single_pass_alloc", "final_alloc",
                    F.coalesce("rounds", F.lit(0)).cast("int").alias("rounds"), total.alias("store_total_allocated"),
                    (F.col("requirement") - total).alias("store_unmet"), F.lit(True).alias("converged")))


def iterative_allocation_gain(edges: DataFrame) -> DataFrame:
    """Per pair: units from the single shot, from the iterative allocation, and the gain.

    ``edges`` is the output of ``iterative_allocation``. Later rounds only add
    stock, so the gain is never negative; pairs with a gain were left short by
    the single shot while one of their pools still had stock.
    """
    per_pair = edges.groupBy(*PAIR).agg(
        F.max("requirement").alias("requirement"),
        F.sum("single_pass_alloc").alias("single_pass"),
        F.sum("final_alloc").alias("iterative"))
    return per_pair.select(*PAIR, "requirement",
                           F.col("single_pass").cast("bigint").alias("single_pass"),
                           F.col("iterative").cast("bigint").alias("iterative"),
                           (F.col("iterative") - F.col("single_pass")).cast("bigint").alias("gain"))


def iterative_allocation_query(spark: SparkSession, folder: str) -> DataFrame:
    i = AllocationInputs(spark, folder)
    check_requirement(i.requirement)
    edges = build_edges(i.stock, i.base, i.purchase_orders, i.sku_lanes, i.store_lanes,
                        i.requirement)
    return iterative_allocation(priority_tiers(edges))


def iterative_allocation_gain_query(spark: SparkSession, folder: str) -> DataFrame:
    return iterative_allocation_gain(iterative_allocation_query(spark, folder))
