"""Maximum flow from demands to supplies, for many independent groups at once.

A demand may draw on the supplies it has an edge to. A greedy assignment can be stuck below
the most units possible: a demand stays short although, if another one moved to a supply with
units left, there would be room for it. Such chains of moves are augmenting paths.

Each phase labels nodes by their distance to a supply with units left, along edges that can
take a move: any edge from a demand to a supply, and back only where units flow. Shortages then
travel down the labels. A short demand claims a nearer supply; where a supply is over-claimed,
those closest to units left elsewhere give way, become short and claim in turn. No unit is lost
on the way and at least one is gained in each phase, so the phases end. At the end no short
demand has a label, which proves the optimum: the flow equals the demand of all labelled
demands plus the stock of all supplies without a label, and no flow can exceed that.

Groups are only dropped from the work when they are done. A large group is spread over tasks:
supplies are summed by aggregates, and claims on one supply are ranked by ``skew_safe_running_sum``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from darkstore.operators.running import skew_safe_running_sum
from darkstore.session import shared_dir


def _labelled(state: DataFrame, demand: list[str], supply: list[str]) -> DataFrame:
    """Add supply_level (0: has units left) and demand_level: steps to units left, or NULL."""
    own = Window.partitionBy(*demand)
    left = state.groupBy(*supply).agg((F.max("stock") - F.sum("flow")).alias("left"))
    state = (state.join(left, supply).withColumn("supply_level", F.when(F.col("left") > 0, 0)).drop("left")
             .withColumn("demand_level", F.min("supply_level").over(own) + 1))
    known = -1
    while True:
        state = state.checkpoint(eager=True)
        found = state.agg(F.count("supply_level")).first()[0]
        if found == known:
            return state
        known = found
        reached = (state.where("flow > 0").groupBy(*supply)
                   .agg((F.min("demand_level") + 1).alias("reached")))
        state = (state.join(reached, supply, "left")
                 .withColumn("supply_level", F.coalesce("supply_level", "reached")).drop("reached")
                 .withColumn("demand_level", F.min("supply_level").over(own) + 1))


def _pushed(state: DataFrame, demand: list[str], supply: list[str]) -> DataFrame:
    """Every short demand claims one nearer supply; supplies keep the farthest demands first."""
    own = Window.partitionBy(*demand)
    nearest = own.orderBy(F.col("supply_level").asc_nulls_last(), F.hash(*supply, *demand), *supply)
    claimed = (state.withColumn("short", F.col("need") - F.sum("flow").over(own))
               .withColumn("first", F.row_number().over(nearest) == 1)
               .withColumn("flow", F.col("flow") + F.when(
                   F.col("first") & F.col("supply_level").isNotNull(), F.col("short")).otherwise(0)))
    ranked = skew_safe_running_sum(claimed, supply, [F.col("demand_level").desc_nulls_first(), *map(F.col, demand)],
                                   "flow", "claims")
    room = F.greatest(F.lit(0), F.col("stock") - (F.col("claims") - F.col("flow")))
    return ranked.withColumn("flow", F.least("flow", room)).select(*state.columns)


def maximum_flow(edges: DataFrame, group: str, demand: Sequence[str], supply: Sequence[str]) -> DataFrame:
    """The edges with ``flow`` raised to the most units that each ``group`` can move.

    ``edges`` has one row per demand and supply of a group, named by the columns ``demand`` and
    ``supply`` within it (none NULL), with need (of the demand), stock (of the supply) and flow: a valid
    start, 0 if there is none. Added are demand_level and supply_level, which are NULL for nodes
    that can't reach units left (see the module's proof of the optimum).
    """
    shared_dir(edges.sparkSession)
    demand, supply = [group, *demand], [group, *supply]
    state, done = edges, []
    while True:
        state = _labelled(state, demand, supply)
        own = Window.partitionBy(*demand)
        short = (F.col("need") > F.sum("flow").over(own)) & F.col("demand_level").isNotNull()
        open_groups = (state.select(group, "demand_level", short.alias("short")).where("short")
                       .groupBy(group).agg(F.max("demand_level").alias("depth"))).checkpoint(eager=True)
        depth = open_groups.agg(F.max("depth")).first()[0]
        done.append(state.join(open_groups, group, "left_anti"))
        if depth is None:
            return reduce(DataFrame.unionByName, done)
        state = state.join(open_groups, group, "left_semi")
        for _ in range((depth + 1) // 2):
            state = _pushed(state, demand, supply)
        state = state.drop("supply_level", "demand_level")


def cut_size(flows: DataFrame, group: str, demand: Sequence[str], supply: Sequence[str]) -> DataFrame:
    """Per group, the units that no flow can exceed: labelled demands and supplies without a label.

    ``flows`` comes from ``maximum_flow``, where ``cut`` equals the flow.
    """
    sides = [flows.groupBy(group, *keys).agg(F.max(units).alias("units"), F.max(level).alias("level"))
                  .select(group, F.when(F.col("level").isNotNull() == labelled, F.col("units")).alias("cut"))
             for keys, units, level, labelled in ((demand, "need", "demand_level", True),
                                                  (supply, "stock", "supply_level", False))]
    return sides[0].unionByName(sides[1]).groupBy(group).agg(F.coalesce(F.sum("cut"), F.lit(0)).alias("cut"))
