"""Matching two queues unit by unit: givers are used up in order, takers are filled in order.

Laid end to end, the givers of a group cover the units 0 to their total, and so do the takers.
A giver serves a taker with the units that both cover. Walking through the end points of both
sides in order meets every such overlap exactly once, so the result has at most one row for each
giver and taker and no pair is compared in vain.

A group may hold any share of all rows: its end points are range-partitioned into chunks, and
what a chunk needs to know about the next ones is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkstore.operators.running import skew_safe_running_sum


def match_in_order(givers: DataFrame, takers: DataFrame, keys: Sequence[str],
                   giver_order: Sequence[Column], taker_order: Sequence[Column]) -> DataFrame:
    """Who gives how many ``units`` to whom, per group of ``keys``.

    Both sides have the ``keys`` and ``units``, and other columns under names of their own, which
    the result keeps. The orders must be total within a group. Rows without positive units take no part.
    The units of a group sum to the lesser of both totals.
    """
    keys, sides = list(keys), []
    for frame, order, name in ((givers, giver_order, "giver"), (takers, taker_order, "taker")):
        placed = skew_safe_running_sum(frame.where("units > 0"), keys, order, "units", "stop")
        own = [c for c in frame.columns if c not in keys]
        sides.append(placed.select(*keys, "stop", F.struct("stop", *own).alias(name)))
    ends = sides[0].unionByName(sides[1], allowMissingColumns=True).withColumn("side", F.col("taker").isNotNull())

    chunks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (ends.repartitionByRange(chunks, *[F.col(k).asc_nulls_first() for k in keys], "stop", "side")
              .withColumn("chunk", F.spark_partition_id()).checkpoint(eager=True))
    # From the last end point back, the last one seen of each side is the one that covers the units before.
    back = (Window.partitionBy(*keys, "chunk").orderBy(F.desc("stop"), F.desc("side"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = Window.partitionBy(*keys).orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    # Only the last group of a chunk goes on in the next: one row a chunk.
    following = (ranged.groupBy(*keys, "chunk").agg(F.min("giver").alias("giver"), F.min("taker").alias("taker"))
                 .select(*[F.col(k).alias(f"next_{k}") for k in keys], F.col("chunk").alias("next_chunk"),
                         *[F.last(side, ignorenulls=True).over(later).alias(f"next_{side}") for side in ("giver", "taker")])
                 .where("next_giver is not null or next_taker is not null"))
    same = [F.col("chunk") == F.col("next_chunk"), *[F.col(k).eqNullSafe(F.col(f"next_{k}")) for k in keys]]
    met = (ranged.select(*keys, "chunk", *[F.last(side, ignorenulls=True).over(back).alias(side) for side in ("giver", "taker")])
           .join(F.broadcast(following), same, "left")
           .select(*keys, F.coalesce("giver", "next_giver").alias("giver"), F.coalesce("taker", "next_taker").alias("taker")))
    units = (F.least("giver.stop", "taker.stop")
             - F.greatest(F.col("giver.stop") - F.col("giver.units"), F.col("taker.stop") - F.col("taker.units")))
    named = [F.col(f"{side}.{c}") for side, frame in (("giver", givers), ("taker", takers))
             for c in frame.columns if c not in (*keys, "units")]
    return (met.where("giver is not null and taker is not null")
            .select(*keys, *named, units.cast("long").alias("units")).where("units > 0"))
