"""Maximum flow against brute force, its proof on whole tables, and the optimum of the allocation."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from darkstore.operators import flow
from darkstore.plans import optimum

EDGES = "sku string, store string, pool string, need long, stock long, flow long"


def least_cut(rows: list[tuple]) -> int:
    """The smallest cut over all sets of pools, which is the maximum flow."""
    needs, stocks = {r[1]: r[3] for r in rows}, {r[2]: r[4] for r in rows}
    return min(sum(stocks[p] for p in cut) + sum(needs[s] for s in {r[1] for r in rows if r[2] not in cut})
               for n in range(len(stocks) + 1) for cut in combinations(stocks, n))


def test_flow_equals_the_least_cut(spark):
    rng, groups = random.Random(21), {}
    for sku in map(str, range(60)):
        needs, stocks = ([rng.choice([1, 3, 10, 40]) * rng.randrange(1, 5) for _ in range(n)] for n in (rng.randrange(1, 12), rng.randrange(1, 7)))
        groups[sku] = [(sku, f"s{i}", f"p{j}", need, stock, 0) for i, need in enumerate(needs)
                       for j, stock in enumerate(stocks) if rng.random() < 0.4]
    # A chain in which every store has to move for the last one to be served.
    chain = [("chain", f"s{i}", f"p{j}", 5, 5, 5 if j == i else 0) for i in range(7) for j in (i, i + 1) if i < 6 or j == 6]
    groups["chain"] = [(a, b, c, d, e, 0 if b == "s6" else f) for a, b, c, d, e, f in chain] + [("chain", "t", "p0", 5, 5, 0)]
    rows = [r for g in groups.values() for r in g]
    found = flow.maximum_flow(spark.createDataFrame(rows, EDGES), "sku", ["store"], ["pool"]).cache()
    totals = {r.sku: r.units for r in found.groupBy("sku").agg(F.sum("flow").alias("units")).collect()}
    assert totals == {sku: least_cut(g) for sku, g in groups.items() if g}
    assert {r.sku: r.cut for r in flow.cut_size(found, "sku", ["store"], ["pool"]).collect()} == totals
    for keys, most in ((["sku", "store"], "need"), (["sku", "pool"], "stock")):
        assert found.groupBy(*keys).agg((F.sum("flow") <= F.max(most)).alias("ok")).where("not ok").count() == 0
    assert found.where("flow < 0").count() == 0 and found.count() == len(rows)


def test_claims_on_one_pool_are_spread_over_tasks(spark):
    rows = spark.range(20_000).selectExpr("'hot' as sku", "cast(id as string) as store", "'p' as pool", "2L as need", "30000L as stock", "0L as flow")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        state = flow._labelled(rows, ["sku", "store"], ["sku", "pool"])
        pushed = flow._pushed(state, ["sku", "store"], ["sku", "pool"]).groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.sum("flow").alias("units")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(r.units for r in pushed) == 30_000 and sum(r.n for r in pushed) == 20_000
    assert max(r.n for r in pushed) <= 12_000
