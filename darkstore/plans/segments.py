"""Store segments: k-means over each store's category revenue mix.

A store's vector has one share per category value (NULL category included).
Lloyd's algorithm runs as DataFrame jobs: assigning stores to the nearest
centroid is a column expression (centroids are literals), and the new
centroids are a grouped average. Only the k centroids, k × categories
numbers, travel to the driver between iterations.

Seeding is deterministic farthest-point: start from the store with the
smallest id, then repeatedly add the store farthest from every chosen
centroid. Iteration stops when no store changes segment, so every store sits
with its nearest centroid and every centroid is the mean of its members. An
empty segment is reseeded with the store farthest from its own centroid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.plans.sales import store_category_mix
from darkstore.plans.star import dim_sku, fact_order_lines
from darkstore.session import shared_dir
from darkstore.sources.tables import ORDER_FEED, SKU_MASTER, read_table

NULL_CATEGORY = "\u0000"


def mix_vectors(mix: DataFrame) -> tuple[DataFrame, list[str]]:
    """(store_id, v) with v the category shares in a fixed category order.

    Only stores with positive total revenue have shares; categories form the
    dimensions, NULL being one of them.
    """
    total = F.sum("revenue").over(Window.partitionBy("store_id"))
    keyed = mix.withColumn("_total", total).filter("_total > 0").drop("_total").withColumn(
        "_cat", F.coalesce(F.col("category"), F.lit(NULL_CATEGORY)))
    cats = sorted(r["_cat"] for r in keyed.select("_cat").distinct().collect())
    shares = keyed.groupBy("store_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_cat", "share"))).alias("_m"))
    vec = F.array(*[F.coalesce(F.col("_m")[F.lit(c)], F.lit(0.0)) for c in cats])
    return shares.select("store_id", vec.alias("v")), cats


def _distances(v: Column, centroids: list[list[float]]) -> Column:
    """Squared distances from ``v`` to every centroid, as one array.

    The centroids are a single array literal: generated code keeps it as a
    reference rather than inlining each number, so every iteration reuses
    the same compiled code.
    """
    cs = F.lit([[float(x) for x in c] for c in centroids])
    return F.transform(cs, lambda c: F.aggregate(
        F.zip_with(v, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))


def nearest(v: Column, centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid; ties go to the lower index."""
    d = _distances(v, centroids)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def _min_dist(v: Column, centroids: list[list[float]]) -> Column:
    return F.array_min(_distances(v, centroids))


def _farthest(vectors: DataFrame, centroids: list[list[float]]) -> list[float] | None:
    scored = vectors.withColumn("_d", _min_dist(F.col("v"), centroids))
    row = scored.orderBy(F.col("_d").desc(), F.col("store_id").asc()).select("v", "_d").first()
    return None if row is None or row["_d"] <= 0 else list(row["v"])


def seed_centroids(vectors: DataFrame, k: int) -> list[list[float]]:
    """Deterministic farthest-point seeding (fewer than k if fewer distinct vectors)."""
    first = vectors.orderBy("store_id").select("v").first()
    if first is None:
        return []
    centroids = [list(first["v"])]
    while len(centroids) < k:
        nxt = _farthest(vectors, centroids)
        if nxt is None:
            break
        centroids.append(nxt)
    return centroids


def kmeans(vectors: DataFrame, k: int = 6) -> DataFrame:
    """(store_id, segment) from Lloyd's algorithm over ``vectors`` (store_id, v).

    Each iteration is one grouped aggregation: the members' mean per segment
    under the current centroids, and how many stores changed segment since
    the previous centroids. No change means the centroids are the means of
    their members and every store sits with its nearest centroid.
    """
    shared_dir(vectors.sparkSession)  # the checkpoint below lives in the shared folder
    vectors = vectors.checkpoint(eager=True)
    centroids = seed_centroids(vectors, k)
    if not centroids:
        return vectors.select("store_id", F.lit(0).alias("segment"))
    dims = len(centroids[0])
    previous = None
    while True:
        segment = nearest(F.col("v"), centroids)
        moved = (F.count_if(segment != nearest(F.col("v"), previous)) if previous is not None
                 else F.count(F.lit(1)))
        rows = (vectors.groupBy(segment.alias("segment"))
                       .agg(moved.alias("_moved"),
                            *[F.avg(F.col("v")[i]).alias(f"d{i}") for i in range(dims)])
                       .collect())
        means = {r["segment"]: [r[f"d{i}"] for i in range(dims)] for r in rows}
        changed = sum(r["_moved"] for r in rows)
        updated, reseeded = [], False
        for j, c in enumerate(centroids):
            if j in means:
                updated.append(means[j])
            else:
                # Empty segment: reseed with the store farthest from the other centroids.
                far = _farthest(vectors, list(means.values()))
                reseeded |= far is not None
                updated.append(far or c)
        if previous is not None and changed == 0 and not reseeded:
            break
        previous, centroids = centroids, updated
    return vectors.select("store_id", nearest(F.col("v"), centroids).cast("int").alias("segment"))


def store_segments(mix: DataFrame, k: int = 6) -> DataFrame:
    """Stores grouped into ``k`` segments by their category revenue mix."""
    vectors, _ = mix_vectors(mix)
    return kmeans(vectors, k)


def store_segments_query(spark: SparkSession, folder: str) -> DataFrame:
    mix = store_category_mix(fact_order_lines(read_table(spark, folder, ORDER_FEED)),
                             dim_sku(read_table(spark, folder, SKU_MASTER)))
    return store_segments(mix)
