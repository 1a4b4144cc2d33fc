"""Store segments obey the laws of a finished k-means clustering."""

from __future__ import annotations

import numpy as np
import pytest

from darkstore.plans import segments
from darkstore.plans.sales import store_category_mix
from darkstore.plans.star import dim_sku, fact_order_lines
from darkstore.sources.tables import read_table
from tests.conftest import table_folder


def _check_laws(vectors: dict[str, np.ndarray], seg: dict[str, int], k: int) -> None:
    assert set(seg) == set(vectors)
    used = sorted(set(seg.values()))
    assert all(0 <= s < k for s in used)
    distinct = {tuple(v) for v in vectors.values()}
    if len(distinct) >= k:
        assert len(used) == k
    centroids = {s: np.mean([vectors[x] for x in seg if seg[x] == s], axis=0) for s in used}
    for store, v in vectors.items():
        dists = {s: float(np.sum((v - c) ** 2)) for s, c in centroids.items()}
        best = min(dists.values())
        nearest = min(s for s, d in dists.items() if d <= best + 1e-12)
        assert dists[seg[store]] <= best + 1e-12, store
        assert seg[store] == nearest or abs(dists[seg[store]] - best) <= 1e-12


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_segments_laws(spark, folder):
    path = table_folder(folder)
    mix = store_category_mix(fact_order_lines(read_table(spark, path, "order_feed")),
                             dim_sku(read_table(spark, path, "sku_master")))
    vectors_df, _ = segments.mix_vectors(mix)
    vectors = {r["store_id"]: np.array(r["v"]) for r in vectors_df.collect()}
    seg = {r["store_id"]: r["segment"] for r in segments.store_segments(mix).collect()}
    _check_laws(vectors, seg, 6)


def test_kmeans_on_made_up_clusters(spark):
    # Made-up points: three tight groups and a few duplicates.
    rows = [(f"s{i:02d}", [float(i % 3) * 10 + (i % 2) * 0.1, float(i % 3)]) for i in range(30)]
    rows += [("dup1", [0.0, 0.0]), ("dup2", [0.0, 0.0])]
    df = spark.createDataFrame(rows, "store_id string, v array<double>")
    seg = {r["store_id"]: r["segment"] for r in segments.kmeans(df, 3).collect()}
    vectors = {s: np.array(v) for s, v in rows}
    _check_laws(vectors, seg, 3)
