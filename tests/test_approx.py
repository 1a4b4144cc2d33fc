"""Approximate queries held to their error bounds against exact answers."""

from __future__ import annotations

import pytest

from darkstore.plans import approx, sales
from darkstore.plans.star import FACT_ORDER_LINES_SQL
from tests.conftest import table_folder
from tests.oracle import assert_matches_sql, duck

DATA = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", DATA)
def test_distinct_skus_within_five_percent(spark, folder):
    path = table_folder(folder)
    got = {(r[0], r[1]): r[2] for r in
           approx.approx_distinct_skus_per_store_day_query(spark, path).collect()}
    exact = duck(path).execute(f"""
        WITH lines AS ({FACT_ORDER_LINES_SQL})
        SELECT store_id, order_date_ist, count(DISTINCT sku_id) FROM lines GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for store, day, n in exact:
        est = got[(store, day)]
        assert abs(est - n) <= 0.05 * n, (store, day, est, n)


@pytest.mark.parametrize("folder", DATA)
def test_order_value_quantiles_within_rank_error(spark, folder):
    path = table_folder(folder)
    got = approx.approx_order_value_quantiles_query(spark, path).collect()
    con = duck(path)
    values = {}
    for day, v in con.execute(f"""
            WITH lines AS ({FACT_ORDER_LINES_SQL})
            SELECT order_date_ist, CAST(sum(quantity * unit_price) AS DOUBLE) FROM lines
            GROUP BY order_id, order_date_ist
            HAVING sum(quantity * unit_price) IS NOT NULL AND order_date_ist IS NOT NULL""").fetchall():
        values.setdefault(day, []).append(v)
    assert len(got) == len(values)
    for row in got:
        vals = sorted(values[row["sales_date"]])
        n = len(vals)
        assert row["n"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, f"{est} is not an order value"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", DATA)
def test_top_skus_within_error(spark, folder):
    path = table_folder(folder)
    got = approx.approx_top_skus_query(spark, path).collect()
    exact = dict(duck(path).execute(f"""
        WITH lines AS ({FACT_ORDER_LINES_SQL})
        SELECT sku_id, count(*) FROM lines WHERE sku_id IS NOT NULL GROUP BY sku_id""").fetchall())
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    assert len({r["sku_id"] for r in got}) == len(got)
    for r in got:
        assert abs(r["est_lines"] - exact[r["sku_id"]]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {s for s, c in exact.items() if c > kth + 0.002 * total}
    assert must <= {r["sku_id"] for r in got}


def test_small_capacity_still_bounds_the_error(spark):
    # A made-up skewed column: one value holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"v{i % 400}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "sku_id string").repartition(7)
    from darkstore.operators.sketches import heavy_hitters
    got = {r[0]: r[1] for r in heavy_hitters(df, "sku_id", 5, capacity=50).collect()}
    n = 9000
    assert "hot" in got and 3000 - n / 51 <= got["hot"] <= 3000


@pytest.mark.parametrize("folder", DATA)
def test_revenue_anomaly_days(spark, folder):
    path = table_folder(folder)
    assert_matches_sql(sales.revenue_anomaly_days_query(spark, path), duck(path),
                       sales.REVENUE_ANOMALY_DAYS_SQL)
