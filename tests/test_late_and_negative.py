"""Rows that arrive late on a loaded day, even key counts, and stores with negative revenue."""

import datetime as dt
from decimal import Decimal

from darkstore.operators.sketches import heavy_hitters
from darkstore.plans.loads import upsert_order_lines
from darkstore.plans.sales import store_category_mix
from darkstore.sources.tables import ORDER_FEED, RAW_SCHEMAS


def test_rows_that_arrive_on_a_loaded_day_are_kept(spark, tmp_path):
    at = dt.datetime(2026, 4, 1, 9)

    def feed(*lines):
        rows = [(order, at, "DS1", "SK1", 1, Decimal(5), None, "f", at + dt.timedelta(hours=hours))
                for order, hours in lines]
        return spark.createDataFrame(rows, RAW_SCHEMAS[ORDER_FEED])

    upsert_order_lines(feed((1, 0), (2, 24)), str(tmp_path))
    found = upsert_order_lines(feed((1, 0), (2, 24), (3, 25), (4, 48)), str(tmp_path))
    assert {r.order_id for r in found.collect()} == {1, 2, 3, 4}


def test_even_counts_still_give_k_values(spark):
    frame = spark.range(10_000).selectExpr("cast(id % 5000 as string) as sku")
    assert heavy_hitters(frame, "sku", 20, capacity=100).count() == 20


def test_shares_of_a_negative_total(spark):
    lines = spark.createDataFrame([("DS1", "SK1", -3, Decimal(2)), ("DS1", "SK2", 1, Decimal(2))],
                                  "store_id string, sku_id string, quantity long, unit_price decimal(18,2)")
    skus = spark.createDataFrame([("SK1", "A"), ("SK2", "B")], "sku_id string, category string")
    assert {r.category: r.share for r in store_category_mix(lines, skus).collect()} == {"a": 1.5, "b": -0.5}
