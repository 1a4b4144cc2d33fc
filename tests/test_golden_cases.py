"""Small hand-built cases with known answers, including awkward rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from darkstore.plans import reports, star
from tests.oracle import assert_rows_equal

D = Decimal


def _feed(spark):
    # Week 1 (no promo), an exact copy, both sides of local midnight; week 2 with
    # an orphan SKU (K9) and an orphan store (S9).
    rows = [
        ("O1", "2026-04-06 18:29:59", "S1", "K1", 2, "50.00", None),
        ("O2", "2026-04-06 18:30:00", "S1", "K1", 7, "10.00", None),
        ("O2", "2026-04-06 18:30:00", "S1", "K2", 1, "10.00", None),
        ("O2", "2026-04-06 18:30:00", "S1", "K2", 1, "10.00", None),
        ("O3", "2026-04-13 10:00:00", "S1", "K3", 2, "10.00", "P10"),
        ("O3", "2026-04-13 10:00:00", "S1", "K9", 4, "10.00", None),
        ("O4", "2026-04-13 18:30:00", "S1", "K4", 4, "7.50", None),
        ("O5", "2026-04-14 05:00:00", "S9", "K1", 3, "10.00", None),
    ]
    df = spark.createDataFrame(rows, "order_id string, order_ts string, store_id string, "
                                     "sku_id string, quantity long, unit_price string, promo string")
    return df.select("order_id", F.col("order_ts").cast("timestamp_ntz").alias("order_ts"),
                     "store_id", "sku_id", "quantity",
                     F.col("unit_price").cast("decimal(18,2)").alias("unit_price"), "promo")


def _stores(spark):
    rows = [("S1", "Central", "Pune", "West", dt.date(2025, 2, 1)),
            ("S1", "Central", "Pune", "West", dt.date(2025, 1, 1)),
            ("S2", "Market", "Delhi", "North", dt.date(2025, 3, 1))]
    return spark.createDataFrame(rows, "store_id string, name string, city string, "
                                       "region string, launched_on date")


def _skus(spark):
    rows = [("K1", "Milk", "Dairy", D("50.00"), "1 l"), ("K2", "Curd", "DAIRY", D("12.00"), "200 g"),
            ("K3", "Chips", "Snacks", D("10.00"), "50 g"), ("K4", "Nuts", "snacks", D("9.00"), "30 g")]
    return spark.createDataFrame(rows, "sku_id string, name string, category string, "
                                       "mrp decimal(18,2), pack_size string")


def _snapshots(spark):
    d14, d13 = dt.date(2026, 4, 14), dt.date(2026, 4, 13)
    rows = [(d14, "S1", "K1", 30), (d14, "S1", "K1", 21), (d14, "S1", "K1", None),
            (d14, "S1", "K2", 0), (d14, "S1", "K3", None), (d14, "S1", "K4", 5),
            (d13, "S1", "K1", 99)]
    return spark.createDataFrame(rows, "snapshot_date date, store_id string, sku_id string, "
                                       "closing_qty long")


def test_order_facts(spark):
    feed = _feed(spark)
    assert star.fact_order_lines(feed).count() == 7
    got = star.fact_orders(feed).select("order_id", "order_date_ist", "units_sold",
                                        "total_revenue", "sku_count")
    assert_rows_equal(got.collect(), [
        ("O1", dt.date(2026, 4, 6), 2, D("100.00"), 1),
        ("O2", dt.date(2026, 4, 7), 8, D("80.00"), 2),
        ("O3", dt.date(2026, 4, 13), 6, D("60.00"), 2),
        ("O4", dt.date(2026, 4, 14), 4, D("30.00"), 1),
        ("O5", dt.date(2026, 4, 14), 3, D("30.00"), 1)])
    literal = star.fact_orders_literal_dedup(feed)
    assert literal.agg(F.sum("total_revenue")).first()[0] == D("200.00")


def test_dimensions_keep_first_row(spark):
    stores = star.dim_store(_stores(spark))
    assert stores.count() == 2
    assert stores.filter("store_id = 'S1'").first()["launched_on"] == dt.date(2025, 1, 1)
    skus = star.dim_sku(_skus(spark))
    assert skus.filter("sku_id = 'K2'").first()["category"] == "DAIRY"


def test_revenue_by_city_category(spark):
    kept = star.lines_from_feed(_feed(spark))
    got = reports.revenue_by_city_category(kept, star.dim_store(_stores(spark)),
                                           star.dim_sku(_skus(spark)))
    assert_rows_equal(got.collect(), [("Pune", "dairy", D("180.00")),
                                      ("Pune", "snacks", D("50.00")),
                                      ("Pune", None, D("40.00")), (None, "dairy", D("30.00"))])
    assert got.first()["revenue"] == D("180.00")


def test_lines_count_once_per_header_of_their_order(spark):
    # A made-up placeholder order: 300 lines, each at a time of its own, in two stores.
    rows = [("O", f"2026-04-06 10:{i // 60:02}:{i % 60:02}", f"S{1 + i % 2}", f"K{i}", 1, "1.00", None)
            for i in range(300)]
    feed = spark.createDataFrame(rows, "order_id string, order_ts string, store_id string, "
                                       "sku_id string, quantity long, unit_price string, promo string")
    feed = feed.withColumns({"order_ts": F.col("order_ts").cast("timestamp_ntz"),
                             "unit_price": F.col("unit_price").cast("decimal(18,2)")})
    got = reports.line_header_revenue(star.lines_from_feed(feed))
    assert got.count() == 600
    assert {r["revenue"] for r in got.collect()} == {D("150.00")}


def test_top_skus_keep_ties(spark):
    lines = star.fact_order_lines(_feed(spark))
    got = reports.top_skus_per_store(lines)
    assert_rows_equal(got.collect(), [("S1", "K1", 9, 1), ("S1", "K4", 4, 2), ("S1", "K9", 4, 2),
                                      ("S1", "K3", 2, 3), ("S9", "K1", 3, 1)])


def test_days_of_cover(spark):
    lines = star.fact_order_lines(_feed(spark))
    got = reports.days_of_cover(lines, star.closing_inventory(_snapshots(spark)))
    assert_rows_equal(got.collect(), [("S1", "K1", 21, 1.0, 21.0), ("S1", "K2", 0, 1 / 7, 0.0),
                                      ("S1", "K3", None, 2 / 7, 9999.0),
                                      ("S1", "K4", 5, 0.0, 9999.0)])


def test_daily_trend_flags_only_drops_above_threshold(spark):
    lines = star.fact_order_lines(_feed(spark))
    got = reports.daily_trend(lines)
    assert_rows_equal(got.collect(), [
        (dt.date(2026, 4, 6), 1, 2, D("100.00"), None, 0),
        (dt.date(2026, 4, 7), 1, 8, D("80.00"), D("100.00"), 0),
        (dt.date(2026, 4, 13), 1, 6, D("60.00"), D("80.00"), 1),
        (dt.date(2026, 4, 14), 2, 7, D("60.00"), D("60.00"), 0)])


# --------------------------------------------------------------------------- allocation

def _allocation_inputs(spark):
    d = dt.date
    stock = spark.createDataFrame([
        ("W1", "P", d(2026, 5, 14), 10, "Good", "Warehouse"),
        ("W1", "P", d(2026, 5, 15), 4, "deep", "WAREHOUSE"),
        ("W1", "P", None, 2, "good", "warehouse"),
        ("W2", "P", d(2026, 4, 1), 20, "good", "warehouse"),
        ("W2", "P", d(2026, 4, 20), 99, "damaged", "warehouse"),
        ("W3", "P", d(2026, 4, 20), 5, "good", "warehouse"),
        ("W3", "P", d(2026, 4, 21), -5, "good", "warehouse"),
        ("W3", "P", d(2026, 4, 20), 50, "good", "store"),
        ("W4", "P", d(2026, 7, 1), 8, "good", "warehouse"),
    ], "store_id string, sku string, picking_date date, available_qty long, "
       "inv_bucket string, store_type string")
    base = spark.createDataFrame([(s, "P") for s in "AABCDEFGH"],
                                 "store_id string, product_variant_id string")
    po = spark.createDataFrame([
        ("A", "P", "W2", "Closed", "Live"), ("B", "P", None, None, "live"),
        ("D", "P", "W1", "OPEN", "live"), ("D", "P", "W1", "closed", "ramp"),
        ("H", "P", "W4", "closed", "live"),
    ], "store_id string, product_variant_id string, mh_id string, "
       "validation_status string, store_phase string")
    lanes = "to_primary_mh string, to_secondary_mh string, to_tertiary_mh string, " \
            "to_quaternary_mh string"
    sku_lanes = spark.createDataFrame([
        ("A", "P", "W2", "W1", "W2", None), ("B", "P", "W1", None, None, None),
        ("C", "P", " ", None, None, None), ("D", "P", "W2", None, None, None),
        ("F", "P", "W3", None, None, None), ("G", "P", "W2", None, None, None),
        ("H", "P", "W4", "W2", None, None),
    ], "store_id string, product_variant_id string, " + lanes)
    store_lanes = spark.createDataFrame([("C", "W1", "W1", None, None),
                                         ("F", "W2", None, None, None)],
                                        "store_id string, " + lanes)
    req = spark.createDataFrame([(s, "P", q) for s, q in
                                 [("A", 7), ("B", 5), ("C", 4), ("D", 9), ("E", 3), ("F", 2),
                                  ("H", 25)]],
                                "store_id string, product_variant_id string, requirement long")
    return stock, base, po, sku_lanes, store_lanes, req


EXPECTED_LEDGER = [
    ("A", "CLOSED", "W1", 2, "in_30", 1, 0, 7, 0, 7, 0, "ALLOCATED"),
    ("A", "CLOSED", "W2", 1, "in_30", 2, 10, 0, 20, 0, 0, "REQ_MET_BY_HIGHER_PRIORITY_MH"),
    ("A", "CLOSED", "W1", 2, "post_30", 3, 30, 0, 0, 0, 0, "REQ_MET_BY_HIGHER_PRIORITY_MH"),
    ("B", "OTHER", "W1", 1, "in_30", 1, 0, 5, 7, 3, 2, "ALLOCATED_SUPPLY_CAPPED"),
    ("B", "OTHER", "W1", 1, "post_30", 3, 10, 0, 0, 0, 2, "REQ_MET_BY_HIGHER_PRIORITY_MH"),
    ("C", "NO_PO_ROW", "W1", 99, "in_30", 1, 0, 4, 12, 0, 4, "SUPPLY_EXHAUSTED_BY_OTHER_STORES"),
    ("C", "NO_PO_ROW", "W1", 99, "post_30", 3, 10, 0, 0, 0, 4, "REQ_MET_BY_HIGHER_PRIORITY_MH"),
    ("D", "OPEN", "W2", 1, "in_30", None, None, 0, None, 0, 9, "SKIP_PO_OPEN"),
    ("E", "NO_PO_ROW", None, None, None, None, None, 0, None, 0, 3, "NO_CANDIDATE_MH"),
    ("F", "NO_PO_ROW", "W3", 1, None, None, None, 0, None, 0, 2, "NO_INVENTORY_IN_MH"),
    ("G", "NO_PO_ROW", "W2", 1, "in_30", None, None, 0, None, 0, 0, "NO_REQUIREMENT"),
    ("H", "CLOSED", "W2", 2, "in_30", 2, 0, 20, 0, 20, 0, "ALLOCATED"),
    ("H", "CLOSED", "W4", 1, "post_30", 4, 20, 5, 0, 5, 0, "ALLOCATED"),
]
