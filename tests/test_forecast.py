"""Demand forecast quality and the forecast-driven allocation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from darkstore.plans import forecast
from darkstore.plans.star import fact_order_lines
from darkstore.sources.tables import read_table
from tests.conftest import table_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_baseline(spark, folder):
    lines = fact_order_lines(read_table(spark, table_folder(folder), "order_feed")).cache()
    fc = forecast.demand_forecast(lines).cache()
    training = F.col("order_date_ist").between(F.lit(forecast.TRAIN_START), F.lit(forecast.TRAIN_END))
    pairs = lines.filter(training).select("store_id", "sku_id").dropna().distinct().count()
    assert fc.count() == pairs * 4
    assert fc.filter(F.col("predicted_units") < 0).count() == 0
    assert fc.select("sales_date").distinct().count() == 4
    model, baseline = forecast.mean_absolute_error(fc, lines)
    assert model <= 1.05 * baseline, (model, baseline)


def test_forecast_ignores_days_after_training(spark):
    lines = fact_order_lines(read_table(spark, table_folder("sf0.001"), "order_feed"))
    later = F.col("order_date_ist") > F.lit(dt.date(2026, 4, 10))
    # Inflate every later line: a forecast that peeks at them would change.
    bent = lines.withColumn("quantity", F.when(later, F.col("quantity") * 50)
                            .otherwise(F.col("quantity")))
    a = {tuple(r[:3]): r[3] for r in forecast.demand_forecast(lines).collect()}
    b = {tuple(r[:3]): r[3] for r in forecast.demand_forecast(bent).collect()}
    assert a == b


def test_demand_is_a_quantile_of_all_days_found_without_joins(spark, capsys):
    # Made-up sales of two pairs; days without a line count as 0.
    rows = [("S", "A", day, day % 4) for day in range(1, 10)] + [("S", "B", 3, 7)]
    lines = spark.createDataFrame([(s, k, dt.date(2026, 4, day), n) for s, k, day, n in rows],
                                  "store_id string, sku_id string, order_date_ist date, quantity long")
    found = forecast.demand_forecast(lines)
    found.explain()
    assert "Join" not in capsys.readouterr().out
    days = forecast.daily_series(forecast.daily_units(lines), lines.select("store_id", "sku_id").distinct(),
                                 forecast.TRAIN_START, forecast.TRAIN_END)
    level = forecast.choose_level(forecast.daily_units(lines), forecast.TRAIN_START, forecast.TRAIN_END)
    expected = {r.sku_id: r.q for r in days.groupBy("sku_id").agg(F.percentile("units", level).alias("q")).collect()}
    assert {r.sku_id: r.predicted_units for r in found.collect()} == expected


def test_forecast_driven_allocation_respects_stock_and_demand(spark):
    folder = table_folder("sf0.001")
    ledger = forecast.forecast_driven_allocation_query(spark, folder).cache()
    assert ledger.count() > 0
    bad = ledger.filter((F.col("final_alloc") < 0) | (F.col("final_alloc") > F.col("desired_alloc"))
                        | (F.col("store_total_allocated") > F.coalesce("requirement", F.lit(0))))
    assert bad.count() == 0
    base_pairs = read_table(spark, folder, "planning_base").select(
        "store_id", "product_variant_id").distinct().count()
    assert ledger.select("store_id", "product_variant_id").distinct().count() == base_pairs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_expected_demand_adds_up_to_later_sales(spark, folder):
    lines = fact_order_lines(read_table(spark, table_folder(folder), "order_feed")).cache()
    expected = forecast.expected_daily_demand(lines, forecast.TRAIN_START, forecast.TRAIN_END)
    total = expected.agg(F.sum("daily_demand")).first()[0] * 4
    held_out = F.col("order_date_ist").between(F.lit(forecast.FORECAST_START), F.lit(forecast.FORECAST_END))
    sold = lines.filter(held_out).agg(F.sum("quantity")).first()[0]
    assert 0.8 * sold <= total <= 1.2 * sold, (total, sold)


def test_lost_sales_follow_days_with_stock(spark):
    day = lambda d: dt.date(2026, 4, d)
    lines = spark.createDataFrame(
        [("S", "K", 4, day(1)), ("S", "K", 2, day(2)), ("S", "K", 1, day(3)), ("S", "L", 9, day(3))],
        "store_id string, sku_id string, quantity long, order_date_ist date")
    closing = spark.createDataFrame(
        [("S", "K", day(1), 5), ("S", "K", day(2), 1), ("S", "K", day(3), 0), ("S", "K", day(4), 0),
         ("S", "L", day(3), 0), ("S", "L", day(4), None)],
        "store_id string, sku_id string, snapshot_date date, closing_qty long")
    skus = spark.createDataFrame([("K", "Dairy")], "sku_id string, category string")
    got = forecast.stockout_lost_sales(lines, closing, skus)
    assert {tuple(r) for r in got.collect()} == {("S", "dairy", 2, 1, 6.0, 5.0), ("S", None, 1, 9, 0.0, 0.0)}


def test_stock_beyond_demand_is_at_risk(spark):
    day = lambda d: dt.date(2026, 4, d)
    stock = spark.createDataFrame(
        [("W", "K", day(16), 10, "good", "warehouse"), ("W", "K", day(24), 5, "good", "warehouse"),
         ("W", "K", None, 99, "good", "warehouse"), ("W", "L", day(10), 3, "deep", "warehouse")],
        "store_id string, sku string, picking_date date, available_qty long, inv_bucket string, store_type string")
    candidates = spark.createDataFrame([("S", "K", "W"), ("T", "K", "W")],
                                       "store_id string, product_variant_id string, mh_id string")
    lines = spark.createDataFrame([("S", "K", 14, day(9)), ("T", "K", 7, day(13)), ("S", "K", 70, day(14))],
                                  "store_id string, sku_id string, quantity long, order_date_ist date")
    # Three units a day: of the ten due in two days, four stay; the rest sells by the 24th.
    got = forecast.expiry_writeoff_risk(stock, candidates, lines)
    assert {tuple(r) for r in got.collect()} == {("W", "K", 15, 3.0, 4.0), ("W", "L", 3, 0.0, 3.0)}
