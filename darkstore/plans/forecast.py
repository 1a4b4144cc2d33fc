"""Daily demand forecast per store × SKU, and allocation driven by it.

Demand is intermittent: most pairs sell nothing on most days. Under absolute
error the best constant forecast is a quantile of the daily series near its
median, not its mean, so the model predicts a per-pair quantile of the
training days (zero days included). The quantile level is learnt: each
candidate is fitted on the earlier training days and scored on the later
ones, and the best level is refitted on all training days.

A requirement needs the units to expect in all, which a median-like forecast
puts far too low for sparse demand, so stock is planned from the mean.

Everything runs per pair with built-in functions: a pair's training days are one
short array, with zeros for the days without sales.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.plans.allocation import (
    RUN_DATE,
    AllocationInputs,
    candidate_warehouses_query,
    is_usable_lot,
    network_allocation,
)
from darkstore.plans.star import closing_inventory, dim_sku, fact_order_lines
from darkstore.session import shared_dir
from darkstore.sources.tables import (
    EXPIRY_STOCK,
    INVENTORY_SNAPSHOTS,
    ORDER_FEED,
    SKU_MASTER,
    read_table,
)

TRAIN_START = dt.date(2026, 4, 1)
TRAIN_END = dt.date(2026, 4, 10)
FORECAST_START = dt.date(2026, 4, 11)
FORECAST_END = dt.date(2026, 4, 14)
QUANTILE_LEVELS = (0.3, 0.4, 0.5, 0.6)
PAIR = ["store_id", "sku_id"]


def daily_units(lines: DataFrame) -> DataFrame:
    """Units per (store, SKU, local date) for lines with both ids."""
    return (lines.filter(F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
                 .groupBy(*PAIR, F.col("order_date_ist").alias("day"))
                 .agg(F.sum("quantity").alias("units")))


def _grid(pairs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return pairs.select(*PAIR, F.explode(days).alias("day"))


def daily_series(daily: DataFrame, pairs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every pair's units on every day from ``start`` to ``end``, 0 for no sales."""
    grid = _grid(pairs, start, end)
    joined = grid.join(daily, PAIR + ["day"], "left")
    return joined.select(*PAIR, "day", F.coalesce(F.col("units"), F.lit(0)).cast("double")
                         .alias("units"))


def _units_of_days(start: dt.date, end: dt.date) -> Column:
    """An aggregate over a pair's rows of daily units: its units on every day from ``start`` to ``end``, 0 for no sales."""
    units = F.coalesce(F.col("units"), F.lit(0)).cast("double")
    sold = F.collect_list(F.when(F.col("day").between(F.lit(start), F.lit(end)), units))
    return F.concat(sold, F.array_repeat(F.lit(0.0), F.lit((end - start).days + 1) - F.size(sold)))


def _quantile(ordered: Column, size: int, level: float) -> Column:
    """The quantile of an ascending array of ``size`` numbers, between the two nearest ones."""
    at = (size - 1) * level
    low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
    between = low * F.lit(math.ceil(at) - at) + high * F.lit(at - math.floor(at))
    return F.when(low == high, low).otherwise(between)


def choose_level(daily: DataFrame, start: dt.date, end: dt.date,
                 levels=QUANTILE_LEVELS, holdout_days: int = 4) -> float:
    """The quantile level with the lowest absolute error on the last training days."""
    fit_end = end - dt.timedelta(days=holdout_days)
    pairs = daily.groupBy(*PAIR).agg(
        F.sort_array(_units_of_days(start, fit_end)).alias("fitted"),
        _units_of_days(fit_end + dt.timedelta(days=1), end).alias("held"))
    size = (fit_end - start).days + 1
    values = pairs.select("held", *[_quantile(F.col("fitted"), size, q).alias(str(q)) for q in levels])

    def error(level: float) -> Column:
        return F.aggregate("held", F.lit(0.0), lambda total, units: total + F.abs(units - F.col(f"`{level}`")))

    errors = values.agg(*[F.avg(error(q)).alias(str(q)) for q in levels]).first().asDict()
    return min(levels, key=lambda q: (errors[str(q)], abs(q - 0.5)))


def fit_daily_demand(lines: DataFrame, start: dt.date = TRAIN_START,
                     end: dt.date = TRAIN_END) -> DataFrame:
    """Per pair: the learnt daily demand from lines between ``start`` and ``end``.

    The daily units are checkpointed, since choosing the level and fitting it both read them.
    """
    shared_dir(lines.sparkSession)
    within = lines.filter(F.col("order_date_ist").between(F.lit(start), F.lit(end)))
    daily = daily_units(within).checkpoint(eager=True)
    level = choose_level(daily, start, end)
    fitted = daily.groupBy(*PAIR).agg(F.sort_array(_units_of_days(start, end)).alias("units"))
    demand = _quantile(F.col("units"), (end - start).days + 1, level)
    return fitted.select(*PAIR, F.greatest(demand, F.lit(0.0)).alias("daily_demand"))


def demand_forecast(lines: DataFrame, train_start: dt.date = TRAIN_START,
                    train_end: dt.date = TRAIN_END, start: dt.date = FORECAST_START,
                    end: dt.date = FORECAST_END) -> DataFrame:
    """Predicted units per pair and day from ``start`` to ``end``, from training days only."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return fit_daily_demand(lines, train_start, train_end).select(
        *PAIR, F.explode(days).alias("sales_date"), F.col("daily_demand").alias("predicted_units"))


def expected_daily_demand(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per pair with lines from ``start`` to ``end``: its mean units per day, at least 0."""
    within = lines.filter(F.col("order_date_ist").between(F.lit(start), F.lit(end))
                          & F.col("store_id").isNotNull() & F.col("sku_id").isNotNull())
    mean = F.coalesce(F.sum("quantity"), F.lit(0)) / F.lit(float((end - start).days + 1))
    return within.groupBy(*PAIR).agg(F.greatest(mean, F.lit(0.0)).alias("daily_demand"))


def forecast_requirement(lines: DataFrame, closing: DataFrame, as_of: dt.date = FORECAST_END,
                         history_days: int = 14, cover_days: int = 4) -> DataFrame:
    """Units each pair should receive: forecast demand over ``cover_days`` net of stock.

    Demand is expected from the ``history_days`` up to ``as_of``; the stock is the
    closing quantity on ``as_of`` (0 when unknown). Requirement is rounded up
    and never negative; it is one row per pair.
    """
    start = as_of - dt.timedelta(days=history_days - 1)
    model = expected_daily_demand(lines, start, as_of)
    stock = closing.filter(F.col("snapshot_date") == F.lit(as_of)).select(*PAIR, "closing_qty")
    joined = model.join(stock, PAIR, "left")
    need = F.ceil(F.col("daily_demand") * cover_days) - F.coalesce(F.col("closing_qty"), F.lit(0))
    return joined.select(F.col("store_id"), F.col("sku_id").alias("product_variant_id"),
                         F.greatest(need, F.lit(0)).cast("bigint").alias("requirement"))


def forecast_driven_allocation(lines: DataFrame, closing: DataFrame, stock: DataFrame,
                               base: DataFrame, purchase_orders: DataFrame,
                               sku_lanes: DataFrame, store_lanes: DataFrame,
                               as_of: dt.date = FORECAST_END, cover_days: int = 4) -> DataFrame:
    """The network allocation with the forecast requirement in place of the placeholder."""
    requirement = forecast_requirement(lines, closing, as_of, cover_days=cover_days)
    return network_allocation(stock, base, purchase_orders, sku_lanes, store_lanes, requirement,
                              run_date=as_of)


def stockout_lost_sales(lines: DataFrame, closing: DataFrame, skus: DataFrame) -> DataFrame:
    """Units that stores could not sell on days they closed without stock.

    Such a day's forecast is what the pair sold on average on days that it closed with stock, 0
    if there are none. Days without sales count as 0, as do days with more returns than sales.
    Returns one row per store and lower-case category (NULL for SKUs outside ``skus``).
    """
    sold = F.greatest(F.coalesce(F.col("units"), F.lit(0)), F.lit(0))
    daily = daily_units(lines).withColumnRenamed("day", "snapshot_date")
    usual = F.avg(F.when(F.col("closing_qty") > 0, F.col("sold"))).over(Window.partitionBy(*PAIR))
    days = (closing.select(*PAIR, "snapshot_date", "closing_qty")
            .join(daily, [*PAIR, "snapshot_date"], "left").withColumn("sold", sold)
            .withColumn("forecast", F.coalesce(usual, F.lit(0.0))).filter("closing_qty = 0"))
    per_pair = days.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("days"), F.sum("sold").alias("sold"), F.sum("forecast").alias("forecast"),
        F.sum(F.greatest(F.col("forecast") - F.col("sold"), F.lit(0.0))).alias("lost"))
    return (per_pair.join(skus.select("sku_id", F.lower("category").alias("category")), "sku_id", "left")
            .groupBy("store_id", "category")
            .agg(F.sum("days").alias("stockout_days"), F.sum("sold").cast("bigint").alias("units_sold"),
                 F.sum("forecast").alias("forecast_units"), F.sum("lost").alias("lost_units")))


def expiry_writeoff_risk(stock: DataFrame, candidates: DataFrame, lines: DataFrame,
                         run_date: dt.date = RUN_DATE, history_days: int = 7) -> DataFrame:
    """Warehouse stock that store demand cannot absorb before its picking date.

    Demand is the mean of the ``history_days`` before ``run_date``, summed over the stores that
    the warehouse may supply. Stock leaves by picking date, the earliest first, so what is at
    risk is the largest surplus of units due by some date over the demand until then.
    """
    lot = ["mh_id", "product_variant_id"]
    dated = (stock.filter(is_usable_lot() & F.col("picking_date").isNotNull())
             .groupBy(F.col("store_id").alias("mh_id"), F.col("sku").alias("product_variant_id"), "picking_date")
             .agg(F.sum("available_qty").alias("units")))
    demand = expected_daily_demand(lines, run_date - dt.timedelta(days=history_days),
                                   run_date - dt.timedelta(days=1))
    wanted = (candidates.select(*lot, "store_id").distinct()
              .join(demand.withColumnRenamed("sku_id", "product_variant_id"), ["store_id", "product_variant_id"])
              .groupBy(*lot).agg(F.sum("daily_demand").alias("daily_demand")))
    due = F.sum("units").over(Window.partitionBy(*lot).orderBy("picking_date"))
    days = F.greatest(F.datediff("picking_date", F.lit(run_date)), F.lit(0))
    surplus = F.max(F.col("due") - F.col("daily_demand") * days)
    return (dated.withColumn("due", due).join(wanted, lot, "left")
            .withColumn("daily_demand", F.coalesce("daily_demand", F.lit(0.0)))
            .groupBy(*lot, "daily_demand").agg(F.sum("units").alias("dated_units"), surplus.alias("surplus"))
            .filter("dated_units > 0")
            .select(*lot, "dated_units", "daily_demand",
                    F.least(F.greatest("surplus", F.lit(0.0)), F.col("dated_units").cast("double"))
                    .alias("at_risk_units")))


def mean_absolute_error(forecast: DataFrame, lines: DataFrame) -> tuple[float, float]:
    """MAE of a forecast against actual daily units, and of the training-mean baseline."""
    start, end = (forecast.agg(F.min("sales_date"), F.max("sales_date")).first())
    pairs = forecast.select(*PAIR).distinct()
    actual = daily_series(daily_units(lines), pairs, start, end)
    train = daily_series(daily_units(lines), pairs, TRAIN_START, TRAIN_END)
    mean = train.groupBy(*PAIR).agg(F.avg("units").alias("mean"))
    joined = (actual.join(forecast.withColumnRenamed("sales_date", "day"), PAIR + ["day"])
                    .join(mean, PAIR))
    row = joined.agg(F.avg(F.abs(F.col("units") - F.col("predicted_units"))).alias("model"),
                     F.avg(F.abs(F.col("units") - F.col("mean"))).alias("baseline")).first()
    return row["model"], row["baseline"]


# --------------------------------------------------------------------------- query entry points

def demand_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    return demand_forecast(fact_order_lines(read_table(spark, folder, ORDER_FEED)))


def forecast_driven_allocation_query(spark: SparkSession, folder: str) -> DataFrame:
    i = AllocationInputs(spark, folder)
    return forecast_driven_allocation(
        fact_order_lines(read_table(spark, folder, ORDER_FEED)),
        closing_inventory(read_table(spark, folder, INVENTORY_SNAPSHOTS)),
        i.stock, i.base, i.purchase_orders, i.sku_lanes, i.store_lanes)


def stockout_lost_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    return stockout_lost_sales(
        fact_order_lines(read_table(spark, folder, ORDER_FEED)),
        closing_inventory(read_table(spark, folder, INVENTORY_SNAPSHOTS)),
        dim_sku(read_table(spark, folder, SKU_MASTER)))


def expiry_writeoff_risk_query(spark: SparkSession, folder: str) -> DataFrame:
    return expiry_writeoff_risk(
        read_table(spark, folder, EXPIRY_STOCK), candidate_warehouses_query(spark, folder),
        fact_order_lines(read_table(spark, folder, ORDER_FEED)))
