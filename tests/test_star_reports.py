"""Star-schema models and reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from darkstore.plans import reports, star
from tests.conftest import table_folder
from tests.oracle import assert_matches_sql, duck

CASES = [
    ("dim_store", star.dim_store_query, star.DIM_STORE_SQL),
    ("dim_sku", star.dim_sku_query, star.DIM_SKU_SQL),
    ("closing_inventory", star.closing_inventory_query, star.CLOSING_INVENTORY_SQL),
    ("fact_order_lines", star.fact_order_lines_query, star.FACT_ORDER_LINES_SQL),
    ("fact_orders", star.fact_orders_query, star.FACT_ORDERS_SQL),
    ("fact_orders_literal_dedup", star.fact_orders_literal_dedup_query,
     star.FACT_ORDERS_LITERAL_DEDUP_SQL),
    ("daily_trend", reports.daily_trend_query, reports.DAILY_TREND_SQL),
    ("daily_trend_by_store", reports.daily_trend_by_store_query,
     reports.DAILY_TREND_BY_STORE_SQL),
    ("revenue_by_city_category", reports.revenue_by_city_category_query,
     reports.REVENUE_BY_CITY_CATEGORY_SQL),
    ("revenue_by_city_category_window", reports.revenue_by_city_category_window_query,
     reports.REVENUE_BY_CITY_CATEGORY_WINDOW_SQL),
    ("top_skus_per_store", reports.top_skus_per_store_query, reports.TOP_SKUS_PER_STORE_SQL),
    ("top_skus_per_city", reports.top_skus_per_city_query, reports.TOP_SKUS_PER_CITY_SQL),
    ("days_of_cover", reports.days_of_cover_query, reports.DAYS_OF_COVER_SQL),
    ("days_of_cover_by_date", reports.days_of_cover_by_date_query,
     reports.DAYS_OF_COVER_BY_DATE_SQL),
    ("low_cover_alerts", reports.low_cover_alerts_query, reports.LOW_COVER_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, folder, name, query, sql):
    path = table_folder(folder)
    assert_matches_sql(query(spark, path), duck(path), sql)
