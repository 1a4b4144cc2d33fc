"""Sales analytics against their DuckDB statements."""

from __future__ import annotations

import pytest

from darkstore.plans import sales as S
from tests.conftest import table_folder
from tests.oracle import assert_matches_sql, duck

CASES = [
    ("store_daily_revenue", S.store_daily_revenue_query, S.STORE_DAILY_REVENUE_SQL),
    ("settled_revenue", S.settled_revenue_query, S.SETTLED_REVENUE_SQL),
    ("hourly_order_profile", S.hourly_order_profile_query, S.HOURLY_ORDER_PROFILE_SQL),
    ("basket_size_distribution", S.basket_size_distribution_query,
     S.BASKET_SIZE_DISTRIBUTION_SQL),
    ("promo_revenue_share", S.promo_revenue_share_query, S.PROMO_REVENUE_SHARE_SQL),
    ("price_above_mrp", S.price_above_mrp_query, S.PRICE_ABOVE_MRP_SQL),
    ("discount_depth_by_category", S.discount_depth_by_category_query,
     S.DISCOUNT_DEPTH_BY_CATEGORY_SQL),
    ("week_over_week_store_revenue", S.week_over_week_store_revenue_query,
     S.WEEK_OVER_WEEK_STORE_REVENUE_SQL),
    ("sku_abc_classes", S.sku_abc_classes_query, S.SKU_ABC_CLASSES_SQL),
    ("sku_pair_affinity", S.sku_pair_affinity_query, S.SKU_PAIR_AFFINITY_SQL),
    ("store_category_mix", S.store_category_mix_query, S.STORE_CATEGORY_MIX_SQL),
    ("revenue_rollup_region_city", S.revenue_rollup_region_city_query,
     S.REVENUE_ROLLUP_REGION_CITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, folder, name, query, sql):
    path = table_folder(folder)
    assert_matches_sql(query(spark, path), duck(path), sql)


def test_promo_codes_that_are_only_white_space_do_not_count(spark):
    import datetime as dt
    from decimal import Decimal

    # Made-up lines: a real code, a padded code, and codes of spaces, a tab and a newline.
    promos = ["P10", " P10 ", "  ", "\t", "\n", None]
    rows = [(i, "S1", f"K{i}", 1, Decimal("10.00"), p, dt.date(2026, 4, 8))
            for i, p in enumerate(promos)]
    lines = spark.createDataFrame(rows, "order_id long, store_id string, sku_id string, "
                                        "quantity long, unit_price decimal(18,2), promo string, "
                                        "order_date_ist date")
    got = S.promo_revenue_share(lines).first()
    assert got["promo_lines"] == 2
    assert got["promo_revenue"] == Decimal("20.00")
