"""Plan shape: pushdown, pruning, no cartesian products or row-at-a-time Python."""

from __future__ import annotations

import pytest

from darkstore.plans import reports, sales, star
from darkstore.sources.tables import read_table
from tests.conftest import table_folder


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


QUERIES = [
    reports.revenue_by_city_category_query, reports.top_skus_per_store_query,
    reports.days_of_cover_query, reports.daily_trend_query, reports.days_of_cover_by_date_query,
    sales.store_category_mix_query,
    sales.revenue_rollup_region_city_query,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_product_or_python_rows(spark, capsys, query):
    plan = _plan(query(spark, table_folder("sf0.001")), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_snapshot_date_filter_reaches_the_scan(spark, capsys):
    plan = _plan(reports.days_of_cover_query(spark, table_folder("sf0.001")), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("snapshot_date" in s for s in scans), scans


def test_scans_read_only_needed_columns(spark, capsys):
    plan = _plan(reports.daily_trend_query(spark, table_folder("sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("ingested_at" not in s and "src_file" not in s for s in schemas)


def test_line_copies_collapse_before_the_shuffle(spark, capsys):
    feed = read_table(spark, table_folder("sf0.001"), "order_feed")
    plan = _plan(star.fact_orders(feed), capsys)
    # A partial WindowGroupLimit keeps one row per line key within each map task.
    assert "row_number(), 1, Partial" in plan
    assert "partial_sum" in plan
