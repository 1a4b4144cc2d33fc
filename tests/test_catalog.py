"""Replacing named tables."""

from __future__ import annotations

import pytest

from darkstore.plans.star import fact_order_lines_query
from tests.conftest import table_folder


def test_a_date_filter_prunes_order_lines(spark):
    lines = fact_order_lines_query(spark, table_folder("sf0.001")).filter("order_date_ist = DATE '2026-04-05'")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date_ist" in plan
    assert lines.count() > 0
