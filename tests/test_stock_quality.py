"""Stock analytics and data-quality jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from darkstore.plans import quality as Q
from darkstore.plans import stock as K
from darkstore.sources.tables import ORDER_FEED, read_table
from tests.conftest import table_folder
from tests.oracle import assert_matches_sql, duck

CASES = [
    ("stockout_days", K.stockout_days_query, K.STOCKOUT_DAYS_SQL),
    ("implied_receipts", K.implied_receipts_query, K.IMPLIED_RECEIPTS_SQL),
    ("store_stock_age", K.store_stock_age_query, K.STORE_STOCK_AGE_SQL),
    ("snapshot_gaps", K.snapshot_gaps_query, K.SNAPSHOT_GAPS_SQL),
    ("sell_through_rate", K.sell_through_rate_query, K.SELL_THROUGH_RATE_SQL),
    ("dead_stock_pairs", K.dead_stock_pairs_query, K.DEAD_STOCK_PAIRS_SQL),
    ("unsnapshotted_selling_pairs", K.unsnapshotted_selling_pairs_query,
     K.UNSNAPSHOTTED_SELLING_PAIRS_SQL),
    ("audit_order_keys", Q.audit_order_keys_query, Q.AUDIT_ORDER_KEYS_SQL),
    ("audit_line_keys", Q.audit_line_keys_query, Q.AUDIT_LINE_KEYS_SQL),
    ("audit_master_keys", Q.audit_master_keys_query, Q.AUDIT_MASTER_KEYS_SQL),
    ("orphan_order_lines", Q.orphan_order_lines_query, Q.ORPHAN_ORDER_LINES_SQL),
    ("late_arrival_lines", Q.late_arrival_lines_query, Q.LATE_ARRIVAL_LINES_SQL),
    ("dedup_revenue_reconciliation", Q.dedup_revenue_reconciliation_query,
     Q.DEDUP_REVENUE_RECONCILIATION_SQL),
    ("order_line_quarantine", Q.order_line_quarantine_query, Q.ORDER_LINE_QUARANTINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, folder, name, query, sql):
    path = table_folder(folder)
    assert_matches_sql(query(spark, path), duck(path), sql)


def test_line_audit_compares_whole_rows_of_found_keys_only(spark, capsys):
    feed = read_table(spark, table_folder("odd"), ORDER_FEED)
    Q.audit_line_keys(feed).explain()
    assert "LeftSemi" in capsys.readouterr().out
