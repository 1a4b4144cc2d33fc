"""Restating closed sales days against a statement that rebuilds the fact for every run."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from darkstore.plans import restate, star
from darkstore.session import new_run_dir
from darkstore.sources.tables import ORDER_FEED, RAW_SCHEMAS
from tests.conftest import table_folder
from tests.oracle import assert_matches_sql, assert_rows_equal, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_moves_and_table_match_a_rebuild_for_every_run(spark, folder):
    path = table_folder(folder)
    assert_matches_sql(restate.restate_closed_days_query(spark, path), duck(path), restate.RESTATE_CLOSED_DAYS_SQL)
    assert_matches_sql(spark.table("darkstore.order_lines"), duck(path), star.FACT_ORDER_LINES_SQL)


def test_only_changed_dates_get_new_files(spark):
    def line(order, day, arrives, quantity=1, sku="K"):
        at = dt.datetime(2026, 4, day, 6)
        return (order, at, "S", sku, quantity, Decimal(10), None, "f", dt.datetime(2026, 4, arrives, 7))

    # Made-up lines: one for day 1 arrives on day 4, and on day 5 order 2 turns out to be of day 3.
    rows = [line(1, 1, 1), line(2, 2, 2), line(3, 3, 3), line(4, 1, 4, 5), line(3, 3, 4), line(9, 4, 4),
            (2, dt.datetime(2026, 4, 3, 6), "S", "K", 1, Decimal(10), None, "f", dt.datetime(2026, 4, 5, 7))]
    feed, d = spark.createDataFrame(rows, RAW_SCHEMAS[ORDER_FEED]), lambda day: dt.date(2026, 4, day)
    report = restate.restate_closed_days(feed, new_run_dir(spark, "restate_test")).collect()
    assert_rows_equal(report, [(d(4), d(1), 1, 2, Decimal(10), Decimal(60)), (d(5), d(2), 1, 0, Decimal(10), Decimal(0)),
                               (d(5), d(3), 1, 2, Decimal(10), Decimal(20))])
    table = spark.table("darkstore.order_lines")
    runs = {day: {re.search(r"/run=(\d+)/", f)[1] for f in table.where(f"order_date_ist = '{d(day)}'").inputFiles()}
            for day in range(1, 5)}
    assert runs == {1: {"4"}, 2: set(), 3: {"5"}, 4: {"4"}}


def test_a_later_time_on_the_same_date_rewrites_nothing(spark):
    def line(hour, arrives):
        return (1, dt.datetime(2026, 4, 1, hour), "S", "K", 2, Decimal(10), None, "f", dt.datetime(2026, 4, arrives, 7))

    # Made-up line, sent again on day 2 with a later order time, and on day 3 as it was at first.
    feed = spark.createDataFrame([line(5, 1), line(6, 2), line(5, 3)], RAW_SCHEMAS[ORDER_FEED])
    assert restate.restate_closed_days(feed, new_run_dir(spark, "restate_test")).collect() == []
    table = spark.table("darkstore.order_lines")
    assert {re.search(r"/run=(\d+)/", f)[1] for f in table.inputFiles()} == {"1"}
    assert table.count() == 1
