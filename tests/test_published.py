"""Jobs that publish tables by name, and reports that read nothing else."""

from __future__ import annotations

import datetime as dt
import re

from darkstore.plans import loads, quality, reports
from darkstore.plans.star import DATABASE, fact_order_lines, fact_order_lines_query, publish_model
from darkstore.session import new_run_dir
from darkstore.sources.tables import ORDER_FEED, STORE_MASTER, read_table
from tests.conftest import table_folder
from tests.oracle import assert_matches_sql, assert_rows_equal, duck

SMALL = "sf0.001"


def test_reports_follow_the_published_tables_alone(spark):
    folder = table_folder(SMALL)
    first = loads.reports_from_published_tables_query(spark, folder).collect()
    assert_matches_sql(spark.createDataFrame(first, "report_name string, row_count long, control_total decimal(38,2)"),
                       duck(folder), loads.REPORTS_FROM_PUBLISHED_TABLES_SQL)
    assert_matches_sql(spark.table(f"{DATABASE}.daily_trend"), duck(folder), reports.DAILY_TREND_SQL)
    # Replace the published lines with those of two days: the reports shrink with them.
    feed = read_table(spark, folder, ORDER_FEED)
    few = fact_order_lines(feed).where("order_date_ist between '2026-04-07' and '2026-04-08'")
    publish_model(spark, few, "order_lines", feed)
    loads.write_reports(spark, DATABASE, new_run_dir(spark, "reports_test"))
    again = {r.report_name: r for r in loads.report_totals(spark, DATABASE).collect()}
    assert again["daily_trend"].row_count == 2
    assert again["days_of_cover"].row_count == {r.report_name: r for r in first}["days_of_cover"].row_count


def test_days_of_cover_reads_seven_dates_of_the_published_lines(spark, capsys):
    lines = fact_order_lines_query(spark, table_folder(SMALL))
    assert len(lines.inputFiles()) == lines.select("order_date_ist").distinct().count() > 7
    stock = spark.sql("select 'DS00007' as store_id, 'SK000001' as sku_id, 1L as closing_qty, date'2026-04-14' as snapshot_date")
    capsys.readouterr()
    reports.days_of_cover(lines, stock).explain("formatted")
    filters = re.search(r"PartitionFilters: (.*)", capsys.readouterr().out)[1]
    assert ">= 2026-04-07)" in filters and "< 2026-04-14)" in filters


def test_clean_and_quarantined_lines_have_tables_of_their_own(spark):
    folder = table_folder("odd")
    failed = quality.order_line_quarantine_query(spark, folder)
    assert_matches_sql(failed, duck(folder), quality.ORDER_LINE_QUARANTINE_SQL)
    counts = {r.lane: r.row_count for r in spark.table(f"{DATABASE}.order_line_lanes").collect()}
    assert counts == {"clean": spark.table(f"{DATABASE}.clean_order_lines").count(),
                      "quarantine": spark.table(f"{DATABASE}.quarantined_order_lines").count()}
    assert sum(counts.values()) == read_table(spark, folder, ORDER_FEED).count()
    assert spark.table(f"{DATABASE}.clean_order_lines").columns == read_table(spark, folder, ORDER_FEED).columns
    quality.quarantine_order_lines(read_table(spark, folder, ORDER_FEED).where("store_id is null"), DATABASE,
                                   new_run_dir(spark, "quarantine_test"))
    assert spark.table(f"{DATABASE}.clean_order_lines").count() == 0


def test_text_with_line_breaks_comes_back_character_for_character(spark):
    root = new_run_dir(spark, "multiline_test")
    stores = read_table(spark, table_folder(SMALL), STORE_MASTER).select("store_id", "name", "region", "launched_on").collect()
    # Made-up addresses with everything that could split or trim a record.
    tails = [',\n"MUMBAI"', "\r\nblock 2 ", '\n\n""', " , ", "\té 日本", "\n#1"]
    rows = [(r.store_id, f" {r.name or ''}{tails[i % len(tails)]}", r.region, str(r.launched_on or "")) for i, r in enumerate(stores)]
    frame = spark.createDataFrame(rows, "`Store ID` string, Address string, Region string, `Launched On` string")
    (frame.repartition(3).write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{root}/raw"))
    staged, counts = loads.stage_multiline_extract(spark, f"{root}/raw", loads.ADDRESS_SCHEMA, "t_addresses", DATABASE, root)
    assert counts["rows"] == staged.count() == len(rows) and counts["failed_launched_on"] == 0
    assert_rows_equal(staged.collect(), [(a, b, c, dt.date.fromisoformat(d) if d else None) for a, b, c, d in rows])
    assert spark.table(f"{DATABASE}.t_addresses_load").where("measure = 'rows'").first().row_count == len(rows)
