"""Load jobs: star build, publishing, database export and resumable batch loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from darkstore.plans import loads, star
from darkstore.session import new_run_dir
from darkstore.sources.tables import RAW_SCHEMAS, read_table
from tests.conftest import table_folder
from tests.oracle import assert_matches_sql, assert_rows_equal, duck

SMALL = "sf0.001"


def test_build_star_schema_writes_the_five_models_and_is_rerunnable(spark):
    folder = table_folder(SMALL)
    first = {r["table_name"]: r["row_count"]
             for r in loads.build_star_schema_query(spark, folder).collect()}
    assert first == {
        "dim_store": star.dim_store_query(spark, folder).count(),
        "dim_sku": star.dim_sku_query(spark, folder).count(),
        "closing_inv_snapshot": star.closing_inventory_query(spark, folder).count(),
        "orders": star.fact_orders_query(spark, folder).count(),
        "order_lines": star.fact_order_lines_query(spark, folder).count(),
    }
    assert_rows_equal(spark.table("darkstore.order_lines").collect(),
                      star.fact_order_lines_query(spark, folder).collect())
    second = {r["table_name"]: r["row_count"]
              for r in loads.build_star_schema_query(spark, folder).collect()}
    assert second == first


def test_bucketed_facts_join_without_a_shuffle(spark, capsys):
    loads.publish_layout_tables_query(spark, table_folder(SMALL))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("darkstore.orders").join(spark.table("darkstore.order_lines"),
                                                      "order_id")
        capsys.readouterr()
        joined.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    parts = spark.sql("SHOW PARTITIONS darkstore.closing_inv_snapshot").count()
    assert parts == read_table(spark, table_folder(SMALL), "inventory_snapshots") \
        .select("snapshot_date").distinct().count()


def test_failing_model_is_named(spark):
    folder = table_folder(SMALL)
    feed = read_table(spark, folder, "order_feed")
    broken = feed.select("order_id", "order_ts", "store_id", "sku_id", "quantity", "unit_price")
    with pytest.raises(loads.ModelError, match="orders"):
        loads.build_star_schema(spark, broken, read_table(spark, folder, "store_master"),
                                read_table(spark, folder, "sku_master"),
                                read_table(spark, folder, "inventory_snapshots"), "darkstore",
                                new_run_dir(spark, "broken_star"))


def test_export_round_trip(spark):
    folder = table_folder(SMALL)
    back = loads.export_order_lines_to_database_query(spark, folder)
    assert_rows_equal(back.collect(), star.fact_order_lines_query(spark, folder).collect())
    assert back.rdd.getNumPartitions() > 1
    # Exporting again replaces the table instead of appending.
    again = loads.export_order_lines_to_database_query(spark, folder)
    assert again.count() == back.count()


def test_export_keeps_non_ascii_text_and_decimals(spark):
    # Made-up lines for the test, with non-ASCII text and a decimal price.
    rows = [("1__x", 1, "Dükkan – Nandipur", "x", 2, "12.34", "ÜBER", "2026-04-01")]
    df = spark.createDataFrame(rows, "id string, order_id long, store_id string, sku_id string, "
                                     "quantity long, unit_price string, promo string, d string")
    df = df.select("id", "order_id", "store_id", "sku_id", "quantity",
                   F.col("unit_price").cast("decimal(18,2)").alias("unit_price"), "promo",
                   F.to_date("d").alias("order_date_ist"))
    back = loads.export_order_lines(df, "jdbc:derby:memory:export_test;create=true", "T1")
    assert_rows_equal(back.collect(), df.collect())


def test_upserts_equal_latest_arrival_and_survive_a_stop(spark):
    folder = table_folder(SMALL)
    feed = read_table(spark, folder, "order_feed")
    root = new_run_dir(spark, "upsert_test")
    partial = loads.upsert_order_lines(feed, root, max_batches=3)
    assert partial.count() > 0
    final = loads.upsert_order_lines(feed, root)
    assert_matches_sql(final, duck(folder), loads.UPSERT_ORDER_LINES_SQL)
    # Loading again finds nothing to do.
    commits = spark.read.parquet(f"{root}/lines/commits").count()
    assert_rows_equal(loads.upsert_order_lines(feed, root).collect(), final.collect())
    assert spark.read.parquet(f"{root}/lines/commits").count() == commits == len(loads.arrival_dates(feed))


def test_resumed_daily_loads_equal_the_order_line_fact(spark):
    folder = table_folder(SMALL)
    feed = read_table(spark, folder, "order_feed")
    root = new_run_dir(spark, "resume_test")
    loads.resume_daily_loads(feed, root, max_batches=5)
    loads.resume_daily_loads(feed, root, max_batches=2)
    final = loads.resume_daily_loads(feed, root)
    assert_matches_sql(final, duck(folder), star.FACT_ORDER_LINES_SQL)
    done = spark.read.parquet(f"{root}/lines/commits")
    assert done.count() == done.select("batch").distinct().count()


def test_rows_that_arrive_on_a_loaded_day_are_merged_from_that_day_on(spark):
    feed = read_table(spark, table_folder(SMALL), "order_feed")
    root, days = new_run_dir(spark, "late_rows_test"), loads.arrival_dates(feed)
    third = loads.arrival_batch(feed, days[2])
    held_back = third.orderBy("order_id", "sku_id").limit(5)
    loads.resume_daily_loads(feed.exceptAll(held_back), root, 5)
    assert_matches_sql(loads.resume_daily_loads(feed, root), duck(table_folder(SMALL)), star.FACT_ORDER_LINES_SQL)
    assert loads.resume_daily_loads(feed.limit(0), new_run_dir(spark, "empty_test")).count() == 0


def made_up_lines(spark, days):
    """Made-up lines: each day brings one new order and a new quantity for order 0."""
    rows = [(order, dt.datetime(2026, 4, 1, day), "S1", "K1", day, None, None, "w1", dt.datetime(2026, 4, 1 + day))
            for day in range(days) for order in {0, day}]
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_feed"]).coalesce(1)


def test_buckets_follow_all_lines_and_not_those_of_a_date(spark, monkeypatch):
    monkeypatch.setattr(star, "LINES_PER_BUCKET", 5)
    feed = made_up_lines(spark, 9)  # 17 lines
    assert star.table_layout("orders", feed)["buckets"] == star.table_layout("order_lines", feed)["buckets"] == 4
