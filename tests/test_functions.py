"""Column rules: exact-decimal drop flag, local business time, blank text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from darkstore.functions import drop_flag, is_blank, line_revenue, local_date, local_time


def test_drop_flag_uses_exact_decimals(spark):
    # 1.10 -> 0.88 is exactly a 20% drop; in doubles it would look like slightly more.
    rows = [(Decimal("1.10"), Decimal("0.88")), (Decimal("1.10"), Decimal("0.87")),
            (Decimal("0.00"), Decimal("0.00")), (None, Decimal("1.00")), (Decimal("5.00"), None)]
    df = spark.createDataFrame(rows, "prev decimal(38,2), cur decimal(38,2)")
    got = [r[0] for r in df.select(drop_flag("prev", "cur")).collect()]
    assert got == [0, 1, 0, 0, 0]


def test_local_time_crosses_midnight(spark):
    rows = [(dt.datetime(2026, 4, 6, 18, 29, 59),), (dt.datetime(2026, 4, 6, 18, 30, 0),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = df.select(local_time("ts").alias("t"), local_date("ts").alias("d")).collect()
    assert [r["d"] for r in got] == [dt.date(2026, 4, 6), dt.date(2026, 4, 7), None]
    assert got[1]["t"] == dt.datetime(2026, 4, 7, 0, 0, 0)


def test_line_revenue_and_blank_text(spark):
    df = spark.createDataFrame([(3, Decimal("7.50"), " "), (None, Decimal("1.00"), "W1")],
                               "q long, p decimal(18,2), s string")
    got = df.select(line_revenue("q", "p").alias("r"), is_blank("s").alias("b")).collect()
    assert [(r["r"], r["b"]) for r in got] == [(Decimal("22.50"), True), (None, False)]
    assert df.schema["q"] and df.select(line_revenue("q", "p")).schema[0].dataType.precision == 38
    assert df.select(F.lit(None).cast("string").alias("x")).select(is_blank("x")).first()[0]
