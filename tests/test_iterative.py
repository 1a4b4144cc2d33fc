"""The iterative allocation against the single shot and its own laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from darkstore.plans.iterative import (
    iterative_allocation_gain,
    iterative_allocation_query,
)
from tests.conftest import table_folder


def test_gain_is_never_negative(spark):
    out = iterative_allocation_query(spark, table_folder("sf0.001"))
    gain = iterative_allocation_gain(out).cache()
    assert gain.filter("gain < 0 OR iterative > requirement").count() == 0
    totals = out.agg(F.sum("final_alloc") - F.sum("single_pass_alloc")).first()[0]
    assert gain.agg(F.sum("gain")).first()[0] == totals
