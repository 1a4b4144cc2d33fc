"""Skew-safe running sums against a brute-force computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from darkstore.operators.running import skew_safe_running_sum
from tests.oracle import assert_rows_equal


def _brute(rows, grouped):
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[0] if grouped else None, []).append(r)
    for key, members in groups.items():
        total = 0
        for r in sorted(members, key=lambda r: (r[1], r[2])):
            total += r[3] or 0
            out.append((r[0], r[1], r[2], r[3], total))
    return out


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot group holding most rows, a NULL group, and many small groups.
    for i in range(3000):
        rows.append(("hot", rnd.randint(0, 50), f"s{i:05d}", rnd.randint(-3, 20)))
    for i in range(40):
        rows.append((None, rnd.randint(0, 5), f"n{i:03d}", rnd.randint(0, 9)))
    for g in range(200):
        for i in range(rnd.randint(1, 4)):
            rows.append((f"g{g:03d}", rnd.randint(0, 5), f"t{i}", None if i == 2 else i))
    return rows


def test_grouped_running_sum_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, tier int, sid string, v int")
    order = [F.col("tier").asc(), F.col("sid").asc()]
    # The hot group spans several chunks, and most chunks hold several groups.
    out = skew_safe_running_sum(df, ["grp"], order, "v", "cum", chunks=7)
    assert_rows_equal(out.collect(), _brute(rows, grouped=True))
    plain = skew_safe_running_sum(df, ["grp"], order, "v", "cum")
    assert_rows_equal(plain.collect(), _brute(rows, grouped=True))


def test_global_running_sum_matches_brute_force(spark):
    # The order must be total, so make sid unique across groups.
    rows = [(g, t, f"{g}:{s}", v) for g, t, s, v in _rows()]
    df = spark.createDataFrame(rows, "grp string, tier int, sid string, v int")
    out = skew_safe_running_sum(df, [], [F.col("tier").asc(), F.col("sid").asc()],
                                "v", "cum", chunks=5)
    expected = _brute([("all",) + r[1:] for r in rows], grouped=True)
    got = [(None,) + tuple(r)[1:] for r in out.collect()]
    assert_rows_equal([g[1:] for g in got], [e[1:] for e in expected])
