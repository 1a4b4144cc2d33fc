"""Heavy hitters with bounded memory (Space-Saving summaries).

Each partition keeps at most ``capacity`` counters while it streams its
values. When there are more, the smallest go, and values that come later start
from the largest count that was dropped, since they may have been among them.
A counter is therefore never below its value's count in the partition, and a
summary never runs empty, however even the counts are.

Spark does the merging: partition summaries are (value, count) rows reduced
with a grouped sum, and the top k come from an ordered limit, which keeps only
k rows per task. The per-partition work runs in ``mapInPandas`` on Arrow
batches; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _space_saving(batches: Iterator[pd.DataFrame], column: str,
                  capacity: int) -> Iterator[pd.DataFrame]:
    counters, dropped = pd.Series(dtype="int64"), 0
    for pdf in batches:
        seen = pdf[column].dropna().value_counts()
        if seen.empty:
            continue
        seen = seen + dropped * ~seen.index.isin(counters.index)
        counters = counters.add(seen, fill_value=0).astype("int64")
        if len(counters) > capacity:
            counters = counters.sort_values(ascending=False, kind="stable")
            dropped = max(dropped, int(counters.iloc[capacity]))
            counters = counters.iloc[:capacity]
    if len(counters):
        yield pd.DataFrame({column: counters.index.astype(str),
                            "count": counters.values.astype("int64")})


def heavy_hitters(df: DataFrame, column: str, k: int, capacity: int = 2000) -> DataFrame:
    """Approximate the ``k`` most frequent non-NULL values of a text ``column``.

    Returns (column, est_count) for ``k`` values (fewer only if there are
    fewer), highest first. Counts are exact up to ``capacity`` values.
    """
    summaries = df.select(column).mapInPandas(
        lambda it: _space_saving(it, column, capacity), f"{column} string, count long")
    merged = summaries.groupBy(column).agg(F.sum("count").alias("est_count"))
    return merged.orderBy(F.col("est_count").desc(), F.col(column).asc()).limit(k)
