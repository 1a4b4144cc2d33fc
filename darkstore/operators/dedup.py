"""Keep-first deduplication and key audits.

``dedup_by_key`` is a ``row_number() == 1`` filter over a window. Catalyst turns
that filter into a WindowGroupLimit, which trims each key to one row on the map
side before the shuffle, so repeated keys cost no extra shuffle volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(name: str) -> Column:
    """Ascending with NULLs last."""
    return F.col(name).asc_nulls_last()


def desc_nulls_first(name: str) -> Column:
    """Descending with NULLs first: a NULL counts as the largest value."""
    return F.col(name).desc_nulls_first()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                 rank_col: str = "_row_in_key") -> DataFrame:
    """Keep the first row of every key in ``order_by`` order; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) == 1)
              .drop(rank_col))


def key_audit(df: DataFrame, keys: Sequence[str], count_col: str = "row_count",
              distinct_col: str | None = None, null_keys_fail: bool = False) -> DataFrame:
    """Key values that repeat (or, optionally, contain a NULL part), with their counts.

    With ``distinct_col`` the number of distinct full rows per key is added, so
    exact copies (1) can be told from conflicting versions (more than 1).
    """
    rows = F.count(F.lit(1)).alias(count_col)
    bad = F.col(count_col) >= 2
    if null_keys_fail:
        for k in keys:
            bad = bad | F.col(k).isNull()
    found = df.groupBy(*keys).agg(rows).filter(bad)
    if not distinct_col:
        return found
    # Most keys are fine, so whole rows are only compared for those found. A struct counts NULLs as equal.
    same_key = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return (df.alias("l").join(found.alias("r"), same_key, "left_semi").groupBy(*keys)
            .agg(rows, F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias(distinct_col)))
