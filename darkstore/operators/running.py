"""Running totals that never put a whole group into one task.

``skew_safe_running_sum`` adds, to every row, the sum of ``value`` over the rows of its
group up to and including itself in a total order (a ROWS frame from the start).

A plain window sends each group (or, without groups, the whole table) to one
task, so one hot group would serialise the job. Here rows are range-partitioned
on (group keys, order keys): Spark samples split points, so a hot group is
spread over consecutive chunks of bounded size. Then

1. each chunk computes running sums of its own rows per group (window over
   group × chunk, bounded by the chunk size);
2. per (group, chunk) totals are computed (at most groups + chunks rows);
3. the offset of a (group, chunk) is the total of the same group in earlier
   chunks. Only the first group of a chunk can continue from an earlier chunk,
   so at most one offset row per chunk is non-zero: that table is bounded by
   the number of partitions and is broadcast.

The chunk ids come from the range exchange, which depends on sampling, so the
chunked rows are checkpointed into ``spark.checkpoint.dir`` before they are
read twice; both reads then see the same chunk ids, also after an executor
is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"
_LOCAL = "_local_sum"
_TOTAL = "_chunk_total"
_OFFSET = "_offset"
_VALUE = "_running_value"


def running_sum(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
                value: str | Column, out_col: str) -> DataFrame:
    """Running sum as a plain window, for groups whose size has a known small bound.

    Each group is sorted in one task; use ``skew_safe_running_sum`` when a
    group can grow with the data.
    """
    w = (Window.partitionBy(*partition_cols).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(out_col, F.sum(v).over(w))


def skew_safe_running_sum(df: DataFrame, partition_cols: Sequence[str],
                          order_cols: Sequence[Column], value: str | Column, out_col: str,
                          chunks: int | None = None) -> DataFrame:
    """Add ``out_col``: the running sum of ``value`` per group in ``order_cols`` order.

    ``order_cols`` must make the order total within a group (ties would make
    the running sum depend on row order). NULL values add nothing.

    ``chunks`` is the number of range partitions; by default the session's shuffle
    partition count. The input is checkpointed first, since finding split points reads it
    once more.
    """
    spark = df.sparkSession
    from darkstore.session import shared_dir
    shared_dir(spark)  # checkpoints below live in the shared folder
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value) if isinstance(value, str) else value
    keys = list(partition_cols)
    staged = df.withColumn(_VALUE, v).checkpoint(eager=True)
    return _chunked(staged, keys, order_cols, out_col, n).select(*df.columns, out_col)


def _chunked(staged: DataFrame, keys: list[str], order_cols: Sequence[Column], out_col: str,
             n: int) -> DataFrame:
    ranged = (staged.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys],
                                        *order_cols)
                    .withColumn(_CHUNK, F.spark_partition_id()))
    # Chunk ids depend on sampled split points; fix them before reading twice.
    ranged = ranged.checkpoint(eager=True)

    w_local = (Window.partitionBy(*keys, _CHUNK).orderBy(*order_cols)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn(_LOCAL, F.sum(_VALUE).over(w_local))

    totals = ranged.groupBy(*keys, _CHUNK).agg(F.sum(_VALUE).alias(_TOTAL))
    w_prev = (Window.partitionBy(*keys).orderBy(_CHUNK)
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (totals.withColumn(_OFFSET, F.sum(_TOTAL).over(w_prev))
                     .filter(F.col(_OFFSET).isNotNull())
                     .select(*keys, _CHUNK, _OFFSET))
    # At most one row per chunk survives the filter (the chunk's first group),
    # so this side is bounded by the partition count and safe to broadcast.
    cond = [local[_CHUNK] == offsets[_CHUNK]] + [local[k].eqNullSafe(offsets[k]) for k in keys]
    joined = local.join(F.broadcast(offsets), cond, "left")
    result = F.coalesce(offsets[_OFFSET], F.lit(0)) + F.coalesce(local[_LOCAL], F.lit(0))
    return joined.select(*[local[c] for c in staged.columns], result.alias(out_col))
