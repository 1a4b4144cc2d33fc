"""Reading the text tables and cutting lineage through the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from darkstore.session import new_run_dir

#: Text handled at once by vectorised code, in bytes of UTF-8.
SLICE_BYTES = 1 << 19
#: What Spark hands to Python at once. Its defaults suit numbers; texts need smaller batches.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
           "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read ``documents``, ``labels`` or ``conversations`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` below the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, job)
    before = {name: spark.conf.get(name) for name in BATCHES}
    try:
        for name, value in BATCHES.items():
            spark.conf.set(name, value)
        frame.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(frame.schema).parquet(path)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``most`` bytes each, one row at least."""
    ends = np.cumsum(np.diff(text_offsets(column)))
    row = 0
    while row < len(column):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield row, stop
        row = stop


def text_offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of the rows of a text column without nulls."""
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=width)
    return offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with nulls read as empty texts."""
    return batch.column(name).fill_null("")
