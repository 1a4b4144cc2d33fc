"""Exact deduplication that keeps frequent texts out of the shuffle.

A few texts (error pages, licence notices) can make up a large share of a corpus, and a
shuffle by digest would send each of them to a single task. Misra-Gries summaries find the
digests that could be that frequent; their exact counts and survivors are worked out by
partial aggregation and broadcast, so those rows never move. All other digests take the
ordinary shuffle, where no group can be larger than the summary's error bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.llm.corpus import read_text_table, stored

#: Counters of a summary. At most so many digests are broadcast (about 60 bytes each), and
#: no digest left to the shuffle has more than 2 / COUNTERS of all rows.
COUNTERS = 2000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of ASCII white space count as one space; null is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "), 256))


def misra_gries(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge counters of equal keys and reduce them to ``capacity``.

    Each count is too low by at most the sum of the cuts, which is under
    total / (capacity + 1).
    """
    keys, where = np.unique(keys, return_inverse=True)
    counts = np.bincount(where, weights=counts, minlength=len(keys)).astype(np.int64)
    if len(keys) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return keys[counts > 0], counts[counts > 0]


def frequent_keys(keys: DataFrame, capacity: int = COUNTERS) -> DataFrame:
    """Keys of the single long column ``key`` that may hold over 2 / capacity of all rows.

    At most ``capacity`` keys come back; every key that frequent is among them.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False)
            found = misra_gries(np.concatenate([found[0], new]),
                                np.concatenate([found[1], np.ones(len(new), np.int64)]), capacity)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["key", "seen"])

    least = keys.count() / capacity
    return (keys.mapInArrow(summarise, "key long, seen long")
            .groupBy("key").agg(F.sum("seen").alias("seen"))
            .where(F.col("seen") >= least).select("key"))


def exact_duplicates(docs: DataFrame, capacity: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which document of its equals stays.

    Returns doc_id, keep_id (smallest doc_id of the equal texts), group_size, kept and
    text_sha256. Null texts equal empty ones. Rows that repeat a doc_id with an equal text
    are one document: they are judged alike. A null doc_id is never the smallest, and stays
    only where all its equals have none. An empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "text_digests")
    candidates = frequent_keys(digests.select(F.xxhash64("digest").alias("key")), capacity)
    winners = stored(
        digests.join(F.broadcast(candidates), F.xxhash64("digest") == F.col("key"), "left_semi")
        .groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "frequent_texts")
    same = Window.partitionBy("digest")
    frequent = digests.join(F.broadcast(winners), "digest")
    rest = (digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumns({"keep_id": F.min("doc_id").over(same), "group_size": F.count("*").over(same)}))
    return frequent.unionByName(rest).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over all documents."""
    return exact_duplicates(read_text_table(spark, folder, "documents"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without exact copies; of equal texts the smallest doc_id stays."""
    dropped = (exact_duplicates(docs).where(~F.col("kept"))
               .select(F.col("doc_id").alias("dropped_id"), F.unhex("text_sha256").alias("dropped_text")).distinct())
    return docs.join(dropped, (docs["doc_id"] == dropped["dropped_id"])
                     & (text_digest(docs["text"]) == dropped["dropped_text"]), "left_anti")
