"""Language identification by compression.

A text compresses best against a dictionary of its own language. For every language a
sample of its texts becomes a raw-content dictionary; each document is compressed once per
language and takes the one with the smallest result. A narrow margin over the second best
means that the text is mixed, foreign or no prose, and is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.llm.corpus import read_text_table

#: The sample behind a language's dictionary: so many texts, so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 120, 1000
#: Text compressed at once, in bytes. A dictionary helps at the start of a text only, so each block
#: of a long one begins with it again.
BLOCK_BYTES = 1 << 16
#: Least lead over the second best language, as a share of its compressed size.
LEAST_MARGIN = 0.004
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text by language, the language with most texts first.

    ``labelled`` has doc_id, text and lang. The sample is bounded by SAMPLE_TEXTS and
    SAMPLE_CHARS. A hash of the text picks the texts and where their parts begin, so it is the
    same on every run. Rows without text or lang teach nothing.
    """
    order = Window.partitionBy("lang").orderBy("pick", "part")
    salted = Window.partitionBy("lang", F.pmod(F.hash("pick"), F.lit(64))).orderBy("pick", "part")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    part = F.substr("text", start.cast("int"), F.lit(SAMPLE_CHARS))
    sizes = {r.lang: r.n for r in labelled.where("text is not null and lang is not null")
             .groupBy("lang").agg(F.count("*").alias("n")).collect()}
    rows = (labelled.where("lang is not null and trim(text) != ''")
            .select("lang", F.xxhash64("text").alias("pick"), part.alias("part")).distinct()
            .withColumn("place", F.row_number().over(salted)).where(F.col("place") <= SAMPLE_TEXTS)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS)
            .orderBy("lang", "place").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.part)
    return {lang: "\n".join(samples[lang]).encode()
            for lang in sorted(samples, key=lambda x: (-sizes[x], x))}


def compressors(samples: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    """A compressor per language. Matches of under five bytes say little about a language."""
    how = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=16, chain_log=16, search_log=3, min_match=5,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False)
    made = {}
    for lang, sample in samples.items():
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=how)
        made[lang] = zstandard.ZstdCompressor(compression_params=how, dict_data=words)
    return made


def guess(text: str, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language of a text and its lead over the second best, from 0 to 1.

    Ties go to the language with most labelled texts. With a single language the lead is 1.
    """
    if not by_language or not LETTER.search(text):
        return UNKNOWN, 0.0
    data = text.encode()
    blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    sizes = {lang: sum(len(c.compress(block)) for block in blocks) for lang, c in by_language.items()}
    best = min(sizes, key=sizes.__getitem__)
    others = [size for lang, size in sizes.items() if lang != best]
    return best, 1 - sizes[best] / min(others) if others else 1.0


def identify_languages(docs: DataFrame, samples: dict[str, bytes],
                       least_margin: float = LEAST_MARGIN) -> DataFrame:
    """doc_id, lang_pred, score (the margin) and rejected for every row of ``docs``.

    Only the text decides. Null texts and texts without a letter are ``und`` with score 0 and
    rejected. Repeated rows are judged alike, and an empty table gives an empty result.
    """
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_language = compressors(samples)
        for batch in batches:
            found = [guess(text or "", by_language) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rejected = (F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_margin)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(classify, f"doc_id {kind}, lang_pred string, score double")
            .withColumn("rejected", rejected))


def language_id_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_text_table(spark, folder, "documents")
    found = identify_languages(docs, language_samples(docs.where(f"not ({HELD_OUT})")))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language is clear, unchanged; no row moves between tasks."""
    samples = language_samples(docs.where(f"not ({HELD_OUT})"))

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_language = compressors(samples)
        for batch in batches:
            found = [guess(text or "", by_language) for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([lang != UNKNOWN and margin >= LEAST_MARGIN
                                         for lang, margin in found], pa.bool_()))

    return docs.mapInArrow(clear, docs.schema)
