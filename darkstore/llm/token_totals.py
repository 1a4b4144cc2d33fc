"""Token totals by source, language and tokenizer version, kept current by signed deltas.

A batch adds, removes or revises token counts of documents. It is reduced to one signed
delta per source, language and tokenizer, and the totals are the sum of all deltas, so no
batch reads the corpus again. A batch counts from the moment its commit row exists, and once
only: if it is sent again after a failure, the first committed attempt holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.llm.corpus import read_text_table, stored
from darkstore.llm.tokens import byte_tokens, vocabulary
from darkstore.session import new_run_dir

GROUP = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"
COMMITS = "batch string, attempt string, committed_at timestamp"


def token_counts(docs: DataFrame, ranks: str, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and tokens of every whole text; a null text has 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_tokens(ranks)
        for batch in batches:
            tokens = [len(coder.encode(text.as_py() or "")) // 4 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array(tokens, pa.int64())],
                ["doc_id", "source", "lang", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "source", "lang", "text")
            .mapInArrow(count, f"doc_id {kind}, source string, lang string, tokens long")
            .withColumn("tokenizer", F.lit(tokenizer)))


def signed_changes(removed: DataFrame | None, added: DataFrame | None) -> DataFrame:
    """Counts that leave the totals and counts that join them. A revision is one of each."""
    sides = [side.select(*GROUP, "tokens", F.lit(sign).alias("sign"))
             for side, sign in ((removed, -1), (added, 1)) if side is not None]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def commit_batch(changes: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of signed changes to the totals in ``folder``; sending it again has no effect."""
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    (changes.groupBy(*GROUP)
     .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).alias("tokens"))
     .withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
     .write.mode("append").parquet(f"{folder}/deltas"))
    (spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"),
                           F.current_timestamp().alias("committed_at"))
     .write.mode("append").parquet(f"{folder}/commits"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """source, lang, tokenizer, documents and tokens over all committed batches.

    Null sources and languages are groups of their own. Groups that have lost all their
    documents are left out.
    """
    first = Window.partitionBy("batch").orderBy("committed_at", "attempt")
    commits = (spark.read.schema(COMMITS).parquet(f"{folder}/commits")
               .withColumn("place", F.row_number().over(first)).where("place = 1"))
    deltas = spark.read.schema(DELTAS).parquet(f"{folder}/deltas")
    return (deltas.join(commits.select("batch", "attempt"), ["batch", "attempt"], "left_semi")
            .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0"))


def token_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of all documents after two batches.

    The first counts every document with the English vocabulary. The second moves those in
    other languages to the multilingual one, which needs fewer tokens for them.
    """
    docs, totals = read_text_table(spark, folder, "documents"), new_run_dir(spark, "token_totals")
    english = stored(token_counts(docs, vocabulary("byte_bpe_50k.tiktoken"), "byte_bpe_50k"), "token_counts")
    commit_batch(signed_changes(None, english), totals, "load")
    other = token_counts(docs.where("lang != 'en'"), vocabulary("byte_bpe_multi_50k.tiktoken"), "byte_bpe_multi_50k")
    commit_batch(signed_changes(english.where("lang != 'en'"), other), totals, "multilingual")
    return token_totals(spark, totals)
