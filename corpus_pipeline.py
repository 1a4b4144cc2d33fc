"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from darkstore.llm.corpus import read_text_table, stored
from darkstore.llm.exact_duplicates import drop_exact_duplicates
from darkstore.llm.language_id import keep_identified
from darkstore.llm.near_duplicates import keep_one_of_each
from darkstore.llm.packing import pack_corpus
from darkstore.llm.repeated_passages import cut_repeated_passages

#: Each takes (spark, documents, tables folder). All but the last return documents.
STAGES = [
    ("language", keep_identified),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``sf_dir`` that every stage keeps."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
