"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

#: Columns of documents, and others whose names the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "kept boolean, n long, signature long, component string, spans string")


def documents(spark: SparkSession, texts: list, first: int = 0) -> DataFrame:
    """A table of (doc_id, text, lang) or of texts alone, numbered from ``first``."""
    rows = [t if isinstance(t, tuple) else (first + i, t, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame([(d, t, lang, "src", None if t is None else len(t), None, 7, 7, "x", "y") for d, t, lang in rows], SCHEMA)


def prose(rng: random.Random, words: int, kinds: int = 400) -> str:
    """Random words from a vocabulary of ``kinds``."""
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(words))


def odd_texts() -> list:
    """Null, empty, blank, short, repeated, very long and unusual texts."""
    rng = random.Random(5)
    long = prose(rng, 30_000, 5000)
    return [None, "", " \t\n", "one", "One", "a b c d e", "a  b\tc d\ne", "...", "été 日本 😀 x", long, long + " end",
            (3, "one", "en"), (None, "no id here", None), (None, None, None), "x " * 300, "same line\nsame line\n\nother"]


def words_of(text: str | None) -> list[str]:
    """Words as runs of anything but ASCII white space."""
    return re.findall(r"[^ \t-\r]+", text or "")
