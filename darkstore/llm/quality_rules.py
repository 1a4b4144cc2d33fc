"""Rule-based quality filter, compiled from a threshold table into Spark expressions.

Every measure is a built-in expression on the text, so the whole filter is one projection:
no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.corpus import read_text_table

#: Characters that mark tables, markup and noise where they are many.
SYMBOLS = "#*$%&|<>"
#: Frequent short words of the languages the filter knows. Prose has some of them.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine er es für ist mit nicht sie und von zu "
    "con de del el en es la las los para por que se su un una y "
    "dans des du elle est et il le les pour qui sur une").split()
#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 8

#: Least and most value of each ratio in a text that is kept; None: no limit.
RULES: dict[str, tuple[float | None, float | None]] = {
    "chars_per_word": (2.0, 14.0),
    "symbols_per_word": (None, 0.3),
    "stop_word_share": (0.02, None),
    "repeated_line_share": (None, 0.5),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def again(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(ordered, lambda o: F.array_sort(F.transform(F.filter(
            F.transform(o, lambda x, k: F.struct(x["i"].alias("i"), (
                x["h"].eqNullSafe(F.get(o, k - 1)["h"]) | x["h"].eqNullSafe(F.get(o, k + 1)["h"])
            ).alias("twice"))), lambda x: x["twice"]), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(places, covered))

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))))
    return F.when(F.size(words) > WINDOW, let(windows, again)).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules use, for every whole text; null has no words."""
    blank = r"[ \t-\r]+"
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.regexp_replace(line, blank, "")) > 0)
    stop = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("*", F.array_remove(F.split("text", blank), "").alias("words"))
            .select(
                "doc_id",
                F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                (F.length("text") - F.length(F.regexp_replace("text", f"[{SYMBOLS}]+", "")))
                .cast("long").alias("n_symbols"),
                let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                let(lines, lambda x: F.size(x)).cast("long").alias("n_lines"),
                repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                F.size(stop).cast("long").alias("n_stop_words")))


def quality_rules(docs: DataFrame, rules: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """The counts and verdict for every row of ``docs`` (doc_id, text).

    ``base_failed``: under 20 words, or over 30 % of the words in repeated windows. ``kept``:
    passes that and every rule of the table. A null, empty or blank text fails. Repeated rows
    are judged alike, and an empty table gives an empty result.
    """
    words = F.greatest("n_words", F.lit(1))
    ratios = {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    held = [ratios[name] >= least for name, (least, _) in (rules or RULES).items() if least is not None]
    held += [ratios[name] <= most for name, (_, most) in (rules or RULES).items() if most is not None]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), reduce(Column.__and__, held, ~failed).alias("kept"),
        *[ratio.alias(name) for name, ratio in ratios.items()])


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """The rules over all documents."""
    return quality_rules(read_text_table(spark, folder, "documents"))
