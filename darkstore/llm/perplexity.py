"""Quality by perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of UTF-8 text. Counts of
the trusted text are grouped and joined as tables that Spark shards by n-gram. They give a
probability to every n-gram that occurs in the corpus. That table can outgrow a machine, so
documents meet it in parts of bounded size, and their surprise is summed over the parts. Equal
rows are summed as one and then take their number again.
A document is kept where its perplexity is usual for trusted text of its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.corpus import read_text_table, stored, text_column, text_offsets, text_slices

#: Bytes in an n-gram; seven at most, for a key of 64 bits with a sign.
ORDER = 5
#: n-grams that are broadcast at once, 12 bytes each.
PART = 4_000_000
#: Bits in the map of trusted ids that every executor gets, 8 MB.
MAP_BITS = 1 << 26
#: Share of the trusted text of a language that its limit accepts, and the slack above it.
QUANTILE, SLACK = 0.99, 1.1
#: Trusted documents that set the limits instead of training the model: one in so many.
HELD_OUT = 8
#: The mean of n bytes strays from what is usual by chance, the more the shorter a text is. So it may
#: exceed its limit by SPREAD / sqrt(n) bits.
SPREAD = 8.0


def grams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each text, as an integer, and the texts' offsets.

    A text's first bytes follow line breaks.
    """
    offsets = text_offsets(column)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.int64)
    offsets = offsets - offsets[0]
    found = data.copy()
    for back in range(1, order):
        before = np.full(len(data), ord("\n"), np.int64)
        before[back:] = data[:len(data) - back]
        for k in range(back):  # these would look into the text before
            at = offsets[:-1] + k
            before[at[at < offsets[1:]]] = ord("\n")
        found |= before << (8 * back)
    return found, offsets


def gram_counts(texts: DataFrame, order: int) -> DataFrame:
    """gram and n over the column ``text``, counted in each task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, seen = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            column = text_column(batch, "text")
            for row, stop in text_slices(column):
                new, n = np.unique(grams(column[row:stop], order)[0], return_counts=True)
                keys, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
                seen = np.bincount(where, np.concatenate([seen, n]), len(keys)).astype(np.int64)
                if len(keys) > PART:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen)], ["gram", "n"])
                    keys, seen = keys[:0], seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen)], ["gram", "n"])

    return (texts.select("text").mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def last(gram: Column, size: int) -> Column:
    """The last ``size`` bytes of an n-gram."""
    return gram.bitwiseAND(F.lit((1 << 8 * size) - 1))


def discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2, and 3 or more."""
    found = {r.n: r.grams for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    n = [found.get(i, 0) for i in range(1, 5)]
    if not all(n):
        return [0, 0.5, 0.75, 0.9]  # too little text, or too short n-grams, to estimate them
    share = n[0] / (n[0] + 2 * n[1])
    return [0, *(max(0.05, i + 1 - (i + 2) * share * n[i + 1] / n[i]) for i in range(3))]


def surprise(counts: DataFrame, asked: DataFrame, order: int) -> DataFrame:
    """gram and bits (minus log2 of the probability of its last byte) for each asked n-gram.

    ``counts`` has the trusted text's n-grams. Shorter n-grams count how many bytes come before
    them. The recursion runs from single bytes up; each step is a join on the n-gram and one on
    its context.
    """
    levels = {order: counts}
    for size in range(order - 1, 0, -1):
        longer = levels[size + 1]
        levels[size] = stored(longer.groupBy(last(F.col("gram"), size).alias("gram")).agg(F.count("*").alias("n")),
                              "gram_counts")
    known = asked.select(last(F.col("gram"), 1).alias("gram")).distinct().withColumn("p", F.lit(1 / 256))
    for size in range(1, order + 1):
        off = discounts(levels[size])
        taken = F.element_at(F.array(*map(F.lit, off)), F.least("n", F.lit(3)).cast("int") + 1)
        context = F.shiftright("gram", 8).alias("context")
        contexts = levels[size].groupBy(context).agg(F.sum("n").alias("total"), F.sum(taken).alias("spare"))
        own = levels[size].select("gram", (F.col("n") - taken).alias("held"))
        lower = known.withColumnsRenamed({"gram": "lower", "p": "lower_p"})
        known = (asked.select(last(F.col("gram"), size).alias("gram")).distinct()
                 .withColumns({"lower": last(F.col("gram"), max(size - 1, 1)), "context": F.shiftright("gram", 8)})
                 .join(lower, "lower").join(own, "gram", "left").join(contexts, "context", "left")
                 .select("gram", F.when(F.col("total").isNull(), F.col("lower_p")).otherwise(
                     (F.coalesce("held", F.lit(0)) + F.col("spare") * F.col("lower_p")) / F.col("total")).alias("p")))
        known = stored(known, "gram_probabilities")
    return known.select("gram", (-F.log2("p")).cast("float").alias("bits"))


def lookup(keys: np.ndarray, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from keys to their values, 0 for others, by hashing with a few tries each."""
    width = max(10, int(2 * len(keys)).bit_length())
    slots = lambda k, salt: ((k.astype(np.uint64) * np.uint64(salt)) >> np.uint64(64 - width)).astype(np.int64)
    tables, salt = [], 0x9E3779B97F4A7C15
    while len(keys):
        at, held, value = slots(keys, salt), np.full(1 << width, -1, np.int64), np.zeros(1 << width, np.float32)
        held[at], value[at] = keys, values
        tables.append((salt, held, value))
        left = held[at] != keys
        keys, values, salt = keys[left], values[left], (salt * 0xD1342543DE82EF95 + 2) % (1 << 64) | 1

    def find(asked: np.ndarray) -> np.ndarray:
        found, rest = np.zeros(len(asked), np.float32), None
        for salt, held, value in tables:
            now = asked if rest is None else asked[rest]
            at = slots(now, salt)
            hit = held[at] == now
            if rest is None:
                found, rest = np.where(hit, value[at], np.float32(0)), np.flatnonzero(~hit)
            else:
                found[rest[hit]] = value[at[hit]]
                rest = rest[~hit]
            if not len(rest):
                break
        return found

    return find


def perplexities(docs: DataFrame, bits: DataFrame, order: int) -> DataFrame:
    """``docs`` (doc_id, lang, text) with size in bytes and perplexity per byte instead of text."""
    spark = docs.sparkSession
    parts = max(1, -(-bits.count() // PART))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sums(part: int) -> DataFrame:
        own = bits.where(F.pmod(F.xxhash64("gram"), F.lit(parts)) == part).toArrow()
        model = spark.sparkContext.broadcast((own["gram"].to_numpy(), own["bits"].to_numpy()))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = lookup(*model.value)
            for batch in batches:
                column = text_column(batch, "text")
                total, size = [], []
                for row, stop in text_slices(column):
                    asked, offsets = grams(column[row:stop], order)
                    so_far = np.concatenate([[0], np.cumsum(find(asked), dtype=np.float64)])
                    total.append(so_far[offsets[1:]] - so_far[offsets[:-1]])
                    size.append(np.diff(offsets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("lang"), batch.column("content"),
                     pa.array(np.concatenate(total or [np.empty(0)])),
                     pa.array(np.concatenate(size or [np.empty(0, np.int64)]))], ["doc_id", "lang", "content", "bits", "size"])

        return docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("content")).mapInArrow(
            score, f"doc_id {kind}, lang string, content long, bits double, size long")

    scored = (reduce(DataFrame.unionByName, [sums(part) for part in range(parts)])
              .groupBy("doc_id", "lang", "size", "content")
              .agg(F.sum("bits").alias("bits"), (F.count("*") / parts).cast("long").alias("rows"))
              .withColumn("bits", F.col("bits") / F.col("rows"))
              .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))))
    return scored.select("doc_id", "lang", "size", F.when(F.col("size") > 0, F.pow(2.0, F.col("bits") / F.col("size")))
                         .alias("perplexity"))


def trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id and text of the ``docs`` whose doc_id is in ``trusted``.

    A map of fixed size, with a bit for each hashed id, spares most other texts the shuffle. The
    join behind it is exact.
    """
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(MAP_BITS))
    part, place = F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit)
    marks = trusted.groupBy(part).agg(F.bitmap_construct_agg(place).alias("marks"))
    octet = F.conv(F.hex(F.substring("marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    power = F.pow(F.lit(2), place % 8).cast("int")
    marked = docs.select("doc_id", "text", part).join(F.broadcast(marks), "part").where(octet.bitwiseAND(power) > 0)
    # An inner join: Spark would move a semi-join before the map.
    return marked.select("doc_id", "text").join(trusted.select("doc_id").distinct(), "doc_id")


def classify_quality(docs: DataFrame, trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """doc_id, lang, perplexity, the limit of its language and kept for every row of ``docs``.

    ``docs`` has doc_id, lang and text; ``trusted`` has the doc_id of texts to learn from. A
    null or empty text has no perplexity and isn't kept. A language without trusted texts to set
    a limit (null is one) takes the highest limit of the others; without any limit all is kept.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    chosen = trusted_texts(docs, trusted)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    counts = stored(gram_counts(chosen.where(~held_out), order), "gram_counts")
    asked = stored(gram_counts(docs, order).select("gram"), "grams")
    scored = stored(perplexities(docs, surprise(counts, asked, order), order), "perplexity")
    limits = (scored.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi").where(held_out)
              .groupBy("lang").agg((F.percentile_approx("perplexity", QUANTILE, 10_000) * SLACK).alias("most")))
    highest = limits.agg(F.max("most").alias("highest"))
    limits = limits.withColumnRenamed("lang", "known_lang")
    return (scored.join(limits, scored.lang.eqNullSafe(limits.known_lang), "left").join(F.broadcast(highest))
            .withColumn("most", F.coalesce("most", "highest", F.lit(float("inf"))))
            .withColumn("excess", F.sqrt("size") * (F.log2("perplexity") - F.log2("most")))
            .select("doc_id", "lang", "perplexity", "most",
                    F.coalesce(F.col("excess") <= SPREAD, F.lit(False)).alias("kept")))


def classify_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against a model of those that are labelled as good."""
    trusted = read_text_table(spark, folder, "labels").where("quality = 1")
    return classify_quality(read_text_table(spark, folder, "documents"), trusted)
