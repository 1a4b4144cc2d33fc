"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words of a source form one long tape, cut into blocks of equal length (the last one may be
shorter). A source whose target is worth t blocks claims them with the quotients t/1, t/3, t/5, ...,
and the highest quotients of all sources win: those of 1/2 or more, which gives every source its
target rounded to whole blocks. The order of the quotients also deals the blocks to shards, so
each shard holds a whole number of blocks of every source, in the proportions of the mix.

Since a claim's quotient is known from the source's target and the claim's number alone, no
list of claims is built or sorted: which blocks win is worked out row by row. Blocks take their
claims in a seeded order of the source. A source whose target exceeds its size begins its tape
again, so no block is taken twice before every block is taken once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.corpus import read_text_table, stored
from darkstore.operators.running import skew_safe_running_sum

#: Multipliers that put the blocks of a source in a seeded order. Block counts that are a
#: multiple of all four would exceed 64 bits, so one of them always reaches every place once.
STEPS = (999_983, 999_979, 999_961, 999_959)


class Mix(NamedTuple):
    """How much to take. ``share``: words of the mix over those of all documents; ``repeats``:
    most copies of a word; ``block``: words in a block; ``shard_blocks``: blocks in a shard."""
    share: float = 1.5
    repeats: int = 2
    block: int = 32
    shard_blocks: int = 8192
    seed: int = 1


def word_tapes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words; null: 0) and stop, where the document ends on its source's tape."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", words.alias("size"))
    return skew_safe_running_sum(sized, ["source"], [F.col("doc_id").asc_nulls_last(), F.col("size")], "size", "stop")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``sources`` with a weight each: ``weights`` repeated over the sources by code point, null last."""
    placed = skew_safe_running_sum(sources, [], [F.col("source").asc_nulls_last()], F.lit(1), "place")
    at = (F.col("place") - 1) % len(weights) + 1
    return placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), at.cast("int"))).drop("place")


def with_targets(sources: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Add ``target``: the words to take from each source (source, source_size, whole weight).

    Targets follow the weights, but none exceeds its source's size times ``repeats``; what is
    over goes to the other sources by weight until it fits. Each round is one aggregate.
    """
    most = F.col("source_size") * mix.repeats
    words, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    total, level, before = mix.share * (words or 0), 0.0, -1
    open_weight, full, n_full = weights or 0, 0, 0
    while n_full != before and open_weight:
        before, level = n_full, (total - full) / open_weight
        over = most <= F.col("weight") * level
        full, open_weight, n_full = sources.agg(
            F.coalesce(F.sum(F.when(over, most)), F.lit(0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0)), F.count_if(over)).first()
    share = F.col("weight") * F.lit(float(level))
    target = F.least(most.cast("double"), share) if open_weight else most.cast("double")
    return sources.withColumn("target", target)


def taken_pieces(mix: Mix, shards: int) -> Column:
    """The pieces that the mix takes of a document, over the columns of its row and source.

    Each has start and words (within the document) and shards, one for each copy.
    """
    words = F.greatest("source_size", F.lit(1))
    blocks = F.ceil(words / mix.block)
    worth = F.col("target") * blocks / words
    quota = F.floor(worth + 0.5)
    step = F.coalesce(*[F.when(blocks % s != 0, s) for s in STEPS[:-1]], F.lit(STEPS[-1]))
    begin = F.col("stop") - F.col("size")

    def piece(block: Column) -> Column:
        start = F.greatest(block * mix.block, begin)
        place = F.pmod(block * step + mix.seed, blocks)
        claims = F.filter(F.transform(F.sequence(F.lit(0), F.lit(mix.repeats - 1)), lambda copy: place + copy * blocks),
                          lambda claim: claim < quota)
        return F.struct(
            (start - begin).alias("start"),
            (F.least((block + 1) * mix.block, F.col("stop")) - start).alias("words"),
            F.transform(claims, lambda claim: F.least(F.lit(shards), F.ceil((claim + 0.5) * shards / worth))
                        .cast("int")).alias("shards"))

    first, last = F.floor(begin / mix.block), F.floor((F.col("stop") - 1) / mix.block)
    return F.filter(F.transform(F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array().cast("array<long>")),
                                piece), lambda x: F.size(x["shards"]) > 0)


def mix_sources(tapes: DataFrame, targets: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size, source_size, target and pieces.

    ``tapes`` comes from ``word_tapes`` and ``targets`` from ``with_targets``. Every row keeps
    its own pieces, repeated rows and rows without doc_id included; documents without words have
    none. A null source is a source. An empty table gives an empty result.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    shards = max(1, round(total / mix.block / mix.shard_blocks))
    own = targets.select(F.col("source").alias("own_source"), "source_size", "target")
    return (tapes.join(own, F.col("source").eqNullSafe(F.col("own_source")))
            .select("doc_id", "source", "size", "source_size", "target", taken_pieces(mix, shards).alias("pieces")))


def mix_documents(docs: DataFrame, weights: tuple[int, ...], mix: Mix = Mix()) -> DataFrame:
    """``mix_sources`` over documents (doc_id, source, text) whose sources weigh ``weights`` in turn."""
    tapes = word_tapes(docs)
    sizes = stored(tapes.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    targets = stored(with_targets(stored(cycled_weights(sizes, weights), "source_weights"), mix), "source_targets")
    return mix_sources(tapes, targets, mix)


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter the mix of all sources."""
    mixed = mix_documents(read_text_table(spark, folder, "documents"), (3, 1, 2))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, x: total + x["words"] * F.size(x["shards"]))
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
