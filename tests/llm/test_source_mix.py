"""The mix of sources against a plain run of highest quotients."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from darkstore.llm import source_mix
from tests.llm.texts import documents, odd_texts, prose, words_of

WEIGHTS = (3, 1, 2)


def made_up(spark, rows):
    """Documents (doc_id, text, source) with the other columns of the text tables."""
    own = documents(spark, [(d, t, s) for d, t, s in rows])
    return own.drop("source").withColumnRenamed("lang", "source")


def fair_targets(sizes: dict, share: Fraction, repeats: int) -> dict:
    """Shares by weight; what a source can't take goes to the others until it fits."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), {}
    while len(full) < len(names):
        level = Fraction(total - sum(full.values())) / sum(w for s, w in weights.items() if s not in full)
        over = {s: repeats * sizes[s] for s in names if s not in full and weights[s] * level >= repeats * sizes[s]}
        if not over:
            break
        full |= over
    return {s: full.get(s, weights[s] * level) for s in names}


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(3)
    texts = [t for t in odd_texts() if not isinstance(t, tuple)]
    rows = [(i, prose(rng, rng.randrange(400)), rng.choice(["a", "B", "é", "😀", "￿", None, "a"])) for i in range(300)]
    rows += [(1000 + i, t, "odd") for i, t in enumerate(texts)] + [(2000, None, "silent"), (None, "one two", "a"), (7, "x y", "a"), (7, "x y", "a")]
    mix = source_mix.Mix(shard_blocks=100)
    got = source_mix.mix_documents(made_up(spark, rows).repartition(5), WEIGHTS, mix).collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in got) == Counter((d, s, len(words_of(t))) for d, t, s in rows)

    sizes = Counter({s: 0 for _, _, s in rows})
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = fair_targets(sizes, Fraction(3, 2), 2)
    claims, taken = Counter(), Counter()
    for row in got:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        end = 0
        for piece in row.pieces:
            assert piece.start >= end and piece.words > 0 and 1 <= len(piece.shards) <= 2
            end = piece.start + piece.words
            taken[row.source] += piece.words * len(piece.shards)
        assert end <= row["size"]
    for source, size in sizes.items():
        assert abs(taken[source] - targets[source]) <= mix.block

    # The same from a plain loop that gives each block to the highest quotient.
    worth = {s: targets[s] * -(-n // mix.block) / n for s, n in sizes.items() if n}
    wanted = {s: int(w + Fraction(1, 2)) for s, w in worth.items()}
    for _ in range(sum(wanted.values())):
        claims[max(worth, key=lambda s: worth[s] / (2 * claims[s] + 1))] += 1
    assert claims == Counter({s: n for s, n in wanted.items() if n})


def test_every_shard_holds_the_mix_and_reruns_agree(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 320), "big" if i % 4 else "small") for i in range(400)]
    mix = source_mix.Mix(share=0.5, shard_blocks=200)
    docs = made_up(spark, rows)
    first, second = (sorted(source_mix.mix_documents(d, (1, 1), mix).collect()) for d in (docs, docs.repartition(7)))
    assert first == second
    shards = Counter((shard, r.source) for r in first for p in r.pieces for shard in p.shards)
    assert len(shards) == 20
    assert {n for n in shards.values()} <= {99, 100, 101}


def test_small_and_empty_tables(spark):
    assert source_mix.mix_documents(made_up(spark, []), WEIGHTS).count() == 0
    silent = source_mix.mix_documents(made_up(spark, [(1, None, None), (2, " ", "a")]), WEIGHTS).collect()
    assert [(r["size"], r.target, r.pieces) for r in silent] == [(0, 0.0, [])] * 2
    everything = source_mix.mix_documents(made_up(spark, [(1, "a b", "s")]), WEIGHTS, source_mix.Mix(share=5)).first()
    assert everything.target == 4 and [tuple(p) for p in everything.pieces] == [(0, 2, [1, 1])]
