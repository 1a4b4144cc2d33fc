"""Exact and near duplicates and repeated passages against brute force."""

import random
import re
import tracemalloc
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from darkstore.llm import exact_duplicates as exact
from darkstore.llm import near_duplicates as near
from darkstore.llm import shingles
from darkstore.llm.corpus import SLICE_BYTES
from tests.llm.texts import documents, odd_texts, prose, words_of


def varied_texts(seed: int) -> list[str]:
    """Texts with exact copies, copies with a few changed words, and unrelated ones."""
    rng, texts = random.Random(seed), []
    for _ in range(25):
        base = prose(rng, rng.randrange(1, 150)).split()
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            texts.append("  ".join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("capacity", [3, 2000])
def test_exact_duplicates(spark, capacity):
    texts = ["hot  text"] * 40 + ["hot text"] * 3 + varied_texts(1) + odd_texts()
    docs = documents(spark, texts)
    groups = defaultdict(list)
    for row in docs.select("doc_id", "text").collect():
        groups[re.sub(r"[ \t-\r]+", " ", row.text or "")].append(row.doc_id)
    want = sorted(((doc, min((d for d in ids if d is not None), default=None), len(ids))
                   for ids in groups.values() for doc in ids), key=str)
    got = exact.exact_duplicates(docs, capacity).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    kept = exact.drop_exact_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {r.doc_id for r in got if r.kept}
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_misra_gries_finds_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 10_000, 5000), np.full(700, -1), np.full(600, -2)])
    rng.shuffle(keys)
    found = np.empty(0, np.int64), np.empty(0, np.int64)
    for part in np.split(keys, 9):
        found = exact.misra_gries(np.append(found[0], part), np.append(found[1], np.ones(len(part), np.int64)), 20)
    counts = dict(zip(*found))
    assert len(counts) <= 20 and all(n - len(keys) / 21 <= counts[k] <= n for k, n in ((-1, 700), (-2, 600)))


def components(docs: dict) -> dict:
    """(set size, smallest linked doc_id) by brute force over all pairs."""
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = {}
    for doc, text in docs.items():
        words = words_of(text and text.translate(lower))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {doc: doc for doc in docs}
    links = [(a, b) for a, b in combinations(sorted(docs), 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in docs:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {doc: (len(sets[doc]), least[doc]) for doc in docs}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates(spark, seed):
    docs = documents(spark, varied_texts(seed) + [t for t in odd_texts() if not isinstance(t, tuple)])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs).collect()}
    want = components({r.doc_id: r.text for r in docs.collect()})
    assert got == want
    kept = near.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in want.values()}


def test_near_duplicates_of_odd_tables(spark):
    docs = documents(spark, odd_texts())
    assert near.near_duplicates(docs).count() == docs.count()
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_chain_of_links_is_one_component(spark):
    # Each text shares enough with the next one only, so no text links with all.
    words = prose(random.Random(3), 300, 10**6).split()
    docs = documents(spark, [" ".join(words[i:i + 100]) for i in range(0, 190, 10)])
    assert {r.component_id for r in near.near_duplicates(docs).collect()} == {0}


def test_hashing_a_slice_of_texts_takes_little_memory(monkeypatch):
    monkeypatch.setattr(shingles, "_powers", {})
    column = pa.array(["word " * (SLICE_BYTES // 5)])
    tracemalloc.start()
    try:
        shingles.word_hashes(column)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def changed_copies(rng: random.Random) -> list[tuple[list[str], list[str]]]:
    """Passages of 50 to 100 words, and copies with words changed, added or left out inside."""
    pairs = []
    for size, changes, added, missing in (
            (50, [7], [], []), (50, [25], [], []), (60, [30], [], []), (100, [33, 67], [], []), (90, [], [45], []),
            (52, [], [20], []), (90, [], [], [45]), (100, [30], [65], [])):
        passage = prose(rng, size, 10**6).split()
        copy = ["other" if i in changes else word for i, word in enumerate(passage) if i not in missing]
        for i in added:
            copy.insert(i, "more")
        pairs.append((passage, copy))
    return pairs
