"""Encoding, packing and token totals."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from darkstore.llm import bpe, packing, token_totals
from darkstore.llm.tokens import byte_tokens, vocabulary
from tests.llm.texts import documents, odd_texts, prose


def test_word_bpe_equals_the_library(spark):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [t for t in odd_texts() if not isinstance(t, tuple)] + [
        "I'll say 'tis WE'RE 12½", "ΑΣ ΣΑΣ İstanbul ẞ", "é q r　s\x85t x\x1cy", "a<|endoftext|>b <|startoftext|>",
        *("".join(chr(rng.randrange(32, 0x250)) for _ in range(80)) for _ in range(50))]
    docs = documents(spark, texts)
    for row in bpe.encode_documents(docs, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_merges_go_by_rank_and_skip_stale_pairs():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2, ("x", "x"): 3}
    assert bpe.merge_symbols(list("abcab"), ranks) == ["abc", "ab"]
    assert bpe.merge_symbols(list("xxx"), ranks) == ["xx", "x"]


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(4)
    texts = [t for t in odd_texts() if not isinstance(t, tuple)] + [prose(rng, rng.randrange(900)) for _ in range(60)]
    texts.append("two  spaces\n\n<|endoftext|> end ")
    docs = documents(spark, texts).repartition(3)
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    limits = packing.Limits(tokens=256, segments=6, loss_tokens=256)
    rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), limits).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for doc, text in enumerate(texts):
        ids, at = library.encode(text or "", add_special_tokens=False).ids + [0], 0
        for row in sorted(by_doc[doc], key=lambda r: r.start):
            own = np.array(ids[row.start:row.start + row.length], "<u4").tobytes()
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(own))
            at += row.length
        assert at == len(ids)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) <= 256 and len(own) <= 6
    assert packing.pack_documents(docs.limit(0), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_pieces_give_back_every_text(spark):
    rng = random.Random(14)
    texts = ["hello world", "", None, "日本語 😀 été " * 60, *("".join(chr(rng.randrange(0x3000, 0x9000)) for _ in range(50)) for _ in range(20))]
    path = vocabulary("byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(documents(spark, texts), path, packing.Limits(tokens=64, segments=6, loss_tokens=64)).collect()
    pieces = {}
    for row in sorted(rows, key=lambda r: r.start):
        assert len(row.ids) == row.length and row.text == ((texts[row.doc_id] or "") if row.length == row.doc_tokens else None)
        pieces.setdefault(row.doc_id, []).extend(row.ids)
    for doc, text in enumerate(texts):
        assert pieces[doc][-1] == packing.END_ID
        assert byte_tokens(path).text(np.array(pieces[doc][:-1], "<u4").tobytes()) == (text or "")


def test_whole_examples_meet_all_limits(spark):
    rng = random.Random(6)
    examples = [(i, n := rng.randrange(1, 130), rng.randrange(n + 1)) for i in range(500)]
    examples += [(500, 101, 1), (501, None, None), (502, 100, 100), (503, 100, 51)]
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=50)
    rows = packing.pack_examples(spark.createDataFrame(examples, "example_id long, tokens long, loss_tokens long"), limits)
    packed = {r.example_id: r for r in rows.collect()}
    assert len(packed) == len(examples)
    sums = {}
    for i, tokens, loss in examples:
        over = (tokens or 0) > 100 or (loss or 0) > 50
        assert (packed[i].sequence_id is None) == over
        if not over:
            at = sums.setdefault(packed[i].sequence_id, [0, 0, 0])
            sums[packed[i].sequence_id] = [at[0] + (tokens or 0), at[1] + 1, at[2] + (loss or 0)]
    assert all(t <= 100 and n <= 4 and loss <= 50 for t, n, loss in sums.values())


def test_token_totals_follow_changes_and_ignore_replays(spark, tmp_path):
    kinds = "source string, lang string, tokenizer string, tokens long"
    old = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", 1), ("b", "en", "v1", None)], kinds)
    new = spark.createDataFrame([("a", "en", "v2", 4)], kinds)
    folder = str(tmp_path)
    token_totals.commit_batch(token_totals.signed_changes(None, old), folder, "1")
    change = token_totals.signed_changes(old.where("tokens = 7 or source is null"), new)
    for _ in range(2):
        token_totals.commit_batch(change, folder, "2")
    got = {tuple(r) for r in token_totals.token_totals(spark, folder).collect()}
    assert got == {("a", "en", "v1", 1, 5), ("b", "en", "v1", 1, 0), ("a", "en", "v2", 1, 4)}


def test_token_counts_of_odd_texts(spark):
    docs = documents(spark, odd_texts())
    counts = token_totals.token_counts(docs, vocabulary("byte_bpe_50k.tiktoken"), "v1").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(len(library.encode(r.text or "").ids) for r in docs.collect())
    assert sorted(r.tokens for r in counts) == want


@pytest.mark.parametrize("symbol", ["a", "é", "\n"])
def test_single_letters(symbol):
    coder = bpe.word_bpe(vocabulary("word_bpe_49k.json"))
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    assert np.frombuffer(coder.encode(symbol)[0], "<u4").tolist() == library.encode(symbol, add_special_tokens=False).ids
