"""Byte-pair encoding and decoding for vocabularies with word ends.

A word starts as a doubly linked list of symbols. A priority queue holds the merge rank of
every adjacent pair; the best pair merges, its neighbours queue their new pairs, and entries
whose symbols have changed since are skipped when they come up. Decoding joins the
vocabulary strings of the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from darkstore.llm.corpus import read_text_table

#: Pieces of text whose encoding a task remembers at once. Only speed depends on it.
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all others follow from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def merge_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Apply merges in order of rank, the leftmost first among equals, until none is left."""
    symbols = list(symbols)
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    queue = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(queue)
    while queue:
        _, left, pair = heapq.heappop(queue)
        right = after[left]
        if right >= len(symbols) or (symbols[left], symbols[right]) != pair:
            continue  # stale: one of the two has merged since
        symbols[left], symbols[right] = pair[0] + pair[1], ""
        after[left] = after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
        for i in (before[left], left):
            if i >= 0 and after[i] < len(symbols):
                pair = symbols[i], symbols[after[i]]
                if pair in ranks:
                    heapq.heappush(queue, (ranks[pair], i, pair))
    return [s for s in symbols if s]


class WordBpe:
    """Encoder and decoder of a ``tokenizers`` JSON file of BPE with word ends.

    Text is normalised to NFC, white space to single spaces, and letters to lower case;
    white space between words is dropped. Special tokens are found in the raw text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model, split = stated["model"], stated["pre_tokenizer"]["pretokenizers"][0]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"]
        self.words = regex.compile(split["pattern"]["Regex"])
        self.letters = byte_letters()
        special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.special = {text: (np.uint32(i).tobytes(), text) for text, i in special.items()}
        self.strings = {i: text for text, i in [*self.ids.items(), *special.items()]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.spaces = regex.compile(r"\p{White_Space}+")
        self.odd = re.compile("[\x1c-\x1f]")  # white space for str.split() alone
        self.known: dict[str, tuple[bytes, str]] = {}
        self.known_words: dict[str, list[int]] = {}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word; symbols outside the vocabulary are dropped."""
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        return [self.ids[s] for s in merge_symbols(symbols, self.ranks) if s in self.ids]

    def encode_piece(self, piece: str) -> tuple[bytes, str]:
        """Ids (little-endian, 32 bits each) and decoded text of a piece without white space."""
        if piece in self.special:
            return self.special[piece]
        # Each letter is lowered by itself: a capital sigma at a word's end is no exception.
        plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        ids: list[int] = []
        for word in self.words.findall(plain):
            if word not in self.known_words:
                if len(self.known_words) >= REMEMBERED:
                    self.known_words.clear()
                self.known_words[word] = self.encode_word(word)
            ids += self.known_words[word]
        return np.array(ids, "<u4").tobytes(), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined by spaces."""
        return " ".join([self.strings[i] for i in ids])

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids (little-endian, 32 bits each) and decoded text of a whole text."""
        if self.odd.search(text) or any(s in text for s in self.special):
            pieces = []
            for part in self.cut.split(text) if self.cut else [text]:
                pieces += [part] if part in self.special else self.spaces.split(part)
        else:
            pieces = text.split()
        known = self.known
        if len(known) >= REMEMBERED:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self.encode_piece(piece)
        found = [known[piece] for piece in pieces]
        return b"".join([x[0] for x in found]), " ".join([x[1] for x in found if x[0]])


_loaded: dict[str, WordBpe] = {}


def word_bpe(path: str) -> WordBpe:
    """The encoder of a file, kept by the process for its next tasks."""
    if path not in _loaded:
        _loaded[path] = WordBpe(path)
    return _loaded[path]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text (doc_id, text) of ``docs``; a null text is empty.

    Returns doc_id, n_tokens, and the SHA-256 of the ids (little-endian, 32 bits each) and of
    the decoded text. Repeated rows give equal results and an empty table an empty one.
    ``vocabulary`` is a file that every executor has.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(vocabulary)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column("text"):
                ids, decoded = bpe.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the word-end vocabulary of TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_text_table(spark, folder, "documents"), vocabulary)
