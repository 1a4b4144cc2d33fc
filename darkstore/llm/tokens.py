"""Byte-level token ids of whole texts, fast enough for whole corpora."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

#: How byte-level vocabularies split text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
#: Words whose ids a task remembers at once. Only speed depends on it.
REMEMBERED = 500_000


class ByteTokens:
    """Ids of a rank file, by word.

    No token spans a single space from one word to the next, so words are encoded once and
    remembered. Texts with longer runs of white space, or with the end-of-text marker (which
    is a token of its own, behind the ranks), are encoded whole.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens={END_OF_TEXT: len(ranks)})
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(" ".join(text.split())) != len(text) or END_OF_TEXT in text:
            return np.array(self.coder.encode(text, allowed_special="all"), "<u4").tobytes()
        words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        known = self.known
        if len(known) >= REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = np.array(self.coder.encode_ordinary(word), "<u4").tobytes()
        return b"".join([known[word] for word in words])

    def text(self, ids: bytes) -> str:
        """The text of encoded ids; bytes of split characters are replaced."""
        return self.coder.decode(np.frombuffer(ids, "<u4").tolist())


_loaded: dict[str, ByteTokens] = {}


def byte_tokens(path: str) -> ByteTokens:
    """The encoder of a file, kept by the process for its next tasks."""
    if path not in _loaded:
        _loaded[path] = ByteTokens(path)
    return _loaded[path]


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
