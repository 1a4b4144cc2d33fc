"""Hashes of words and of word shingles, worked out for many texts at once.

Words are runs of bytes other than ASCII white space, so UTF-8 need not be decoded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from darkstore.llm.corpus import SLICE_BYTES, text_offsets

SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly; different keys stay different."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse, modulo 2^64."""
    width = max(SLICE_BYTES.bit_length() - 1, (size - 1).bit_length())
    if width not in _powers:
        _powers.clear()
        tables = np.empty((2, 1 << width), np.uint64)
        for table, base in zip(tables, (_BASE, pow(_BASE, -1, 1 << 64))):
            table[0], table[1:] = 1, base
            np.multiply.accumulate(table, out=table)
        _powers[width] = tuple(tables)
    return _powers[width]


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column without nulls, and where each text's words begin.

    ``lower`` makes no difference between A-Z and a-z.
    """
    offsets = text_offsets(column)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_BLANK[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders], after[borders - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = powers(len(data))
    letters = (_BYTES[_LOWER] if lower else _BYTES)[data]
    letters *= power[:len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and where each text's shingles begin.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    counts = np.diff(begins)
    own = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(own)])
    text = np.repeat(np.arange(len(own)), own)
    first = np.arange(starts[-1]) - starts[text] + begins[text]
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = np.flatnonzero(counts[text] < size)
    for k in range(size):
        part = padded[first + k]
        part[short] = np.where(first[short] + k < begins[text[short] + 1], part[short], 0)
        total = total * np.uint64(_BASE) + part + np.uint64(1)
    return mixed(total), starts
