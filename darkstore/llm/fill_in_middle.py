"""Fill-in-the-middle examples: a text is cut twice and its middle moved to the end.

Cuts fall between units: a run of ASCII letters or any other single character. A text is
viewed as UTF-8 in 64-bit words of eight bytes, and a few additions and masks mark the last
byte of every unit in a whole word at once. Counting the marks of each word finds the word
that holds a given unit's end, and the mark is then looked up within that word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.corpus import SLICE_BYTES, read_text_table

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"


class Rates(NamedTuple):
    """Percent of all texts that are cut, and of those, percent that begin with the suffix."""
    cut: int = 90
    suffix_first: int = 20


def _every(byte: int) -> np.uint64:
    """A word with ``byte`` in all its eight bytes."""
    return np.uint64(int.from_bytes(bytes([byte]) * 8, "little"))


TOP, LOW, FOLD = _every(0x80), _every(0x7F), _every(0x20)
FROM_A, PAST_Z = _every(0x80 - ord("a")), _every(0x7F - ord("z"))
ONE, BYTE, LAST = np.uint64(1), np.uint64(8), np.uint64(56)


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Words in which the top bit of a byte is set where a unit of ``text`` (UTF-8 bytes) ends.

    A byte ends a unit unless the next one continues its character, or both are letters.
    """
    padded = np.zeros(-(-len(text) // 8) * 8, np.uint8)
    padded[:len(text)] = text
    words = padded.view("<u8")
    folded = (words | FOLD) & LOW
    letters = (folded + FROM_A) & ~(folded + PAST_Z) & ~words & TOP
    continued = words & ~(words << ONE) & TOP

    def of_next_byte(marks: np.ndarray) -> np.ndarray:
        moved = marks >> BYTE
        moved[:-1] |= marks[1:] << LAST
        return moved

    ends = TOP & ~(letters & of_next_byte(letters)) & ~of_next_byte(continued)
    if len(text) % 8:
        ends[-1] &= np.uint64((1 << 8 * (len(text) % 8)) - 1)
    return ends


def end_of_unit(ends: np.ndarray, so_far: np.ndarray, unit: int) -> int:
    """Bytes up to the end of the given unit, counted from 1; ``so_far`` has the running counts."""
    if unit == 0:
        return 0
    at = int(np.searchsorted(so_far, unit))
    word = int(ends[at])
    for _ in range(unit - (int(so_far[at - 1]) if at else 0) - 1):
        word &= word - 1
    return at * 8 + (word & -word).bit_length() // 8


def characters(text: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def rearranged(text: np.ndarray, key: str, rates: Rates = Rates()) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of prefix and middle, and output of a text in UTF-8.

    ``key`` alone decides the cuts and the form, through its hash.
    """
    if not len(text):
        return 0, PLAIN, None, None, b""
    ends = unit_ends(text)
    so_far = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    units, raw = int(so_far[-1]), text.tobytes()
    digest = hashlib.sha256(key.encode()).digest()
    one, two, cut, order = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
    if cut % 100 >= rates.cut or any(mark.encode() in raw for mark in MARKS):
        return units, PLAIN, None, None, raw
    first, second = (end_of_unit(ends, so_far, unit) for unit in sorted((one % (units + 1), two % (units + 1))))
    prefix, middle, suffix = raw[:first], raw[first:second], raw[second:]
    before, after, last = (mark.encode() for mark in MARKS)
    suffix_first = order % 100 < rates.suffix_first
    parts = (after, suffix, before, prefix) if suffix_first else (before, prefix, after, suffix)
    return (units, SPM if suffix_first else PSM, characters(text[:first]), characters(text[first:second]),
            b"".join([*parts, last, middle]))


def fill_in_middle(docs: DataFrame, seed: int = 1, rates: Rates = Rates()) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output for every row of ``docs``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (the text
    as it is; both counts are null). Texts that are null, empty or hold a mark stay plain. Texts
    are cut as a whole, however long. ``seed`` and doc_id decide the cuts, so repeated rows
    give equal results; a null doc_id counts as an empty one. Other columns of ``docs`` are not
    looked at, and an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def packed(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([row[i] for row in rows], type_) for i, type_ in enumerate(types[:-1])]
        output = pa.array([row[-1] for row in rows], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([ids, *columns, output], names)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, held, start = batch.column("doc_id"), [], 0, 0
            keys = ids.cast(pa.string()).fill_null("")
            for i, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                rows.append(rearranged(data, f"{seed}:{keys[i]}", rates))
                held += len(data)
                if held >= SLICE_BYTES:
                    yield packed(ids[start:i + 1], rows)
                    rows, held, start = [], 0, i + 1
            if rows:
                yield packed(ids[start:], rows)

    return docs.select("doc_id", "text").mapInArrow(
        rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text before it was rearranged, as an expression over output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(map(re.escape, MARKS)))
    order = {PSM: (1, 3, 2), SPM: (2, 3, 1)}
    first, *others = [F.when(form == name, F.concat(*[F.get(parts, i) for i in places]))
                      for name, places in order.items()]
    return F.coalesce(first, *others, output)


def fill_in_middle_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_text_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(), 256).alias("restored_sha256"))
