"""Packing examples into training sequences under several limits at once.

Each sequence has room for so many tokens, so many segments and so many loss-bearing tokens.
An example is a vector of its demands on the three. The next example of a sequence is the
one that fits and has the largest dot product with the room that is left, so examples go
where they use what is plentiful. Where examples may be cut, one is cut to fill what no whole
example fits.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.corpus import read_text_table
from darkstore.llm.tokens import byte_tokens, vocabulary


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


#: Tokens that wait in a task before it packs them, in sequences. More give a better choice.
WAITING = 256
END_ID = 0

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids array<int>, text string")


class Packer:
    """Fills one sequence at a time from the examples that wait.

    Examples of equal demands share a class, so a step looks at classes, not at examples.
    """

    def __init__(self, limits: Limits, cut: bool):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.cut = cut
        self.waiting: dict[tuple[int, int], list] = defaultdict(list)
        self.tokens = 0

    def add(self, example: object, tokens: int, loss_tokens: int) -> None:
        """Let an example wait that fits an empty sequence."""
        self.waiting[tokens, loss_tokens].append(example)
        self.tokens += tokens

    def take(self, kind: tuple[int, int]) -> object:
        """Remove an example of a class."""
        example = self.waiting[kind].pop()
        if not self.waiting[kind]:
            del self.waiting[kind]
        self.tokens -= kind[0]
        return example

    def fill(self) -> list[tuple[object, int, int]]:
        """The next sequence: each example with its tokens there and those left over (if cut).

        A cut example's rest is for the caller to add again.
        """
        room, placed = self.limits.copy(), []
        kinds = np.array([(t, 1, loss) for t, loss in self.waiting]).reshape(-1, 3)
        while len(kinds) and room[0] > 0 and room[1] > 0:
            fits = (kinds <= room).all(axis=1)
            if fits.any():
                worth = np.where(fits, (kinds / self.limits) @ (room / self.limits), -1)
                best = int(worth.argmax())
                need, rest = kinds[best], 0
            elif self.cut and (size := min(room[0], room[2])) > 0:
                best = int(kinds[:, 0].argmax())
                need, rest = np.array([size, 1, size]), int(kinds[best, 0] - size)
            else:
                break
            kind = int(kinds[best, 0]), int(kinds[best, 2])
            placed.append((self.take(kind), int(need[0]), rest))
            room = room - need
            if kind not in self.waiting:
                kinds = np.delete(kinds, best, axis=0)
        return placed


def pack_documents(docs: DataFrame, ranks: str, limits: Limits = Limits(),
                   with_ids: bool = True) -> DataFrame:
    """Cut and pack all documents (doc_id, text) into sequences of token ids.

    A document is its byte-level ids and END_ID; every token bears loss. Returns a row per
    piece: doc_id, start (its document's ids before it), length, ids_crc32, doc_tokens,
    sequence_id, offset, the piece's ``ids``, and ``text`` where the piece is a whole document: a cut
    could split a character. Both are null unless ``with_ids``. The ids of a document's pieces in
    order, without the last one, decode to its exact text.
    A null or empty text has END_ID alone. Repeated rows are packed again. An empty table
    gives no sequence. Each task leaves one sequence at most that isn't full.
    """
    room = min(limits.tokens, limits.loss_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = byte_tokens(ranks), Packer(limits, cut=True)
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def place(pieces: list) -> None:
            nonlocal number
            offset = 0
            for (doc, ids, start), length, rest in pieces:
                own = ids[4 * start:4 * (start + length)]
                rows.append((doc, start, length, zlib.crc32(own), len(ids) // 4, number, offset,
                             np.frombuffer(own, "<i4") if with_ids else None,
                             coder.text(own[:-4]) if with_ids and length == len(ids) // 4 else None))
                offset += length
                if rest:
                    packer.add((doc, ids, start + length), rest, rest)
            number += 1

        def out() -> Iterator[pa.RecordBatch]:
            if rows:
                kinds = [pa.int64()] * 7 + [pa.list_(pa.int32()), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                    [x.split()[0] for x in PIECES.split(", ")])
                rows.clear()

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = coder.encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                start, size = 0, len(ids) // 4
                while size - start >= room:
                    place([((doc, ids, start), room, 0)])
                    start += room
                if start < size:
                    packer.add((doc, ids, start), size - start, size - start)
                while packer.tokens > WAITING * room:
                    place(packer.fill())
                if len(rows) >= 5000:
                    yield from out()
        while packer.tokens:
            place(packer.fill())
            if len(rows) >= 5000:
                yield from out()
        yield from out()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack whole instruction examples (example_id, tokens, loss_tokens) into sequences.

    Returns example_id, sequence_id and offset. Nothing is cut; an example over a limit gets
    a sequence_id and offset of null, to be shortened by its owner. Null counts are 0.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(limits, cut=False), TaskContext.get().partitionId() << 40
        names = ["example_id", "sequence_id", "offset"]
        kinds = [pa.int64()] * 3

        def filled(least: int) -> pa.RecordBatch:
            nonlocal number
            rows = []
            while packer.waiting and packer.tokens >= least:
                offset = 0
                for example, length, _ in packer.fill():
                    rows.append((example, number, offset))
                    offset += length
                number += 1
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            over = []
            for example, tokens, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if tokens > limits.tokens or loss > limits.loss_tokens:
                    over.append(example)
                else:
                    packer.add(example, tokens, loss)
            none = pa.nulls(len(over), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(over, pa.int64()), none, none], names)
            yield filled(WAITING * limits.tokens)
        yield filled(0)

    counts = [F.greatest(F.coalesce(F.col(c).cast("long"), F.lit(0)), F.lit(0)).alias(c)
              for c in ("tokens", "loss_tokens")]
    return examples.select(F.col("example_id").cast("long"), *counts).mapInArrow(
        pack, "example_id long, sequence_id long, offset long")


def pack_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies."""
    docs = read_text_table(spark, folder, "documents")
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), with_ids=False).drop("ids", "text")


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as packed pieces with their ids, as ``pack_documents`` gives them.

    A null text is an empty one, and repeated rows are packed again.
    """
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))
