"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents with equal shingle sets are one set from the start. Each set lists its shingles rarest
first. Two sets that are similar enough share a shingle in the first part of their lists, so
only those prefixes are joined; bounds on size, position and the rest of the lists drop most
false pairs, and every pair that is left is verified once.

Most shingles occur in one set only. To find the others, tasks pack shingle hashes into one
array per range of hashes, which take a fraction of the room of rows; what is shared goes back
to its sets in the same way.

A large group of mutual near-duplicates has far too many pairs to look at. What is wanted is
which documents hang together, so each prefix shingle first compares its sets with one of them.
Only pairs that are still in different groups are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.components import connected_components
from darkstore.llm.corpus import read_text_table, stored, text_column, text_slices
from darkstore.llm.shingles import mixed, shingle_hashes, word_hashes

#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Text behind one range of hashes, in bytes. It bounds the memory of a task.
RANGE_BYTES = 8 << 20
#: Shingles and sets that a task packs at once; a set's place in a pack takes 16 bits.
PACKED, SETS = 2_000_000, 60_000
#: Equal parts of the hash range in which the shingles of two sets are counted and compared.
PARTS = 4
LOW = np.uint64((1 << 16) - 1)


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """By slice of texts: the batch's rows, shingles with their text's place, signatures, sizes.

    A shingle is a 48-bit hash above the 16 bits of its text's place, sorted and distinct. The
    signature of a text is a hash of its set.
    """
    for batch in batches:
        column = text_column(batch, "text")
        for row, stop in text_slices(column):
            for first in range(row, stop, SETS):
                rows = slice(first, min(first + SETS, stop))
                keys, begins = shingle_hashes(*word_hashes(column[rows]))
                text = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins))
                packed = np.sort((keys & ~LOW) | text)
                packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])[:len(packed)]]
                sizes = np.bincount((packed & LOW).astype(np.int64), minlength=len(begins) - 1)
                signatures = np.zeros(len(begins) - 1, np.uint64)
                np.add.at(signatures, (packed & LOW).astype(np.int64), mixed(packed >> np.uint64(16)))
                yield batch.slice(first, rows.stop - first), packed, mixed(signatures), sizes


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, signature and n (size) of every document's shingle set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, signatures, sizes in set_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(signatures.view(np.int64)), pa.array(sizes)],
                ["doc_id", "signature", "n"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, signature long, n long")


def planes(values: np.ndarray) -> bytes:
    """Integers as bytes, all first bytes before all second ones, which compresses sorted values."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    """The integers of ``planes``."""
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def shared_shingles(docs: DataFrame) -> DataFrame:
    """The sets that have enough shingles in common with others to link at all.

    Returns signature, n, the sorted ``shingles`` that other sets have too (binary, 64 bits each),
    how many of them lie in each of PARTS parts of the hash range, the ``prefix`` in which linked
    sets meet, rarest shingle first, and how many shingles are the set's ``alone``. Those come
    first of all and can't match, so they only use up places of the prefix.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    borders = np.array([(i << 48) // ranges << 16 for i in range(ranges + 1)][:-1] + [(1 << 64) - 1], np.uint64)

    signature_borders = np.array([(i << 64) // ranges for i in range(ranges)] + [(1 << 64) - 1], np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, signatures, sizes, known, texts, held = [], [], [], set(), 0, 0

        def out() -> pa.RecordBatch:
            packed, sets = np.sort(np.concatenate(kept)), np.stack(
                [np.concatenate(signatures), np.concatenate(sizes).astype(np.uint64)], axis=1)
            rows, cuts = [], np.searchsorted(packed, borders)
            for i in np.flatnonzero(np.diff(cuts)):
                own = packed[cuts[i]:cuts[i + 1]]
                used, place = np.unique((own & LOW).astype(np.int64), return_inverse=True)
                rows.append((int(i), planes((own & ~LOW) | place.astype(np.uint64)), sets[used].tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else ([], [], []), (pa.int64(), pa.binary(), pa.binary()))],
                ["range", "shingles", "sets"])

        for _, packed, own, n in set_batches(batches):
            if held + len(packed) > PACKED or texts + len(own) > SETS:
                if held:
                    yield out()
                kept, signatures, sizes, known, texts, held = [], [], [], set(), 0, 0
            _, first = np.unique(own, return_index=True)
            new = np.zeros(len(own), bool)
            new[[i for i in first if own[i] not in known]] = True
            known.update(own[new].tolist())
            packed = packed[new[(packed & LOW).astype(np.int64)]]
            kept.append(packed + np.uint64(texts))
            signatures.append(own)
            sizes.append(n)
            texts, held = texts + len(own), held + len(packed)
        if held:
            yield out()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, run in groupby(rows, key=lambda row: row[0]):
            keys, owners = [], []
            for _, shingles, sets in run:
                own = from_planes(shingles)
                keys.append(own >> np.uint64(16))
                owners.append(np.frombuffer(sets, np.uint64).reshape(-1, 2)[(own & LOW).astype(np.int64)])
            key, owner = np.concatenate(keys), np.concatenate(owners)
            order = np.argsort(key)
            same = key[order][1:] == key[order][:-1]
            order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
            order = order[np.lexsort((owner[order, 0], key[order]))]
            key, owner = key[order], owner[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (owner[1:, 0] != owner[:-1, 0])
            key, owner = key[new], owner[new]
            _, where, count = np.unique(key, return_inverse=True, return_counts=True)
            several = count[where] > 1
            key, owner, count = key[several], owner[several], count[where][several].astype(np.int32)
            # Back to the sets: one row for each range of signatures.
            order = np.argsort(owner[:, 0])
            key, owner, count = key[order], owner[order], count[order]
            cuts = np.searchsorted(owner[:, 0], signature_borders)
            rows_out = [(int(i), key[a:b].tobytes(), count[a:b].tobytes(), owner[a:b].tobytes())
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows_out) if rows_out else ([],) * 4, (pa.int64(), *(pa.binary(),) * 3))],
                ["range", "shingles", "counts", "sets"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, run in groupby(rows, key=lambda row: row[0]):
            keys, counts, sets = zip(*(row[1:] for row in run))
            key, count = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(counts), np.int32)
            owner = np.frombuffer(b"".join(sets), np.uint64).reshape(-1, 2)
            order = np.lexsort((key, count, owner[:, 0]))
            key, owner = key[order], owner[order]
            starts = np.flatnonzero(np.concatenate([[True], owner[1:, 0] != owner[:-1, 0]]))
            found = []
            for a, b in zip(starts, np.append(starts[1:], len(key))):
                n, own = int(owner[a, 1]), key[a:b]
                least = -(-n * PERCENT // 100)
                if len(own) >= least:
                    alone = n - len(own)
                    found.append({
                        "signature": int(owner[a, 0].view(np.int64)), "n": n, "shingles": np.sort(own).tobytes(),
                        "parts": np.bincount((own >> np.uint64(46)).astype(np.int64), minlength=PARTS).tolist(),
                        "prefix": own[:max(n - least + 1 - alone, 0)].view(np.int64).tolist(), "alone": alone})
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                ("signature", pa.int64()), ("n", pa.int64()), ("shingles", pa.binary()),
                ("parts", pa.list_(pa.int64())), ("prefix", pa.list_(pa.int64())), ("alone", pa.int64())]))

    def by_range(packed: DataFrame) -> DataFrame:
        return packed.repartition("range").sortWithinPartitions("range")

    found = by_range(docs.select("doc_id", "text").mapInArrow(pack, "range long, shingles binary, sets binary")).mapInArrow(
        find, "range long, shingles binary, counts binary, sets binary")
    return by_range(found).mapInArrow(gather, (
        "signature long, n long, shingles binary, parts array<long>, prefix array<long>, alone long"))


def needed(n: Column, other: Column) -> Column:
    """The least intersection of two linked sets of these sizes."""
    return F.ceil((n + other) * PERCENT / (100 + PERCENT))


def could_link(a: str, b: str) -> Column:
    """Whether the sizes, places and counts by part of two sets allow them to link."""
    n, m, most = F.col(f"{a}.n"), F.col(f"{b}.n"), needed(F.col(f"{a}.n"), F.col(f"{b}.n"))
    rest = sum((F.least(F.col(f"{a}.parts")[k], F.col(f"{b}.parts")[k]) for k in range(PARTS)), F.lit(0))
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT)
            & (F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place")) >= most) & (rest >= most))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in ("n", "m", "x", "y"))):
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= PERCENT * (n + m - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), "n", F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(
        compare, "a long, b long")


def linked_sets(sets: DataFrame) -> DataFrame:
    """id and component of the sets that link with others."""
    entries = stored(sets.select("id", "n", "parts", F.posexplode("prefix").alias("at", "shingle"), "alone")
                     .withColumn("place", F.col("alone") + F.col("at")).drop("at", "alone"), "prefixes")
    pair = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]

    first = entries.groupBy("shingle").agg(F.min(F.struct("id", "n", "parts", "place")).alias("y"))
    starts = (entries.alias("x").join(first, "shingle").where((F.col("x.id") != F.col("y.id")) & could_link("x", "y"))
              .select(*pair).distinct())
    links = stored(verified(starts, sets), "links")
    groups = connected_components(links)

    grouped = (entries.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    mixed_up = (grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                .where("low != high").select("shingle"))
    grouped = stored(grouped.join(mixed_up, "shingle", "left_semi"), "prefixes")
    rest = (grouped.alias("x").join(grouped.alias("y"), "shingle")
            .where((F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & could_link("x", "y"))
            .select(*pair).distinct())
    more = stored(verified(rest.join(starts, ["a", "b"], "left_anti"), sets), "links")
    return connected_components(links.unionByName(more)) if more.take(1) else groups


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Texts are sets of SHINGLE-word shingles, A-Z in lower case; fewer words are one shingle.
    ``component_id`` is the smallest doc_id that links lead to, its own included. A null, empty or
    blank text links with nothing. Rows with a null doc_id link too, but never name a component.
    Repeated rows give equal results and an empty table an empty one.
    """
    signed = stored(shingle_sets(docs), "shingle_sets")
    firsts = stored(signed.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("id")), "shingle_sets")
    sets = stored(shared_shingles(docs).join(firsts.where("id is not null"), "signature").drop("signature"),
                  "shared_shingles")
    groups = linked_sets(sets)
    found = firsts.join(groups, "id", "left").select("signature", F.coalesce("component", "id").alias("found"))
    return (signed.join(found, "signature", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("found")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(read_text_table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near-duplicates, and all others."""
    dropped = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
