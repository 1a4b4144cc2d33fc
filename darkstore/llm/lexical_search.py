"""Ranked lexical search: the best documents for each item of a query set, exactly.

A score is an inner product of two sparse vectors: the weights of an item's terms and the
saturated frequencies of those terms in a document. Documents are searched in packs. Each pack
becomes a ball tree: a ball knows the centroid of its documents and how far they lie from it,
and so the highest score that any of them can reach. The search opens the most promising ball
first and stops when no ball left can enter the ranking; documents in opened leaves are scored
in whole numbers.

One radius over all terms would say little, since documents differ in many terms that an item
doesn't have. So a ball has a radius for each group of terms that entered the vocabulary with
the same item: a document without the rare terms of an item is close to the centroid in them.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from darkstore.llm.corpus import SLICE_BYTES, read_text_table, stored

#: Bytes of item text searched in one pass over the documents.
PASS_BYTES = 1 << 22
#: Terms of the items that share a tree, documents in a tree and in a leaf, and numbers in a tree's matrix.
TREE_TERMS, TREE_DOCS, LEAF_DOCS, TREE_NUMBERS = 4096, 512, 16, 1 << 22
#: Room for rounding in a bound: a share of it, and a whole point.
SLACK, POINT = 1e-9, 1.0
#: ASCII letters (in lower case), digits and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
NO_ID = (1 << 63) - 1


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a whole text, some at a time."""
    data, start = (text or "").encode().translate(TERM_BYTES), 0
    while start < len(data):
        stop = data.find(b" ", start + SLICE_BYTES)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


class Group(NamedTuple):
    """Items that share a tree. ``terms``: their terms by place; ``columns``: the place of each term
    of the vocabulary, or -1; ``owners``: for each place, the item that brought the term;
    ``counts``: items x places."""
    items: range
    terms: np.ndarray
    columns: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def item_groups(items: list[Counter], size: int) -> list[Group]:
    """The items, given by counts of term numbers, in groups of TREE_TERMS terms or a single item."""
    groups, start = [], 0
    while start < len(items):
        owners: dict[int, int] = {}
        stop = start
        while stop < len(items) and (stop == start or len(owners.keys() | items[stop].keys()) <= TREE_TERMS):
            for term in items[stop]:
                owners.setdefault(term, stop - start)
            stop += 1
        terms = np.array(list(owners), np.int64)
        columns = np.full(size, -1, np.int32)
        columns[terms] = np.arange(len(terms))
        counts = np.zeros((stop - start, len(owners)), np.int64)
        for row, item in zip(counts, items[start:stop]):
            row[columns[list(item)]] = list(item.values())
        groups.append(Group(range(start, stop), terms, columns, np.array(list(owners.values()), np.int64), counts))
        start = stop
    return groups


class Ball(NamedTuple):
    """Documents ``start`` to ``stop`` of a tree's order, and the balls inside, if any."""
    start: int
    stop: int
    inside: tuple[int, ...]


def ball_tree(points: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, list[Ball], np.ndarray, np.ndarray]:
    """Order of the rows of ``points``, balls, centroids, and radii by group of columns.

    ``parts`` has the first column of every group. Each ball is halved across its longest
    stretch; the first ball holds all rows.
    """
    order, balls, centres, radii = np.arange(len(points)), [], [], []

    def grow(start: int, stop: int) -> int:
        own = points[order[start:stop]]
        centre = own.mean(axis=0)
        own -= centre
        apart = np.add.reduceat(own * own, parts, axis=1)
        at = len(balls)
        balls.append(Ball(start, stop, ()))
        centres.append(centre)
        radii.append(np.sqrt(apart.max(axis=0)))
        if stop - start > LEAF_DOCS:
            far = own[apart.sum(axis=1).argmax()]
            other = own[(own @ far).argmin()]
            half = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(own @ (far - other), half)]
            del own, apart
            balls[at] = Ball(start, stop, (grow(start, start + half), grow(start + half, stop)))
        return at

    grow(0, len(points))
    return order, balls, np.array(centres), np.array(radii)


def search_tree(group: Group, weights: np.ndarray, docs: np.ndarray, rows: np.ndarray, places: np.ndarray,
                values: np.ndarray, best: list[list[tuple[int, int]]], most: int) -> int:
    """Enter documents into the rankings ``best`` of the group's items; returns the leaves opened.

    Document ``docs[rows[i]]`` has ``values[i]`` at ``places[i]``. ``weights`` has a whole number
    for each place. A ranking is a heap of (score, negative doc_id).
    """
    present, places = np.unique(places, return_inverse=True)
    exact = np.zeros((len(docs), len(present)), np.int64)
    exact[rows, places] = values
    parts = np.flatnonzero(np.diff(group.owners[present], prepend=-1))
    root = np.sqrt(weights[present].astype(np.float64))
    order, balls, centres, radii = ball_tree(exact * root, parts)
    exact, docs = exact[order], docs[order]
    counts = group.counts[:, present]
    asked = counts * root
    lengths = np.sqrt(np.add.reduceat(asked * asked, parts, axis=1))
    bounds = (asked @ centres.T + lengths @ radii.T) * (1 + SLACK) + POINT
    opened = 0
    for item, own, bound in zip(group.items, counts, bounds):
        used = np.flatnonzero(own)
        factors, ranking = own[used] * weights[present[used]], best[item]
        todo = [(-bound[0], 0)] if len(used) else []
        while todo:
            reach, at = heapq.heappop(todo)
            if len(ranking) == most and -reach < ranking[0][0]:
                break
            ball = balls[at]
            for inner in ball.inside:
                heapq.heappush(todo, (-bound[inner], inner))
            if ball.inside:
                continue
            opened += 1
            scores = exact[ball.start:ball.stop, used] @ factors
            least = ranking[0][0] if len(ranking) == most else 1
            for i in np.flatnonzero(scores >= max(least, 1)):
                found = (int(scores[i]), -int(docs[ball.start + i]))
                (heapq.heappush if len(ranking) < most else heapq.heappushpop)(ranking, found)
    return opened


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms with repeats), and the numbers and counts of the terms in ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch.column("text"):
                n, found = 0, Counter()
                for terms in terms_of(text.as_py()):
                    n += len(terms)
                    found.update(filter(vocabulary.__contains__, terms))
                sizes.append(n)
                numbers.append([vocabulary[term] for term in found])
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>"))


def search_pass(items: list[Row], docs: DataFrame, most: int) -> DataFrame:
    """The rankings of a few items, given by (item_id, text), over all documents."""
    spark, vocabulary, asked = docs.sparkSession, {}, []
    for item in items:
        terms = Counter(term for some in terms_of(item.text) for term in some)
        asked.append(Counter({vocabulary.setdefault(term, len(vocabulary)): n for term, n in terms.items()}))
    vectors = stored(term_vectors(docs, vocabulary), "term_vectors")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    ids = [item.item_id for item in items]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, best = item_groups(asked, len(vocabulary)), [[] for _ in ids]
        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            sizes = batch.column("n").to_numpy()
            ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
            terms, tf = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            rows = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            spread = 25 + 75 * sizes * n_docs // n_terms
            values = 1_000_000_000 * tf // (1000 * tf + 8 * spread[rows])
            for group in groups:
                places = group.columns[terms]
                step = max(1, min(TREE_DOCS, TREE_NUMBERS // max(1, len(group.owners))))
                for start in range(0, len(ends), step):
                    cut = slice(ends[start - 1] if start else 0, ends[min(start + step, len(ends)) - 1])
                    held = np.flatnonzero(places[cut] >= 0) + cut.start
                    if len(held):
                        kept, own = np.unique(rows[held], return_inverse=True)
                        search_tree(group, weights[group.terms], doc_ids[kept], own, places[held], values[held], best, most)
        found = [(i, None if -doc == NO_ID else -doc, score) for i, ranking in enumerate(best) for score, doc in ranking]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], kind) for k, kind in enumerate(
            (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    named = spark.createDataFrame(list(enumerate(ids)), "item int, item_id long")
    return (vectors.where("size(terms) > 0").repartition(4 * spark.sparkContext.defaultParallelism)
            .mapInArrow(rank, "item int, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(named, "item").select("item_id", "rank", "doc_id", "score"))


def search_documents(items: DataFrame, docs: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring documents of every item: item_id, rank, doc_id and score.

    ``items`` has item_id and text, ``docs`` doc_id and text; other columns are not looked at.
    Equal scores go by doc_id, null last. Null and empty texts have no terms and are never
    found; items without a match have no row. A repeated item has its ranking repeated, and
    a repeated document takes a rank for each row. Texts are read as a whole, however long.
    """
    asked = stored(items.where("text is not null").select(
        F.col("item_id").cast("long"), "text", F.monotonically_increasing_id().alias("place")), "search_items")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    return reduce(DataFrame.unionByName, [search_pass(
        asked.where(F.col("place") % passes == i).orderBy("place").collect(), docs, most) for i in range(passes)])


def lexical_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(read_text_table(spark, folder, "benchmark"), read_text_table(spark, folder, "documents"))
