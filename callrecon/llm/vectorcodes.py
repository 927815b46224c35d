"""Compress vectors into short codes, one small number per part.

A vector's components are rounded down to whole numbers and cut into equal
parts.  Each part position has a codebook; a part's code is the number of its
nearest entry.  Codebooks start from the vectors of the smallest ids and are
refined by moving each entry to the mean of its parts.

Nearest entries are found in a tree of split points (GNAT).  Each split point
knows the least and greatest distance to the entries under every other one, so
the distances from a part to the split points rule out whole subtrees.  A
subtree goes only when all of its entries are certainly farther than the best
so far; what is left is compared in whole numbers, ties going to the lower
entry.  The result is the same as comparing every entry.

Codebooks are the only thing that passes through the driver: ``ENTRIES``
vectors, whatever the size of the table.

Defined results: vectors that are null, or hold null or non-finite components,
take no part; nor do those whose length is not that of the smallest id's vector or
cannot be cut into equal parts, or whose squared distances might not fit 64
bits; fewer vectors than entries give smaller codebooks; a null id comes last;
repeated rows are coded alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
SPLIT_POINTS = 8
#: More than the rounding error of two square roots and a sum.
SLACK = 1e-12
VECTORS_AT_ONCE = 4096


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS) -> DataFrame:
    """``vectors`` that can be coded, with the vector as array<double>."""
    v = F.col(vector)
    largest = 2.0**31 / (2 * SCALE) / F.sqrt(F.size(v))
    fits = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < largest), F.lit(False)))
    whole = vectors.withColumn(vector, v.cast("array<double>")).where(v.isNotNull() & (F.size(v) > 0) & (F.size(v) % parts == 0) & fits)
    first = whole.agg(F.min(F.struct(F.col(key).isNull(), F.col(key), F.size(v).alias("size"))).alias("least")).first()["least"]
    return whole.where(F.size(v) == (first["size"] if first else 0))


def learned_codebooks(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks of ``usable`` vectors: whole numbers by part, entry and place within the part."""
    seeds = vectors.orderBy(F.asc_nulls_last(key), vector).select(vector).limit(entries).collect()
    books = whole_parts(np.array([r[0] for r in seeds]), parts) if seeds else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if seeds else 0):
        summed = vectors.select(vector).mapInArrow(_sums(books), "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
        totals = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        for place, total in summed.collect():
            totals[place] = total
        sums, counts = totals[: books.size].reshape(books.shape), totals[books.size :].reshape(*books.shape[:2], 1)
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return books


def coded(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """``usable`` vectors with ``code`` (two hex digits per part) and ``error`` (squared distance to what it stands for) in place of the vector."""
    others = [c for c in vectors.columns if c != vector]
    schema = T.StructType([*vectors.select(others).schema.fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [tree(book) for book in books]
        for batch, rows in _matrices(batches, vector):
            found = [nearest(t, book, part) for t, book, part in zip(trees, books, whole_parts(rows, len(books)))]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            text = pa.array([row.tobytes().hex() for row in digits], pa.string())
            error = pa.array(sum(distance for _, distance in found), pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], text, error], schema.names)

    return vectors.mapInArrow(codes, schema)


def _sums(books: np.ndarray):
    """Per task, the sums of the parts nearest to each entry, followed by their counts."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [tree(book) for book in books]
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for _, rows in _matrices(batches):
            for i, part in enumerate(whole_parts(rows, len(books))):
                entry, _ = nearest(trees[i], books[i], part)
                np.add.at(sums[i], entry, part)
                counts[i] += np.bincount(entry, minlength=len(books[i]))
        totals = np.concatenate([sums.ravel(), counts.ravel()])
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(totals[place])], ["place", "total"])

    return summed


def _matrices(batches: Iterator[pa.RecordBatch], vector: str | int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, VECTORS_AT_ONCE):
            rows = batch.slice(first, VECTORS_AT_ONCE)
            yield rows, rows.column(vector).flatten().to_numpy().reshape(rows.num_rows, -1)


def whole_parts(rows: np.ndarray, parts: int) -> np.ndarray:
    """Components times ``SCALE``, rounded down, by part, row and place within the part."""
    return np.floor(rows * SCALE).astype(np.int64).reshape(len(rows), parts, -1).swapaxes(0, 1)


@dataclass(frozen=True)
class Node:
    """Entries under one split point, or the whole book.

    ``points`` are entries that part the rest into ``children``.  ``least`` and
    ``most`` hold, by point and child, the distances from the point to the
    child's entries.
    """

    points: np.ndarray
    children: tuple[Node, ...] = ()
    least: np.ndarray | None = None
    most: np.ndarray | None = None


def tree(book: np.ndarray, members: np.ndarray | None = None) -> Node:
    members = np.arange(len(book)) if members is None else members
    if len(members) <= SPLIT_POINTS:
        return Node(members)
    # Each next split point is the entry farthest from those chosen before it.
    points, far = [int(members[0])], squared(book[members], book[members[:1]])[:, 0]
    while len(points) < SPLIT_POINTS and far.max() > 0:
        points.append(int(members[far.argmax()]))
        far = np.minimum(far, squared(book[members], book[points[-1:]])[:, 0])
    rest = np.setdiff1d(members, points)
    apart = squared(book[rest], book[points])
    own = apart.argmin(axis=1)
    groups = [g for j in range(len(points)) if len(g := np.flatnonzero(own == j))]
    if len(groups) == 1 and len(points) == 1:  # equal entries: the lowest is all that counts
        return Node(np.array(points))
    distance = np.sqrt(apart)
    return Node(
        np.array(points),
        tuple(tree(book, rest[g]) for g in groups),
        np.stack([distance[g].min(axis=0) for g in groups], axis=1) if groups else None,
        np.stack([distance[g].max(axis=0) for g in groups], axis=1) if groups else None,
    )


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a[:, None, :] - b[None, :, :]
    return (difference * difference).sum(axis=2)


def nearest(root: Node, book: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lowest of equally near ones, and its squared distance."""
    best, distance = np.full(len(parts), len(book)), np.full(len(parts), np.iinfo(np.int64).max)

    def visit(node: Node, at: np.ndarray) -> None:
        apart = squared(parts[at], book[node.points])
        for point, d in zip(node.points, apart.T):
            better = (d < distance[at]) | (d == distance[at]) & (point < best[at])
            best[at[better]], distance[at[better]] = point, d[better]
        to_point = np.sqrt(apart)
        for j, child in enumerate(node.children):
            reach = np.sqrt(distance[at])[:, None]
            nearer = (to_point + reach) * (1 + SLACK) < node.least[:, j] * (1 - SLACK)
            farther = to_point * (1 - SLACK) > (node.most[:, j] + reach) * (1 + SLACK)
            left = ~(nearer | farther).any(axis=1)
            if left.any():
                visit(child, at[left])

    visit(root, np.arange(len(parts)))
    return best, distance


def summed_over(rows: DataFrame, value: str, by: str, out: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over rows of equal ``by``, nulls counting as equal."""
    sums = rows.groupBy(F.col(by).alias("__by")).agg(F.sum(value).alias(out))
    return rows.join(sums, F.col(by).eqNullSafe(F.col("__by"))).drop("__by")


def book_digest(books: np.ndarray) -> Column:
    """SHA-256 of all components in order, in decimal, joined by commas."""
    return F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
