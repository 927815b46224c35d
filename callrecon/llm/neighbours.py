"""Exact nearest neighbours by cosine through a block matrix join.

Queries and candidates are dealt into stripes of a few thousand vectors; each
pair of stripes is one tile.  A tile multiplies 8-bit versions of its vectors
in one matrix product.  Each vector's rounding error is known, so every product
comes with a bound on how far it is from the true cosine.  Candidates whose
upper bound reaches the k-th best lower bound survive and are computed again
from the original vectors in double precision; a heap keeps each query's
nearest, and the heaps of all tiles are merged.

Defined results: vectors that are null, zero or hold null or non-finite
components take no part, nor do rows without an id; only vectors of equal
length are compared; a repeated id counts once, by its nearest vector, and a
query never returns its own id; ties go to the smaller id; an empty table
gives an empty result.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 5
STRIPE_VECTORS = 2048
QUERIES_AT_ONCE = 256
RESULT = "query_id long, vec_id long, score double"


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows of each query row."""
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("id").isNotNull() & ~F.exists("v", unusable) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q")).where(usable)
    rows = rows.withColumn("dim", F.size("v"))
    counts = {r["dim"]: r for r in rows.groupBy("dim").agg(F.count("*").alias("n"), F.count_if("q").alias("queries")).collect()}
    if not counts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def stripes(column: str) -> Column:
        # One entry per vector length, of which a table has few.
        return F.element_at(F.create_map(*[F.lit(x) for d, r in counts.items() for x in (d, 1 + r[column] // STRIPE_VECTORS)]), F.col("dim"))

    # Exact repeats change no result, but all of them would lie in one tile.
    rows = rows.distinct()
    own = F.xxhash64("id", "v")
    across = rows.withColumn("row", F.pmod(own, stripes("queries"))).withColumn("column", F.pmod(own, stripes("n")))
    queries = across.where("q").withColumn("column", F.explode(F.sequence(F.lit(0).cast("bigint"), stripes("n") - 1)))
    candidates = across.withColumn("q", F.lit(False)).withColumn("row", F.explode(F.sequence(F.lit(0).cast("bigint"), stripes("queries") - 1)))
    found = queries.unionByName(candidates).groupBy("dim", "row", "column").applyInArrow(lambda tile: _tile(tile, k), RESULT)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _tile(tile: pa.Table, k: int) -> pa.Table:
    # A fixed order gives the same result when a lost task runs again.
    tile = tile.combine_chunks()
    ids = tile["id"].to_numpy()
    matrix = tile["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    is_query = tile["q"].to_numpy(zero_copy_only=False).astype(bool)
    found = nearest_in_tile(ids[is_query], matrix[is_query], ids[~is_query], matrix[~is_query], k)
    return pa.table({name: pa.array([x[i] for x in found], kind) for i, (name, kind) in enumerate((("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})


def eight_bit(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127 per component, each row's scale, and the length of its rounding error, for rows of length 1."""
    scale = np.abs(matrix).max(axis=1, keepdims=True)
    unit = matrix / scale
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    whole = np.rint(unit / scale).astype(np.int8)
    return whole, scale[:, 0], np.sqrt(((unit - whole * scale) ** 2).sum(axis=1))


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query id, id, cosine) of each query's ``k`` nearest different ids in the tile."""
    if not len(query_ids) or not len(ids):
        return []
    found = []
    whole, scale, error = eight_bit(candidates)
    # Products of whole numbers stay exact in the floating type that holds their sum.
    exact = np.float32 if candidates.shape[1] * 127**2 < 1 << 24 else np.float64
    columns = whole.astype(exact).T
    norms = np.sqrt((candidates * candidates).sum(axis=1))
    for first in range(0, len(query_ids), QUERIES_AT_ONCE):
        part = queries[first : first + QUERIES_AT_ONCE]
        q_whole, q_scale, q_error = eight_bit(part)
        product = (q_whole.astype(exact) @ columns) * (q_scale[:, None] * scale)
        # With x = x' + e and y = y' + f: xy - x'y' = xf + ey', and |x| = 1, |y'| <= 1 + |f|.
        bound = error + q_error[:, None] * (1 + error) + 1e-6
        for i, (near, off) in enumerate(zip(product, bound)):
            query_id, query = query_ids[first + i], part[i]
            other = np.flatnonzero(ids != query_id)
            if not len(other):
                continue
            least = near[other] - off[other]
            # Repeats of one id must not take the places of others.
            enough = _kth_distinct(least, ids[other], k)
            alive = other[near[other] + off[other] >= enough]
            norm = np.sqrt((query * query).sum())
            score = (candidates[alive] * query).sum(axis=1) / (norms[alive] * norm)
            best: dict[int, float] = {}
            for s, at in zip(score.tolist(), ids[alive].tolist()):
                best[at] = max(s, best.get(at, s))
            found += [(int(query_id), at, s) for at, s in nsmallest(k, best.items(), key=lambda x: (-x[1], x[0]))]
    return found


def _kth_distinct(least: np.ndarray, ids: np.ndarray, k: int) -> float:
    """The ``k``-th greatest value among different ids; minus infinity if there are fewer."""
    width = k
    while width < len(least):
        top = np.argpartition(-least, width - 1)[:width]
        if len(set(ids[top].tolist())) >= k:
            return float(least[top].min())
        width *= 4
    return -np.inf
