"""Nearest neighbours by inner product: a block matrix join with 8-bit products.

Queries and candidates are dealt into blocks, and every pair of blocks is one tile. In a
tile, vectors rounded to 8-bit integers are multiplied first. The rounding error has a
bound, so most pairs are ruled out by the products alone; the others are recomputed in
double precision. Each tile hands on its best per query, and these lists are merged.
The result is exact.
"""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
_STRIP = 256


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as integers from -127 to 127 and the scale of each."""
    scale = np.abs(vectors).max(axis=1) / 127
    return np.rint(vectors / scale[:, None]), scale


def best_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each query's ``k`` best candidates with another id, best first, ties to the smaller id, and their scores."""
    q, q_scale = _rounded(queries)
    c, c_scale = _rounded(vectors)
    # products of 8-bit integers are exact in single precision for up to 1040 dimensions
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    q, c = q.astype(kind), c.astype(kind)
    q_sum, c_sum = np.abs(queries).sum(axis=1), c_scale * np.abs(c).sum(axis=1)
    found = []
    for start in range(0, len(queries), _STRIP):
        strip = slice(start, start + _STRIP)
        product = (q[strip] @ c.T) * (q_scale[strip, None] * c_scale)
        error = 0.5 * (q_sum[strip, None] * c_scale + q_scale[strip, None] * c_sum) * (1 + 1e-6) + 1e-30
        same = query_ids[strip, None] == ids
        low = np.where(same, -np.inf, product - error)
        floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        survives = (product + error >= floor[:, None]) & ~same
        for i, row in enumerate(survives):
            left = np.flatnonzero(row)
            scores = (vectors[left] * queries[start + i]).sum(axis=1)
            order = np.lexsort((ids[left], -scores))[:k]
            found.append((ids[left[order]], scores[order]))
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries``: ``query_id, rank, key, score``.

    ``score`` is the inner product in double precision, ties go to the smaller key. Rows
    with the query's own key are no candidates. Vectors that are null, all zero or hold null
    or non-finite components take no part, nor do rows without a key; only vectors of equal
    length are compared. Of repeated rows one counts. A query with fewer candidates gets all.
    """
    own = lambda df: df.where(F.col(key).isNotNull() & usable(vector)).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).distinct()
    candidates, asked = own(vectors), own(queries)
    across, down = max(1, -(-candidates.count() // CANDIDATE_BLOCK)), max(1, -(-asked.count() // QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.withColumn("q", block(down)).withColumn("c", every(across)).withColumn("size", F.size("v"))
    right = candidates.withColumn("c", block(across)).withColumn("q", every(down)).withColumn("size", F.size("v"))

    def tile(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(some) and len(others):
            (query_ids, queries), (ids, own_vectors) = ((t["id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)) for t in (some, others))
            found = best_in_tile(query_ids, queries, ids, own_vectors, k)
        rows = [{"id": q, "ids": i, "scores": s} for q, (i, s) in zip(some["id"].to_pylist(), found, strict=False)]
        return pa.Table.from_pylist(rows, pa.schema([("id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))]))

    @F.arrow_udf("array<struct<id: bigint, score: double>>")
    def merged(lists: pa.Array) -> pa.Array:
        rows = []
        for tiles in lists:
            ordered = (list(zip((-s for s in t["scores"]), t["ids"], strict=True)) for t in tiles.as_py())
            best = dict.fromkeys((i, -s) for s, i in heapq.merge(*ordered))
            rows.append([{"id": i, "score": s} for i, s in islice(best, k)])
        return pa.array(rows, pa.list_(pa.struct([("id", pa.int64()), ("score", pa.float64())])))

    keys = ("q", "c", "size")
    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, "id bigint, ids array<bigint>, scores array<double>")
    best = parts.groupBy("id").agg(F.collect_list(F.struct("ids", "scores")).alias("tiles")).select("id", merged("tiles").alias("best"))
    return best.select(F.col("id").alias("query_id"), F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(key), F.col("col.score").alias("score")
    )
