"""Exact top-k search by inner product with a bit-sliced index.

Vectors are quantised to integers, and a block of them is stored by bit: slice
``b`` of the index is a bitmap for each attribute, with bit ``b`` of every
row. A query's scores are the sum of the slices, each weighted by the query's
own values and by its power of two, added from the most significant slice
down. When only a few low slices are missing, every score is known to within a bound.
Rows that can't reach the k best so far are then out, and the rest, the
boundary rows, are resolved with their exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package

#: Rows whose scores are held at once, for each query of a block.
BLOCK = 2048
#: Low slices that are never added: boundary rows are resolved exactly instead.
LEFT_OUT = 2
RESULT = "query_id bigint, neighbor_id bigint, score bigint"


class BitSlices:
    """The bits of a block of non-negative integers: ``slices[b]`` holds a bitmap for each attribute."""

    def __init__(self, rows: np.ndarray):
        self.least = int(rows.min(initial=0))
        shifted = (rows - self.least).T
        self.length = rows.shape[0]
        self.slices = [np.packbits((shifted >> b & 1).astype(np.uint8), axis=1) for b in range(int(shifted.max(initial=0)).bit_length())]

    def partial_scores(self, queries: np.ndarray, left_out: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sum of all but the lowest slices for each query and row, and each query's least and largest remainder.

        A weighted sum of bitmaps for many queries at once is a matrix
        product, exact in floating point while sums stay below its integer range.
        """
        top = len(self.slices)
        exact = np.float32 if np.abs(queries).sum(axis=1).max(initial=0) * 2.0**(top + 1) < 2**24 else np.float64
        weights = queries.astype(exact)
        total = np.repeat((weights.sum(axis=1) * self.least)[:, None], self.length, axis=1)
        for b in reversed(range(min(left_out, top), top)):
            bitmap = np.unpackbits(self.slices[b], axis=1, count=self.length).astype(exact)
            total += (weights * exact(2**b)) @ bitmap
        rest = 2.0**min(left_out, top) - 1
        return total, np.minimum(queries, 0).sum(axis=1) * rest, np.maximum(queries, 0).sum(axis=1) * rest


def kth_score(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row of scores a value with at least ``k`` scores at or above it, found bit by bit from the top."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    base = scores.min(axis=1)
    found = np.zeros(len(scores))
    span = int((scores.max(axis=1) - base).max(initial=0))
    for b in reversed(range(max(0, span.bit_length() - 8), span.bit_length())):
        higher = found + 2.0**b
        enough = np.count_nonzero(scores >= (base + higher)[:, None], axis=1) >= k
        found = np.where(enough, higher, found)
    return base + found


def best_rows(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows for each query as (query position, row id, score), ties to the smaller id, the query's own id left out."""
    which = np.zeros(0, np.int64)
    ids, scores = which.copy(), which.copy()
    floor = np.full(len(queries), -np.inf)
    for start in range(0, len(rows), BLOCK):
        part, part_ids = rows[start:start + BLOCK], row_ids[start:start + BLOCK]
        partial, low, high = BitSlices(part).partial_scores(queries, LEFT_OUT)
        if start == 0:
            floor = kth_score(partial, k + 1) + low  # one of them may be the query itself
        q, r = np.nonzero(partial >= (floor - high)[:, None])
        own = part_ids[r] != query_ids[q]
        q, r = q[own], r[own]
        exact = np.concatenate([np.einsum("ij,ij->i", queries[a], part[b]) for a, b in zip(
            np.array_split(q, len(q) // 65536 + 1), np.array_split(r, len(q) // 65536 + 1))])
        which, ids, scores = np.append(which, q), np.append(ids, part_ids[r]), np.append(scores, exact)
        order = np.lexsort((ids, -scores, which))
        which, ids, scores = which[order], ids[order], scores[order]
        first = np.searchsorted(which, np.arange(len(queries)))
        rank = np.arange(len(which)) - first[which]
        last = rank == k - 1
        floor[which[last]] = np.maximum(floor[which[last]], scores[last])
        which, ids, scores = which[rank < k], ids[rank < k], scores[rank < k]
    return which, ids, scores


def quantised(vector: Column, steps: int = 256) -> Column:
    """``floor(steps * x)`` of each component, or null if the vector is null, empty or has null or non-finite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def nearest(rows: DataFrame, is_query: Column, id_col: str, vector_col: str, k: int = 5,
            rows_per_cell: int = 65_536, queries_per_cell: int = 16_384) -> DataFrame:
    """The ``k`` rows of highest integer inner product for each query row: (query_id, rank, neighbor_id, score).

    Candidates are all rows but the query's own; ties go to the smaller id. Rows without an id or a whole
    finite vector take no part; vectors of different lengths are never compared. A repeated query id is asked once.
    Rows and queries are dealt into cells of bounded size by their hash, each pair of cells is one task's
    work, and only ``k`` rows per query leave a cell.
    """
    spark = rows.sparkSession
    ship_package(spark)
    own = rows.select(F.col(id_col).cast("bigint").alias("id"), quantised(F.col(vector_col)).alias("v"), is_query.alias("asked"))
    stored = materialize(own.filter("id is not null and v is not null"), "quantised-vectors")
    n, asked = stored.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    parallel = 2 * spark.sparkContext.defaultParallelism
    across = max(1, -(-n // rows_per_cell), min(parallel, n // BLOCK))
    down = max(1, -(-asked // queries_per_cell))
    cell = lambda parts, salt: F.pmod(F.xxhash64("id", "v", F.lit(salt)), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    keys = ["size", "across", "down"]
    size = F.size("v").alias("size")
    candidates = stored.select("id", "v", size, cell(across, 1).alias("across"), each(down).alias("down"))
    queries = (stored.filter("asked").dropDuplicates(["id"])
               .select("id", "v", size, each(across).alias("across"), cell(down, 2).alias("down")))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        for table in (left, right):
            flat = table.column("v").combine_chunks()
            flat = flat.flatten() if isinstance(flat, pa.Array) else pa.concat_arrays([c.flatten() for c in flat.chunks])
            parts += [table.column("id").to_numpy(), flat.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 1), np.int64)]
        query_ids, vectors, row_ids, values = parts
        out = [np.zeros(0, np.int64)] * 3
        if len(query_ids) and len(row_ids):
            found = [best_rows(query_ids[i:i + BLOCK], vectors[i:i + BLOCK], row_ids, values, k) for i in range(0, len(query_ids), BLOCK)]
            out = [np.concatenate(x) for x in zip(*[(query_ids[i * BLOCK:][q], r, s) for i, (q, r, s) in enumerate(found)])]
        return pa.table(dict(zip(("query_id", "neighbor_id", "score"), out)))

    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbor_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "neighbor_id", "score")
