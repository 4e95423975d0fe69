"""Exact search for the highest inner products, as a join of Voronoi cells.

Every vector belongs to the cell of its nearest pivot. A cell is summed up by its radius and
by the distances of the few vectors nearest to its pivot. From these alone follows a score
that a query's best partners reach at least, and the highest score that a cell can offer. A query is
copied to the cells that can offer enough and compared with all vectors there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.storage import stored

SCALE = 1024
LEAST_CELLS, MOST_CELLS = 16, 1_000
VECTORS_PER_CELL = 20_000
CHUNK = 1 << 14
SLICE = 64
EXACT_FLOAT = 1 << 53


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``vector``: floor(scale x component) in whole numbers.

    Vectors that are null or hold null or non-finite components are left out. Shorter vectors
    are filled up with zeros; a component beyond the range of long is given as its end.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.coalesce(finite, F.lit(False))).select("vec_id", F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))
    length = rows.agg(F.greatest(F.max(F.size("vector")), F.lit(1))).first()[0]
    return rows.select("vec_id", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector"))).alias("vector"))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


@dataclass(frozen=True)
class Cells:
    """Pivots with the summary of each cell: its radius, and the distances nearest to the pivot (infinite where there are fewer)."""

    pivots: np.ndarray
    radius: np.ndarray
    nearest: np.ndarray

    def reachable(self, queries: np.ndarray) -> np.ndarray:
        """For each query, the cells that can hold one of its best partners.

        A vector at distance d from a pivot has an inner product with the query within d times
        the query's length of the pivot's.
        """
        queries = queries.astype(float)
        length = np.linalg.norm(queries, axis=1)[:, None]
        middle = queries @ self.pivots.T
        sure = (middle[:, :, None] - length[:, :, None] * self.nearest).reshape(len(queries), -1)
        reached = -np.partition(-sure, self.nearest.shape[1] - 1, axis=1)[:, self.nearest.shape[1] - 1]
        span = length * (np.linalg.norm(self.pivots, axis=1) + self.radius).max()
        return middle + length * self.radius >= reached[:, None] - 1 - 1e-9 * span  # room for rounding


def choose_pivots(items: DataFrame) -> np.ndarray:
    """Pivots drawn by hash; their number follows the number of vectors up to MOST_CELLS."""
    cells = min(MOST_CELLS, max(LEAST_CELLS, items.count() // VECTORS_PER_CELL))
    return np.array([r.vector for r in items.orderBy(F.xxhash64("vector"), "vector").limit(cells).select("vector").collect()], dtype=float)


def place_in_cells(items: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``cell`` and ``distance`` from its pivot."""
    squares = (pivots ** 2).sum(axis=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector")).astype(float)
            cell = (squares - 2 * vectors @ pivots.T).argmin(axis=1)
            distance = np.linalg.norm(vectors - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64()), pa.array(distance)],
                                             names=[*batch.schema.names, "cell", "distance"])

    return items.mapInArrow(place, "vector array<long>, ids array<long>, cell long, distance double")


def sum_up_cells(placed: DataFrame, pivots: np.ndarray, k: int) -> tuple[Cells, np.ndarray]:
    """The summary of every cell that has vectors, at most MOST_CELLS x (k + 1) numbers, and the cells' numbers."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = np.full((len(pivots), k + 1), np.inf)
    for row in placed.select("cell", "distance").withColumn("rank", rank).where(F.col("rank") <= k + 1).collect():
        nearest[row["cell"], row["rank"] - 1] = row["distance"]
    radius = np.full(len(pivots), -np.inf)
    for cell, furthest in placed.groupBy("cell").agg(F.max("distance")).collect():
        radius[cell] = furthest
    filled = radius >= 0  # equal pivots leave cells without vectors
    return Cells(pivots[filled], radius[filled], nearest[filled]), np.flatnonzero(filled)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact; one beyond the range of long is given as its end."""
    if float(np.abs(a.astype(float)).max()) * float(np.abs(b.astype(float)).max()) * a.shape[1] < EXACT_FLOAT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    limits = np.iinfo(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, limits.min, limits.max).astype(np.int64)


def search_cell(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """The k best partners of each query among ``items``, ties to the smaller id, never the query's own id."""
    asking, vectors, own = _matrix(queries.column("vector")), _matrix(items.column("vector")), queries.column("query_id").to_numpy()
    lists = items.column("ids").combine_chunks()
    ids, starts, sizes = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.value_lengths().to_numpy()
    best = [np.zeros((3, 0), dtype=np.int64)]
    for first in range(0, len(asking), SLICE):
        scores = exact_products(asking[first:first + SLICE], vectors)
        kth = max(0, len(vectors) - k - 1)
        query, item = np.nonzero(scores >= np.partition(scores, kth, axis=1)[:, kth:kth + 1])
        n = sizes[item]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[item], n)
        query, score, vec_id = np.repeat(query, n), np.repeat(scores[query, item], n), ids[at]
        others = vec_id != own[first + query]
        query, score, vec_id = query[others], score[others], vec_id[others]
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        best.append(np.stack([own[first + query[top]], vec_id[top], score[top]]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(best, axis=1))))


def highest_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates of highest inner product for each query: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id and ``vector`` as ``whole_vectors`` gives them. Ties go to the smaller vec_id; candidates
    with the query's own vec_id are left out; with fewer than k others, all are returned. Repeated rows
    count once. No queries or no candidates give an empty table.

    Equal vectors are compared once, under their k + 1 smallest ids. A cell of many vectors, or one
    that many queries reach, is dealt out in chunks of both.
    """
    first_ids = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id")) <= k + 1
    items = candidates.select("vec_id", "vector").withColumn("first", first_ids).where("first").groupBy("vector").agg(
        F.collect_set("vec_id").alias("ids"))
    items = stored(items, "vectors")
    result = "query_id long, vec_id long, score long"
    pivots = choose_pivots(items)
    if not len(pivots):
        return items.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    placed = stored(place_in_cells(items, pivots), "cells")
    cells, names = sum_up_cells(placed, pivots, k)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE):
                batch = whole.slice(first, SLICE)
                query, cell = np.nonzero(cells.reachable(_matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(query)) for c in batch.columns), pa.array(names[cell], pa.int64())],
                                                 names=["query_id", "vector", "cell"])

    sent = stored(queries.select(F.col("vec_id").alias("query_id"), "vector").distinct().mapInArrow(
        send, "query_id long, vector array<long>, cell long"), "queries")

    def chunks(rows: Column) -> Column:
        return F.ceil(rows / CHUNK).cast("int")

    sizes = F.broadcast(sent.groupBy("cell").agg(chunks(F.count("*")).alias("parts")).join(
        placed.groupBy("cell").agg(chunks(F.count("*")).alias("chunks")), "cell"))

    def deal(rows: DataFrame, own: str, copied: str, key: str) -> DataFrame:
        """Give each row one part of its kind, and a copy for every part of the other kind."""
        return rows.join(sizes, "cell").withColumn(own[:-1], F.pmod(F.xxhash64(key), F.col(own)).cast("int")).withColumn(
            copied[:-1], F.explode(F.sequence(F.lit(0), F.col(copied) - 1)))

    keys = ["cell", "part", "chunk"]
    asking = deal(sent, "parts", "chunks", "query_id").select(*keys, "query_id", "vector")
    asked = deal(placed, "chunks", "parts", "vector").select(*(F.col(c).alias(f"of_{c}") for c in keys), "vector", "ids")

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        return search_cell(left, right, k) if len(left) and len(right) else pa.table(
            {c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})

    found = asking.groupBy(*keys).cogroup(asked.groupBy(*(f"of_{c}" for c in keys))).applyInArrow(solve, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
