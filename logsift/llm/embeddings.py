"""Near-duplicate embeddings: cells by spherical k-means, exact cosines between near cells.

The vectors of each cell are stored in blocks, with a centre and how far from it they reach. Two
blocks are compared unless their centres are too far apart for a near duplicate of one to be in the
other, so no pair is missed. Vectors without clusters leave no block out: all pairs are
compared then. Stored and shuffled data grow only with the number of vectors, never with that of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, local_roots
from logsift.llm.storage import stored

SAMPLE_VECTORS = 40_000
VECTORS_PER_CELL = 2_000
MAX_CELLS = 4_000
BLOCK = 4_000
SLICE = 1_000
PAIRS = 50_000
ROUNDING = 1e-6


def _usable(vector: Column) -> Column:
    """True for vectors with a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_cells(vectors: DataFrame, seed: int = 11) -> np.ndarray:
    """Unit centres of cells for ``vector``, fitted on a sample of at most SAMPLE_VECTORS rows.

    Cells only decide which vectors share a block, not which are compared.
    """
    n, length = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    cells = min(MAX_CELLS, n // VECTORS_PER_CELL)
    if cells < 2:
        return np.zeros((1, length))
    sample = vectors.orderBy(F.xxhash64("vector"), "item").limit(SAMPLE_VECTORS).select(array_to_vector("vector").alias("features"))
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=seed).fit(stored(sample, "sample"))
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def _matrix(components: pa.Array, rows: int) -> np.ndarray:
    return components.to_numpy().astype(float).reshape(rows, -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row with all ``rows``, their mean direction and the largest angle to it."""
    whole = pa.Table.from_batches(rows).combine_chunks()
    vectors = whole.column("vector").combine_chunks()
    unit = _unit(_matrix(vectors.flatten(), len(whole)))
    centre = unit.mean(axis=0)
    centre = centre / np.linalg.norm(centre) if np.linalg.norm(centre) > ROUNDING else unit[0]
    reach = float(np.arccos(np.clip((unit @ centre).min(), -1, 1)))
    lists = [whole.column("item").combine_chunks(), whole.column("copies").combine_chunks(), vectors.flatten(), pa.array(centre)]
    return pa.RecordBatch.from_arrays([*(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists), pa.array([reach])],
                                      names=["items", "copies", "vectors", "centre", "reach"])


def blocks_of_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """The rows of ``vectors`` in blocks of at most BLOCK vectors of one cell."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [(_unit(_matrix(part.flatten(), len(part))) @ centres.T).argmax(axis=1)
                     for part in (batch.column("vector").slice(i, SLICE) for i in range(0, len(batch), SLICE))]
            yield batch.append_column("cell", pa.array(np.concatenate([np.zeros(0, int), *cells]), pa.int64()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            ends = np.append(np.flatnonzero(np.diff(cells)) + 1, len(cells))
            at = 0
            while at < len(cells):
                if waiting and (cells[at] != last or size == BLOCK):
                    yield _block(waiting)
                    waiting, size = [], 0
                n = min(int(ends[np.searchsorted(ends, at, side="right")]) - at, BLOCK - size)
                waiting.append(batch.slice(at, n))
                last, size, at = cells[at], size + n, at + n
        if waiting:
            yield _block(waiting)

    kind = vectors.schema["vector"].dataType.simpleString()
    celled = vectors.select("item", "copies", "vector").mapInArrow(assign, f"item long, copies long, vector {kind}, cell long")
    packed = celled.repartitionByRange("cell", "item").sortWithinPartitions("cell", "item").mapInArrow(
        pack, f"items array<long>, copies array<long>, vectors {kind}, centre array<double>, reach double")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "blocks")


def link_vectors(blocks: DataFrame, threshold: float) -> DataFrame:
    """Compare all vectors of each two blocks that can hold a pair of at least ``threshold`` cosine.

    Returns, per linked vector and pair of blocks, ``links`` (such vectors, itself and copies
    included) and ``root`` (a vector in reach; the roots join all links).
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                a, b = ({name: batch.column(side).field(name)[i] for name in ("block", "items", "copies", "vectors")} for side in "ab")
                yield _links(a, b, threshold)

    a, b = (blocks.select(F.struct("*").alias(side)) for side in "ab")
    cosine = F.aggregate(F.zip_with("a.centre", "b.centre", lambda x, y: x * y), F.lit(0.0), lambda sum_, x: sum_ + x)
    apart = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    near = apart <= F.col("a.reach") + F.col("b.reach") + float(np.arccos(np.clip(threshold, -1, 1))) + ROUNDING
    return a.join(b, (F.col("a.block") <= F.col("b.block")) & near).mapInArrow(compare, "item long, links long, root long")


def _similar(asking: np.ndarray, asked: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    """Rows of ``asking`` above those rows of ``asked`` with which their cosine is at least ``threshold``.

    Products in single precision, which take a fraction of the time, first leave out what is
    below it by more than their rounding. Double precision decides about the others.
    """
    rough, others = asking.astype(np.float32), asked.astype(np.float32).T
    likely = np.float32(threshold - (asked.shape[1] + 4) * np.finfo(np.float32).eps)
    for i in range(0, len(asking), SLICE):
        near = np.flatnonzero(rough[i:i + SLICE] @ others >= likely)
        for j in range(0, len(near), PAIRS):
            x, y = np.divmod(near[j:j + PAIRS], len(asked))
            yield np.stack([x + i, y])[:, np.einsum("ij,ij->i", asking[x + i], asked[y]) >= threshold]


def _links(a: dict[str, pa.Scalar], b: dict[str, pa.Scalar], threshold: float) -> pa.RecordBatch:
    """Links between the vectors of two blocks, or of one block with itself."""
    same = a["block"] == b["block"]
    items, copies = ([side[name].values.to_numpy() for side in (a, b)] for name in ("items", "copies"))
    asking, asked = (_unit(_matrix(side["vectors"].values, len(names))) for side, names in zip((a, b), items))
    x, y = np.concatenate([np.empty((2, 0), int), *_similar(asking, asked, threshold)], axis=1)
    names = items[0] if same else np.concatenate(items)
    links = np.bincount(x, weights=copies[1][y], minlength=len(names))
    if not same:
        y = y + len(items[0])
        links += np.bincount(y, weights=copies[0][x], minlength=len(names))
    linked = np.flatnonzero(links)
    roots = names[local_roots(len(names), x, y)[linked]]
    return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(links[linked].astype(np.int64)), pa.array(roots)], names=["item", "links", "root"])


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold``.

    Takes vec_id and embedding; returns one row per input row: vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id in reach) and kept (whether it is that
    one). Null and zero vectors and those with null or non-finite components link with
    nothing. Equal vectors are compared once. All usable vectors must have one length.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    usable = rows.where(_usable(F.col("vector")))
    items = stored(usable.groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")).withColumn(
        "item", F.monotonically_increasing_id()), "vectors")
    links = stored(link_vectors(blocks_of_cells(items, fit_cells(items)), threshold), "links")
    roots = connected_components(links.select(F.col("item").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "item")
    counts = links.groupBy("item").agg((F.sum("links") - 1).alias("n_links"))
    grouped = items.select("item", "vector", "first").join(counts, "item").join(roots, "item", "left").withColumn(
        "root", F.coalesce("root", "item"))
    first = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = usable.join(grouped.join(first, "root").select("vector", "n_links", "component_id"), "vector").drop("vector")
    alone = rows.where(~_usable(F.col("vector"))).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
