"""Interleaving sources so that every stretch of the training order has the target weights.

Documents are gathered into blocks of one source each. Ideally all sources would flow at once,
each at a rate in proportion to its weight, and when one has run out the others go on in
proportion to theirs. A block is released when its source's flow reaches its start and due
when the flow reaches its end. Taking, of the released blocks, the one due earliest meets all
deadlines and so keeps each source within one block of its flow at every point.

Times are computed in whole numbers from the exact weights, so no error adds up however long
the order is. The driver schedules all blocks, one after another. No document is dropped or
repeated.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Mapping
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 1 << 16
PART_BLOCKS = 1 << 12
BUCKET_BITS = 8
ORDER_SEED = 7
PLAN_SCHEMA = "source string, part long, positions array<long>"


def whole_weights(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the proportions of ``weights``."""
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    return [int(w * scale) for w in exact]


def block_windows(blocks: list[int], weights: list[int], k: int) -> Iterator[tuple[int, int]]:
    """For each block of source ``k``, the first position it may have and the one it must be before."""
    ending = sorted(range(len(blocks)), key=lambda s: Fraction(blocks[s], weights[s]))
    rate, ended, at, release = sum(weights), 0, 0, 0
    for i in range(1, blocks[k] + 1):
        while blocks[ending[at]] * weights[k] < i * weights[ending[at]]:  # this source ends before the flow of k reaches i
            rate, ended, at = rate - weights[ending[at]], ended + blocks[ending[at]], at + 1
        whole, rest = divmod(i * rate, weights[k])
        yield release, ended + whole + (rest > 0)
        release = ended + whole


def schedule(blocks: list[int], weights: list[int]) -> list[array]:
    """Positions of each source's blocks: earliest deadline first; of equal deadlines the source named first."""
    windows = [block_windows(blocks, weights, k) for k in range(len(blocks))]
    coming = [(*next(window), k) for k, window in enumerate(windows)]
    heapq.heapify(coming)
    waiting: list[tuple[int, int]] = []
    positions = [array("q") for _ in blocks]
    for position in range(sum(blocks)):
        while coming and coming[0][0] <= position:
            _, due, k = coming[0]
            heapq.heappush(waiting, (due, k))
            if following := next(windows[k], None):
                heapq.heapreplace(coming, (*following, k))
            else:
                heapq.heappop(coming)
        positions[heapq.heappop(waiting)[1]].append(position)
    return positions


def plan_mix(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> list[tuple]:
    """Positions of the blocks of every source, PART_BLOCKS to a row: see ``PLAN_SCHEMA``."""
    names = sorted((s for s, n in blocks.items() if n), key=lambda s: (s is None, s))
    placed = schedule([blocks[s] for s in names], whole_weights([weights[s] for s in names]))
    return [(s, first // PART_BLOCKS, positions[first:first + PART_BLOCKS].tolist())
            for s, positions in zip(names, placed) for first in range(0, len(positions), PART_BLOCKS)]


def tempered_weights(sizes: Mapping[str | None, int], exponent: float = 0.5) -> dict[str | None, float]:
    """Weights that grow with a power of a source's size, so that large sources do not crowd out small ones."""
    return {source: max(1, size) ** exponent for source, size in sizes.items()}


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Place every document in a training order that keeps the sources at their target weights.

    Returns ``document`` (the whole input row), ``source``, ``size`` (characters), ``block``
    (the source's block it is in), ``position`` (place of that block among all blocks) and
    ``rank`` (characters of the source before it). Within a source the order is a fixed
    shuffle. Documents of null source form a source of their own; a null or empty text
    counts as one character. ``weights`` must name every source and default to
    ``tempered_weights``. One row per source comes to the driver.
    """
    key = F.xxhash64(F.lit(ORDER_SEED), "doc_id", "text")
    rows = docs.select(
        F.struct("*").alias("document"), F.struct(F.col("source").cast("string").alias("source")).alias("from"),
        F.greatest(F.coalesce(F.length("text"), F.lit(1)), F.lit(1)).cast("long").alias("size"), key.alias("key")
    ).withColumn("bucket", F.shiftright("key", 64 - BUCKET_BITS))
    sizes = rows.groupBy("from", "bucket").agg(F.sum("size").alias("total"))
    totals = {row[0]: row[1] for row in sizes.groupBy("from.source").agg(F.sum("total")).collect()}
    plan = plan_mix({s: -(-n // block_chars) for s, n in totals.items()}, weights or tempered_weights(totals))

    earlier = Window.partitionBy("from").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("from", "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("from", "bucket").orderBy("key", "document.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(offsets, ["from", "bucket"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within")).withColumn(
        "block", F.floor(F.col("rank") / block_chars))
    placed = docs.sparkSession.createDataFrame(plan, PLAN_SCHEMA).select(
        F.struct("source").alias("planned"), F.col("part").alias("planned_part"), "positions")
    return ranked.join(
        F.broadcast(placed), (F.col("from") == F.col("planned")) & (F.floor(F.col("block") / PART_BLOCKS) == F.col("planned_part"))
    ).select(
        "document", F.col("from.source").alias("source"), "size", "block",
        F.element_at("positions", (F.col("block") % PART_BLOCKS + 1).cast("int")).alias("position"), "rank")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """All documents, in the mixed order; columns are those of ``docs``."""
    return mix(docs).orderBy("position", "rank").select("document.*")
