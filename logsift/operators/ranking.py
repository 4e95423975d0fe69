"""Exact dense ranks without funnelling rows through one task.

A global ``row_number`` over an unpartitioned window runs in a single task. Instead, each
row gets a bucket that never decreases along the wanted order; rows are numbered inside
their bucket (buckets spread over all tasks), and each bucket is offset by the sizes of the
buckets before it. Only the per-bucket sizes, a table of at most ``groups x buckets`` rows,
are ranked in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 12


def hash_order_key(seed: int, *cols: str) -> Column:
    """A seeded 64-bit hash: a pseudo-random order that does not depend on partitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def hash_bucket(key: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top bits of a signed 64-bit hash: non-decreasing in the hash, 2**bits buckets."""
    return F.shiftright(key, 64 - bits)


def dense_rank_by(df: DataFrame, order: Sequence[Column | str], bucket: Column,
                  partition_by: Sequence[str] = (), out_col: str = "rank") -> DataFrame:
    """Add a zero-based rank in ``order`` (which must be unique) within ``partition_by``.

    ``bucket`` must never decrease along ``order``; it only decides how the work is split.
    """
    keyed = df.withColumn("_bucket", bucket)
    groups = list(partition_by)
    sizes = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    numbered = keyed.withColumn("_local", F.row_number().over(inside) - 1)
    joined = numbered.join(offsets, [*groups, "_bucket"])
    return joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_offset")
