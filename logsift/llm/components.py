"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.storage import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest item that each of ``n`` items reaches by the links ``a``-``b``."""
    roots = np.arange(n)
    while len(a):
        before = roots.copy()
        least = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, a, least)
        np.minimum.at(roots, b, least)
        roots = roots[roots]
        if np.array_equal(before, roots):
            break
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Map every ``node`` of ``links`` (two long columns a and b) to the smallest one it reaches, its ``root``.

    Each pass hangs the larger neighbours of every node, then the smaller ones, on the
    smallest node around it, until only stars are left. That takes about as many passes as
    the longest chain has doublings, and a pass needs no more rows than there are links.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        now = stored(small.union(least).distinct(), "links")
        before, state = state, now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b"), F.col("b")).distinct())
