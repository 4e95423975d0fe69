"""Measures of whole texts that the classifiers share, and the labelled rows they learn from."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("upper", "lower", "letter", "digit", "space", "mark", "symbol")


@cache
def _kinds() -> np.ndarray:
    """The position in KINDS of every code point up to U+FFFF; higher ones count as letters."""
    def kind(c: str) -> str:
        category = unicodedata.category(c)
        known = {"Lu": "upper", "Ll": "lower", "Nd": "digit"}.get(category)
        return known or ("space" if c.isspace() else "mark" if category[0] == "P" else "symbol" if category[0] == "S" else "letter")

    return np.array([KINDS.index(kind(chr(i))) for i in range(1 << 16)], dtype=np.uint8)


def shares(text: str) -> dict[str, float]:
    """Share of each kind of character in ``text``; all zero for an empty one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = _kinds()[np.where(codes < 1 << 16, codes, ord("一"))]
    return dict(zip(KINDS, np.bincount(kinds, minlength=len(KINDS)) / max(1, len(codes))))


def held_out(folds: int, fold: int) -> Column:
    """True for the documents of one fold, which are never learned from; false without a doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most: int | None = None, column: str = "text") -> DataFrame:
    """``column`` and labels (0 or 1, as double) to learn from: all labelled documents outside the fold, or ``most`` of them.

    These are taken in the order of a hash of their doc_id, so the choice is the same every time.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(
        F.col("label").isin(0.0, 1.0) & F.col("doc_id").isNotNull() & ~held_out(folds, fold))
    chosen = known if most is None else known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", column).join(chosen, "doc_id").select("doc_id", column, "label")
