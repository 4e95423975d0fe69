"""Quality scores learned from pairs: which of two documents is the better one.

By the Bradley-Terry model the better document of a pair wins with a probability that is
the logistic function of the difference of their scores. With scores linear in a few
measures of the text, that is a logistic regression on the differences of the measures.
The score from which a document counts as good is the quantile that splits the training
documents as their labels do.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from logsift.llm.measures import held_out, shares, training_rows
from logsift.llm.storage import stored
from logsift.operators.ranking import dense_rank_by, hash_bucket

FOLDS, FOLD = 3, 1
PARTNERS = 8
RANKS = 1_000_000  # the threshold is exact for up to so many documents, and off by a millionth of them beyond
STEEPEST = 30.0
SHRINKAGE = 1e-3


def measure(text: str | None) -> list[float]:
    """Measures of one text, each from 0 to about 1."""
    text = text or ""
    share, words = shares(text), text.split()
    n = max(1, len(words))
    letters = share["upper"] + share["lower"] + share["letter"]
    bare = sum(map(len, words)) / n
    lines = [line for line in text.split("\n") if line]
    return [
        min(1.0, 10 * share["symbol"]), min(1.0, 4 * share["mark"]), share["upper"] / max(1e-9, letters), share["digit"],
        min(1.0, 10 * words.count("|") / n), sum(map(eq, words, words[1:])) / n, 1 - len(set(words)) / n,
        1 - len(set(lines)) / max(1, len(lines)), min(1.0, bare / 20), min(1.0, 10 * text.count("!") / max(1, len(text))),
        min(1.0, np.log1p(len(words)) / 10), float(not words),
    ]


@arrow_udf(ArrayType(DoubleType()))
def _measures(texts: pa.Array) -> pa.Array:
    return pa.array([measure(t.as_py()) for t in texts], pa.list_(pa.float64()))


def preferences(rows: DataFrame, counts: dict[float, int]) -> DataFrame:
    """Pairs of a good and a poor document: ``difference`` of their measures, and ``label``, 1 if it is good minus poor.

    Every document of the commoner label meets PARTNERS of the other one, in turn, so all documents are in pairs.
    """
    common, rare = sorted(counts, key=lambda label: (-counts[label], label))
    placed = dense_rank_by(rows.withColumn("key", F.xxhash64("doc_id")), ["key", "doc_id", "measures"], hash_bucket(F.col("key")), ["label"])
    asking = placed.where(F.col("label") == common).select(
        F.col("measures").alias("mine"), F.explode(F.sequence(F.col("rank"), F.col("rank") + PARTNERS - 1)).alias("turn"))
    asked = placed.where(F.col("label") == rare).select(F.col("measures").alias("other"), F.col("rank").alias("partner"))
    pairs = asking.withColumn("partner", F.col("turn") % counts[rare]).join(asked, "partner")
    first = F.pmod(F.xxhash64("turn", "mine"), F.lit(2)) == 0  # half of the pairs the other way round
    difference = F.zip_with("mine", "other", lambda x, y: F.when(first, x - y).otherwise(y - x))
    return pairs.select(array_to_vector(difference).alias("difference"), (first == F.lit(common == 1)).cast("double").alias("label"))


def training_measures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, ``measures`` and ``label`` of the documents to learn from. Texts are measured where they are read and never shuffled."""
    return training_rows(docs.select("doc_id", _measures("text").alias("measures")), labels, "quality", FOLDS, FOLD, column="measures")


def train(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learn from all labelled documents outside the held-out fold.

    Returns a function from a text column to its score: 0 to 1, and 0.5 or more for good
    documents. Without documents of both labels every score is the share of good ones, or 1.
    """
    rows = stored(training_measures(docs, labels), "quality-measures")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        constant = float(next(iter(counts), 1.0))
        return lambda text: F.lit(constant)
    wins = LogisticRegression(featuresCol="difference", labelCol="label", family="binomial", fitIntercept=False, standardization=False, regParam=SHRINKAGE)
    weights = F.lit(wins.fit(stored(preferences(rows, counts), "quality-pairs")).coefficients.toArray().tolist())

    def total(measures: Column) -> Column:
        return F.aggregate(F.zip_with(measures, weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)

    n = sum(counts.values())
    around = [(counts[0.0] - 0.5) / n, (counts[0.0] + 0.5) / n]  # the last score of as many as are poor, and the next
    threshold = sum(rows.agg(F.percentile_approx(total(F.col("measures")), around, RANKS)).first()[0]) / 2

    def score(text: Column) -> Column:
        return 1 / (1 + F.exp(-F.greatest(F.lit(-STEEPEST), F.least(F.lit(STEEPEST), total(_measures(text)) - float(threshold)))))

    return score


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on)."""
    scored = docs.select("doc_id", train(docs, labels)(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out(FOLDS, FOLD).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as poor; learns from the documents ``labelled``. Columns are those of ``docs``."""
    scored = docs.select(F.struct("*").alias("document"), train(labelled, labels)(F.col("text")).alias("score"))
    return scored.where("score >= 0.5").select("document.*")
