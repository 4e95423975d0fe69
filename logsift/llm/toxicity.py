"""Toxicity scores: gradient-boosted trees over a few dense measures, calibrated isotonically.

The measures are how dense insults are (a short built-in list, and words that the labelled
documents show to be used in toxic ones), how close they stand to a second person, and how
much of a text is capitals, punctuation and disguised words.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from logsift.llm.measures import held_out, shares, training_rows
from logsift.llm.storage import stored

# Common insults in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown coward creep degenerate disgusting dumb dumbass fool freak garbage idiot imbecile jerk
loser moron pathetic pig retard scum shit slut stupid trash ugly vermin whore worthless
abschaum arschloch bastard blöd depp dreckig dumm dummkopf idiotin schwachkopf verlierer widerlich wertlos
abruti bouffon connard crétin débile dégueulasse imbécile ordure raclure salope stupide
asqueroso basura escoria estúpido gilipollas idiota imbécil inútil payaso perdedor
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted ustedes".split()
DISGUISES = str.maketrans("013457@$!|", "oleastasil")
WORD = re.compile(r"[^\W_]+(?:[*@$!|]+[^\W_]+)*")
DISGUISED = re.compile(r"\d|[*@$!|]")
NEAR_WORDS = 5
LEARNED_WORDS = 500
LEARNED_SHARE = 0.005
STEM = 5
LEARNED_RATIO = 20
FOLDS, FOLD = 5, 0
CALIBRATION_FOLDS = 4
MAX_TRAINING_ROWS = 20_000


def measure(text: str | None, learned: frozenset[str]) -> list[float]:
    """The dense measures of one text; all zero for an empty or null one."""
    text = text or ""
    words = WORD.findall(text.lower())
    n = max(1, len(words))
    insults = [i for i, w in enumerate(words) if w in _INSULTS or w in learned or w[:STEM] in learned]
    persons = np.array([i for i, w in enumerate(words) if w in _SECOND_PERSON])
    disguised = [w for w in words if DISGUISED.search(w) and not w.isdigit()]
    undone = sum(w.translate(DISGUISES) in _INSULTS or re.sub(r"[\d*@$!|]", "", w) in _INSULTS for w in disguised)
    addressed = 0
    if insults and len(persons):
        at = np.searchsorted(persons, insults)
        after, before = persons[np.minimum(at, len(persons) - 1)], persons[np.maximum(at - 1, 0)]
        addressed = int((np.minimum(abs(after - insults), abs(before - insults)) <= NEAR_WORDS).sum())
    share = shares(text)
    return [np.log1p(len(insults)), len(insults) / n, addressed / n, len(persons) / n, share["upper"],
            share["mark"] + share["symbol"], text.count("!") / max(1, len(text)), len(disguised) / n, np.log1p(undone)]


_INSULTS, _SECOND_PERSON = frozenset(INSULTS), frozenset(SECOND_PERSON)


def _measures(text: Column, learned: frozenset[str]) -> Column:
    @arrow_udf("array<double>")
    def measures(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t.as_py(), learned) for t in texts], pa.list_(pa.float64()))

    return array_to_vector(measures(text))


def learn_insults(rows: DataFrame) -> frozenset[str]:
    """Words, and beginnings of words, of many toxic training documents and far fewer others.

    Near copies would make every word of a toxic text look like an insult, so of documents
    that share their smallest word hashes only one counts.
    """
    plain = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"))
    rows = rows.select("label", plain.alias("plain")).withColumn(
        "copy", F.slice(F.array_sort(F.transform("plain", lambda w: F.xxhash64(w))), 1, 4)).dropDuplicates(["copy"])
    words = F.array_union("plain", F.transform("plain", lambda w: F.substring(w, 1, STEM)))
    size = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    toxic, clean = size[0], size[1] - size[0]
    used = rows.select("label", F.explode(words).alias("word")).where("length(word) > 2").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = (F.col("toxic") / (toxic + 1)) / ((F.col("clean") + 1) / (clean + 1))
    common = used.where((F.col("toxic") >= max(5, LEARNED_SHARE * toxic)) & (ratio >= LEARNED_RATIO))
    return frozenset(r.word for r in common.orderBy(ratio.desc(), "word").limit(LEARNED_WORDS).collect())


def train(docs: DataFrame, labels: DataFrame) -> Callable[[Column | str], Callable[[DataFrame], DataFrame]]:
    """Learn from the labelled documents outside the held-out fold.

    Returns a function that adds ``toxicity`` (0 to 1) to a DataFrame with a ``text`` column.
    Trees learn from three quarters of the training rows and are calibrated on the rest;
    if either part lacks a label, both use all training rows.
    Without documents of both labels every score is the share of toxic ones, or 0.
    """
    rows = stored(training_rows(docs, labels, "toxic", FOLDS, FOLD, MAX_TRAINING_ROWS), "toxicity-labels")
    fitting = F.crc32(F.concat(F.lit("fit"), F.col("doc_id").cast("string")).cast("binary")) % CALIBRATION_FOLDS > 0
    known = {(r[0], r[1]): r[2] for r in rows.groupBy(fitting, "label").count().collect()}
    if len({label for _, label in known}) < 2:
        toxic = sum(n for (_, label), n in known.items() if label) / max(1, sum(known.values()))
        return lambda texts: texts.withColumn("toxicity", F.lit(float(toxic)))
    calibrating = ~fitting
    if len(known) < 4:
        fitting = calibrating = F.lit(True)
    learned = learn_insults(rows.where(fitting))
    measured = stored(rows.select("label", fitting.alias("fitting"), calibrating.alias("calibrating"), _measures(F.col("text"), learned).alias("features")), "toxicity-measures")
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=5).fit(measured.where("fitting"))

    def raw(texts: DataFrame) -> DataFrame:
        scored = trees.transform(texts)
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction", "features")

    steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="toxicity").fit(raw(measured.where("calibrating")))
    return lambda texts: steps.transform(raw(texts.withColumn("features", _measures(F.col("text"), learned)))).drop("raw")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on)."""
    scored = train(docs, labels)(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out(FOLDS, FOLD).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic; learns from the documents ``labelled``. Columns are those of ``docs``."""
    scored = train(labelled, labels)(docs.select(F.struct("*").alias("document"), "text"))
    return scored.where("toxicity < 0.5").select("document.*")
