"""Learned root-cause classification on MLlib: fit, score, evaluate, select, save and load.

The classifier is an MLlib ``Pipeline`` (label indexer, regex tokenizer, hashed term counts,
IDF, multinomial logistic regression). Features are fitted on the training split only,
scoring is a JVM-side projection, and metrics are grouped aggregates over the confusion
counts, so nothing is collected but the few numbers a report shows.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.text import WORD
from logsift.operators.rules import RuleSet, classify_explicit, classify_rules

TOKEN_PATTERN = rf"{WORD}+|[^\p{{L}}\p{{N}}_\p{{IsWhite_Space}}\x1c-\x1f]"
MIN_PROBABILITY = 1e-15
METADATA_DIR = "metadata"
MODEL_DIR = "pipeline"
MODEL_TYPE = "tfidf_logistic_regression"


@dataclass(frozen=True)
class ClassifierSettings:
    """Settings of one candidate classifier."""

    reg_param: float = 0.01
    elastic_net: float = 0.0
    max_iter: int = 100
    features: int = 1 << 16
    binary: bool = False


@dataclass
class TrainedClassifier:
    model: PipelineModel
    classes: list[str]
    settings: ClassifierSettings
    vocab_size: int  # distinct terms in the training rows


def _tokenizer(text_col: str) -> RegexTokenizer:
    return RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True)


def build_pipeline(settings: ClassifierSettings, text_col: str = "log", label_col: str = "label") -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label_col, outputCol="_label_idx", stringOrderType="alphabetAsc"),
        _tokenizer(text_col),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=settings.features, binary=settings.binary),
        IDF(inputCol="_tf", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label_idx", predictionCol="_pred_idx",
                           probabilityCol="_probability", rawPredictionCol="_raw", family="multinomial",
                           regParam=settings.reg_param, elasticNetParam=settings.elastic_net,
                           maxIter=settings.max_iter),
    ])


def fit_classifier(train: DataFrame, settings: ClassifierSettings = ClassifierSettings(),
                   text_col: str = "log", label_col: str = "label") -> TrainedClassifier:
    """Fit the pipeline on the training rows (text features are fitted on them only).

    Terms are hashed to features, so every term counts and no vocabulary comes to the driver.
    """
    return fit_classifiers(train, [settings], text_col, label_col)[0]


def fit_classifiers(train: DataFrame, candidates: Sequence[ClassifierSettings], text_col: str = "log",
                    label_col: str = "label") -> list[TrainedClassifier]:
    """One classifier for each of the ``candidates``, all fitted on the same rows.

    The texts are split into terms once, and the terms are kept while the candidates are
    fitted: each of them passes over the rows several times.
    """
    terms = _tokenizer(text_col).transform(train).select(label_col, "_tokens").persist()
    vocab_size = terms.select(F.explode("_tokens").alias("term")).agg(F.count_distinct("term")).first()[0]
    trained = []
    for settings in candidates:
        labels, tokenizer, *learners = build_pipeline(settings, text_col, label_col).getStages()
        indexed = labels.fit(terms)
        learned = Pipeline(stages=learners).fit(indexed.transform(terms))
        model = PipelineModel([indexed, tokenizer, *learned.stages])
        trained.append(TrainedClassifier(model, list(indexed.labels), settings, vocab_size))
    terms.unpersist()
    return trained


def score(df: DataFrame, trained: TrainedClassifier, text_col: str = "log") -> DataFrame:
    """Add ``probabilities`` (model classes in order), ``prediction`` (first largest) and ``confidence``."""
    stages = trained.model.stages[1:]
    scored = PipelineModel(stages).transform(df.withColumn("_text_in", F.coalesce(F.col(text_col), F.lit("")))
                                             .withColumnRenamed(text_col, "_text_orig")
                                             .withColumnRenamed("_text_in", text_col))
    probs = vector_to_array("_probability")
    classes = F.array(*[F.lit(c) for c in trained.classes])
    out = scored.withColumn("probabilities", probs)
    index = F.array_position(F.col("probabilities"), F.array_max("probabilities"))
    out = out.withColumn("prediction", F.element_at(classes, index.cast("int"))).withColumn(
        "confidence", F.array_max("probabilities"))
    return (out.drop(text_col, "_tokens", "_tf", "_features", "_raw", "_probability", "_pred_idx")
            .withColumnRenamed("_text_orig", text_col))


def align_to(probabilities: Column, source: list[str], target: list[str]) -> Column:
    """Place probabilities over ``source`` classes into ``target`` order by name, zero-fill, renormalise."""
    picked = [probabilities[source.index(c)] if c in source else F.lit(0.0) for c in target]
    total = picked[0]
    for p in picked[1:]:
        total = total + p
    return F.when(total > 0, F.array(*[p / total for p in picked])).otherwise(F.array(*picked))


# Evaluation


def classification_metrics(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                           group_by: tuple[str, ...] = (), loss: Column | None = None) -> DataFrame:
    """Per group: rows, accuracy, support-weighted precision, recall and F1 (0 for 0/0).

    Rows are first reduced to confusion counts per (group, true, predicted); everything else
    is computed from that small table. With ``loss`` (a per-row column), the mean loss is
    carried through the same aggregate as ``log_loss``.
    """
    g = list(group_by)
    row_loss = loss if loss is not None else F.lit(0.0)
    confusion = df.groupBy(*g, F.col(label_col).alias("t"), F.col(prediction_col).alias("p")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_loss).alias("loss"))
    zero = F.lit(0).cast("long")
    both = confusion.select(*g, F.inline(F.array(
        F.struct(F.col("t").alias("cls"), F.col("n").alias("support"),
                 F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(zero).alias("tp"),
                 zero.alias("predicted"), F.col("loss").alias("loss")),
        F.struct(F.col("p").alias("cls"), zero.alias("support"), zero.alias("tp"),
                 F.col("n").alias("predicted"), F.lit(0.0).alias("loss")),
    )))
    per_class = both.where(F.col("cls").isNotNull()).groupBy(*g, "cls").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"),
        F.sum("loss").alias("loss"))
    true_classes = per_class.where(F.col("support") > 0)
    pr = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    re = F.col("tp") / F.col("support")
    scored = true_classes.select(*g, "support", "tp", "loss", pr.alias("pr"), re.alias("re"))
    f1 = F.when(F.col("pr") + F.col("re") > 0, 2 * F.col("pr") * F.col("re") / (F.col("pr") + F.col("re"))).otherwise(
        F.lit(0.0))
    totals = scored.groupBy(*g).agg(
        F.sum("support").alias("rows"), F.sum("tp").alias("correct"), F.sum("loss").alias("loss"),
        F.sum(F.col("pr") * F.col("support")).alias("wp"), F.sum(F.col("re") * F.col("support")).alias("wr"),
        F.sum(f1 * F.col("support")).alias("wf"))
    rows = F.col("rows")
    cols = [*g, rows.cast("long").alias("rows"), (F.col("correct") / rows).alias("accuracy"),
            (F.col("wp") / rows).alias("precision"), (F.col("wr") / rows).alias("recall"),
            (F.col("wf") / rows).alias("f1")]
    if loss is not None:
        cols.append((F.col("loss") / rows).alias("log_loss"))
    return totals.select(*cols)


def true_class_probability(classes: list[str], label_col: str = "label", probabilities: str = "probabilities") -> Column:
    position = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label_col)).cast("int")
    return F.when(position > 0, F.element_at(F.col(probabilities), position)).otherwise(F.lit(0.0))


def row_log_loss(classes: list[str], label_col: str = "label", probabilities: str = "probabilities") -> Column:
    """-ln(max(p(true class), 1e-15)) for each row."""
    return -F.log(F.greatest(true_class_probability(classes, label_col, probabilities), F.lit(MIN_PROBABILITY)))


def log_loss(df: DataFrame, classes: list[str], label_col: str = "label", probabilities: str = "probabilities") -> DataFrame:
    """One row: rows and the mean of -ln(max(p(true class), 1e-15))."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(row_log_loss(classes, label_col, probabilities)).alias("log_loss"))


def split_quality(scored: DataFrame, classes: list[str], split_col: str = "split") -> DataFrame:
    """Per split: rows, accuracy, weighted F1 and log loss, in one grouped pass."""
    m = classification_metrics(scored, group_by=(split_col,), loss=row_log_loss(classes))
    return m.select(F.col(split_col).alias("split"), "rows", "accuracy", F.col("f1").alias("weighted_f1"), "log_loss")


# Doubtful labels


def contradicted_labels(labelled: DataFrame, fold: Column, folds: int, text_col: str = "log") -> DataFrame:
    """Rows whose ``label`` is not the likeliest class: adds ``suggested`` and ``confidence``, its probability.

    ``fold`` deals the rows into parts 0 to ``folds`` - 1, of which at least two must hold rows. Each part is judged
    by a naive Bayes model of the others, so no row has a say in its own judgement. The model is made of
    counts, which add up to the same in any order: the result does not depend on partitioning.
    """
    texts = labelled.withColumn("_fold", fold)
    words = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=ClassifierSettings.features, binary=True)
    prepared = words.transform(_tokenizer(text_col).transform(texts))
    parts = []
    for part in range(folds):
        others = prepared.where(F.col("_fold") != part)
        classes = StringIndexer(inputCol="label", outputCol="_label_idx", stringOrderType="alphabetAsc").fit(others)
        model = NaiveBayes(featuresCol="_features", labelCol="_label_idx", predictionCol="_pred_idx",
                           probabilityCol="_probability", rawPredictionCol="_raw").fit(classes.transform(others))
        names = F.array(*[F.lit(c) for c in classes.labels])
        judged = model.transform(prepared.where(F.col("_fold") == part)).withColumn("_probability", vector_to_array("_probability"))
        parts.append(judged.withColumn("confidence", F.array_max("_probability")).withColumn(
            "suggested", F.element_at(names, F.array_position("_probability", F.col("confidence")).cast("int"))))
    every = functools.reduce(DataFrame.unionByName, parts)
    return every.where("suggested <> label").select(*labelled.columns, "suggested", "confidence")


# Persistence


def save_classifier(trained: TrainedClassifier, path: str, extra: dict | None = None) -> None:
    """Save the pipeline and a metadata record holding the ordered class list and settings.

    Both go through Spark writers, so ``path`` may be on any shared file system.
    """
    trained.model.write().overwrite().save(f"{path}/{MODEL_DIR}")
    meta = {
        "model_type": MODEL_TYPE,
        "n_classes": len(trained.classes),
        "class_labels": trained.classes,
        "vocab_size": trained.vocab_size,
        "settings": asdict(trained.settings),
    }
    meta.update(extra or {})
    spark = SparkSession.getActiveSession()
    record = spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string")
    record.coalesce(1).write.mode("overwrite").text(f"{path}/{METADATA_DIR}")


def load_classifier(path: str) -> TrainedClassifier | None:
    """Load a saved classifier; None when nothing is saved there. A damaged or half-saved model raises."""
    spark = SparkSession.getActiveSession()
    found = {part: _saved_lines(spark, f"{path}/{part}") for part in (METADATA_DIR, f"{MODEL_DIR}/metadata")}
    if not any(found.values()):
        return None
    if not all(found.values()):
        raise ValueError(f"half a model is saved in {path}")
    meta = json.loads("".join(found[METADATA_DIR]))
    model = PipelineModel.load(f"{path}/{MODEL_DIR}")
    classes = list(meta["class_labels"])
    if classes != list(model.stages[0].labels):
        raise ValueError("saved class list does not match the model")
    return TrainedClassifier(model, classes, ClassifierSettings(**meta.get("settings", {})), meta["vocab_size"])


def _saved_lines(spark: SparkSession, path: str) -> list[str]:
    """Lines of a saved text folder; none when it does not exist."""
    try:
        return [row.value for row in spark.read.text(path).collect()]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise


# Hybrid classification


def score_hybrid(df: DataFrame, rules: RuleSet, trained, text_col: str = "log",
                 stage_dir: str | None = None) -> DataFrame:
    """Rules first; the model sees only the rows no rule matched.

    Rows where the explicit rule classifier answers keep its class and confidence (backend
    'rules'). The others are scored by the model, whose probabilities are re-expressed over
    the rule classes by name and renormalised (backend 'model'). Without a model, every row
    gets the rule classifier with its fallback (backend 'heuristic'). ``trained`` is a
    ``TrainedClassifier`` or any model with ``classes`` and ``score(df, text_col)``, such as
    a caller-supplied ``CustomModel``.

    The answered and the open rows are two branches over the same rule pass. With
    ``stage_dir`` (a fresh folder on shared storage) the rule pass is written there once
    and both branches read it, so every pattern runs once per line; without it each branch
    evaluates the rules.
    """
    if trained is None:
        out = classify_rules(df, rules, text_col)
        return out.withColumn("backend", F.lit("heuristic"))
    explicit = classify_explicit(df, rules, text_col)
    if stage_dir is not None:
        explicit.drop("scores").write.parquet(stage_dir)
        explicit = explicit.sparkSession.read.parquet(stage_dir)
    answered = explicit.where(F.col("prediction").isNotNull()).withColumn("backend", F.lit("rules"))
    open_rows = explicit.where(F.col("prediction").isNull()).drop(
        "scores", "probabilities", "prediction_index", "prediction", "confidence")
    if isinstance(trained, TrainedClassifier):
        modelled = score(open_rows, trained, text_col)
    else:
        modelled = trained.score(open_rows, text_col)
    target = list(rules.classes)
    aligned = modelled.withColumn("probabilities", align_to(F.col("probabilities"), trained.classes, target))
    index = F.array_position(F.col("probabilities"), F.array_max("probabilities")).cast("int")
    classes = F.array(*[F.lit(c) for c in target])
    aligned = (aligned.withColumn("prediction", F.element_at(classes, index))
               .withColumn("confidence", F.array_max("probabilities"))
               .withColumn("backend", F.lit("model")))
    keep = [c for c in df.columns] + ["prediction", "confidence", "probabilities", "backend"]
    return answered.select(*keep).unionByName(aligned.select(*keep))
