"""The monitoring projection: raw log rows to prediction records, and alert policies.

``process_logs`` is the core of every monitoring job, batch or streaming: clean the text for
display, classify the raw line with the rules, enrich from the catalog and flag alerts. It is
a projection plus one join with a small table, so it does not shuffle the log table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift import schemas
from logsift.functions.formatting import percent_text
from logsift.functions.text import clean_text, text_or_empty
from logsift.operators.catalog import enrich_causes
from logsift.operators import ml
from logsift.operators.rules import RuleSet, classify_rules

ALERT_THRESHOLD = 0.7
NORMAL_CAUSE = "normal_operation"
RULE_BACKEND = "heuristic"
HYBRID_BACKEND = "hybrid"
UNKNOWN_SOURCE = "unknown"
# Per-cause thresholds apply this value to causes they do not list.
DEFAULT_CAUSE_THRESHOLD = 0.8
# Counters treat a missing alert flag as an alert when confidence exceeds this value.
COUNTER_ALERT_THRESHOLD = 0.7


def alert_flag(confidence: Column | str = "confidence", prediction: Column | str = "prediction",
               threshold: float = ALERT_THRESHOLD) -> Column:
    """Monitoring policy: confidence at or above the threshold and not normal operation."""
    conf = F.col(confidence) if isinstance(confidence, str) else confidence
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.coalesce((conf >= F.lit(threshold)) & ~pred.eqNullSafe(F.lit(NORMAL_CAUSE)), F.lit(False))


def normal_source(col: Column | str) -> Column:
    """Null or empty source becomes 'unknown'."""
    src = F.col(col) if isinstance(col, str) else col
    return F.when(src.isNull() | (src == F.lit("")), F.lit(UNKNOWN_SOURCE)).otherwise(src)


def process_logs(logs: DataFrame, rules: RuleSet, catalog: DataFrame, *, id_col: str = "log_id",
                 text_col: str = "log", source_col: str = "source", event_time_col: str = "timestamp",
                 processed_at_col: str = "ingested_at", latency_ms: Column | None = None,
                 threshold: float = ALERT_THRESHOLD, extra_columns: tuple[str, ...] = (),
                 carry: tuple[str, ...] = (), classifier=None, stage_dir: str | None = None) -> DataFrame:
    """One prediction record per input row (re-delivered rows are kept).

    ``latency_ms`` is caller-supplied (null by default): per-row wall-clock timing has no
    meaning inside a vectorised task, so batch timings come from query metrics instead.
    ``extra_columns`` keeps further classification columns (such as ``probabilities``) and
    ``carry`` passes input columns through unchanged. With a ``classifier`` (see
    ``ml.score_hybrid``, also for ``stage_dir``) it decides where no rule matches.
    """
    base = logs.select(
        F.col(id_col).alias("log_id"),
        normal_source(source_col).alias("source"),
        F.col(event_time_col).cast("string").alias("event_timestamp"),
        F.col(processed_at_col).alias("processed_at"),
        text_or_empty(text_col).alias("log"),
        *carry,
    )
    scored = classify_rules(base, rules, "log") if classifier is None else ml.score_hybrid(base, rules, classifier, "log", stage_dir)
    classified = scored.withColumn("cleaned_log", clean_text("log"))
    enriched = enrich_causes(classified, catalog, "prediction")
    return enriched.select(
        "log_id", "source", "event_timestamp", "processed_at", "log", "cleaned_log", "prediction",
        "label", "severity", "priority", "contact",
        F.col("actions").alias("recommended_actions"),
        "confidence",
        alert_flag("confidence", "prediction", threshold).alias("alert_triggered"),
        F.lit(RULE_BACKEND if classifier is None else HYBRID_BACKEND).alias("model_backend"),
        (latency_ms if latency_ms is not None else F.lit(None)).cast("double").alias("latency_ms"),
        *extra_columns,
        *carry,
    )


def name_probabilities(predictions: DataFrame, rules: RuleSet) -> DataFrame:
    """Turn ``probabilities``, an array in the order of the rules' classes, into a map by class."""
    return predictions.withColumn("probabilities", F.map_from_arrays(F.array(*map(F.lit, rules.classes)), "probabilities"))


def build_alerts(predictions: DataFrame) -> DataFrame:
    """One alert record per flagged prediction; repeated lines give repeated alerts."""
    return predictions.where(F.col("alert_triggered")).select(
        "log_id",
        F.col("processed_at").alias("timestamp"),
        F.col("prediction").alias("cause"),
        "label",
        percent_text("confidence").alias("confidence"),
        F.col("confidence").alias("confidence_raw"),
        "log", "severity", "priority", "contact", "recommended_actions",
    )


def with_cause_threshold(df: DataFrame, thresholds: DataFrame, cause_col: str = "prediction",
                         out_col: str = "threshold") -> DataFrame:
    """Attach the per-cause alert threshold (default 0.8 for unlisted causes)."""
    t = thresholds.select(F.col("cause").alias("_thr_cause"), F.col("threshold").alias("_thr"))
    joined = df.join(t, F.col(cause_col) == F.col("_thr_cause"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_thr"), F.lit(DEFAULT_CAUSE_THRESHOLD))).drop("_thr_cause", "_thr")


def threshold_flag(confidence: str = "confidence", threshold: str = "threshold") -> Column:
    """Per-cause policy: confidence at or above the cause's threshold; normal causes included."""
    return F.coalesce(F.col(confidence) >= F.col(threshold), F.lit(False))


def counter_alert_flag(alert_col: str = "alert_triggered", confidence: str = "confidence") -> Column:
    """Counter policy: the stored flag, or confidence strictly above 0.7 when the flag is missing."""
    return F.coalesce(F.col(alert_col), F.col(confidence) > F.lit(COUNTER_ALERT_THRESHOLD), F.lit(False))


PREDICTION_COLUMNS = [f.name for f in schemas.PREDICTION.fields]
