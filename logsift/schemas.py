"""Declared schemas of the stored tables and of the records the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()
STRINGS = T.ArrayType(S)

HOST_LOGS = T.StructType([
    T.StructField("log_id", L), T.StructField("ingested_at", TS), T.StructField("file_path", S),
    T.StructField("timestamp", S), T.StructField("source", S), T.StructField("log", S),
])
CONTAINER_LINES = T.StructType([
    T.StructField("line_id", L), T.StructField("container", S), T.StructField("ingested_at", TS),
    T.StructField("line", S),
])
CONTAINER_INVENTORY = T.StructType([
    T.StructField("entry_id", L), T.StructField("observed_at", TS), T.StructField("entry", S),
])
LABELLED_LOGS = T.StructType([
    T.StructField("sample_id", L), T.StructField("log", S), T.StructField("label", S),
])
PREDICTION_HISTORY = T.StructType([
    T.StructField("pred_id", L), T.StructField("source", S), T.StructField("event_timestamp", S),
    T.StructField("processed_at", TS), T.StructField("log", S), T.StructField("cleaned_log", S),
    T.StructField("prediction", S), T.StructField("label", S), T.StructField("severity", S),
    T.StructField("priority", S), T.StructField("contact", S),
    T.StructField("recommended_actions", STRINGS), T.StructField("confidence", D),
    T.StructField("probabilities", S), T.StructField("alert_triggered", T.BooleanType()),
    T.StructField("model_backend", S), T.StructField("latency_ms", D),
])
ALERT_HISTORY = T.StructType([
    T.StructField("alert_id", L), T.StructField("timestamp", S), T.StructField("cause", S),
    T.StructField("label", S), T.StructField("confidence", S), T.StructField("confidence_raw", D),
    T.StructField("log", S), T.StructField("severity", S), T.StructField("priority", S),
    T.StructField("contact", S), T.StructField("recommended_actions", STRINGS),
])
CAUSE_CATALOG = T.StructType([
    T.StructField("cause", S), T.StructField("label", S), T.StructField("severity", S),
    T.StructField("priority", S), T.StructField("contact", S), T.StructField("symptoms", STRINGS),
    T.StructField("actions", STRINGS),
])
CAUSE_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()), T.StructField("cause", S),
    T.StructField("class_index", T.IntegerType()), T.StructField("pattern", S),
    T.StructField("weight", D),
])
ALERT_THRESHOLDS = T.StructType([T.StructField("cause", S), T.StructField("threshold", D)])
COUNTER_STATE = T.StructType([
    T.StructField("cause", S), T.StructField("predictions", L), T.StructField("alerts", L),
])

TABLES = {
    "host_logs": HOST_LOGS,
    "container_lines": CONTAINER_LINES,
    "container_inventory": CONTAINER_INVENTORY,
    "labelled_logs": LABELLED_LOGS,
    "prediction_history": PREDICTION_HISTORY,
    "alert_history": ALERT_HISTORY,
    "cause_catalog": CAUSE_CATALOG,
    "cause_rules": CAUSE_RULES,
    "alert_thresholds": ALERT_THRESHOLDS,
    "counter_state": COUNTER_STATE,
}

# The prediction record a monitoring run writes, one per log line.
PREDICTION = T.StructType([
    T.StructField("log_id", L), T.StructField("source", S), T.StructField("event_timestamp", S),
    T.StructField("processed_at", TS), T.StructField("log", S), T.StructField("cleaned_log", S),
    T.StructField("prediction", S), T.StructField("label", S), T.StructField("severity", S),
    T.StructField("priority", S), T.StructField("contact", S),
    T.StructField("recommended_actions", STRINGS), T.StructField("confidence", D),
    T.StructField("alert_triggered", T.BooleanType()), T.StructField("model_backend", S),
    T.StructField("latency_ms", D),
])

# The alert record, one per flagged prediction.
ALERT = T.StructType([
    T.StructField("log_id", L), T.StructField("timestamp", TS), T.StructField("cause", S),
    T.StructField("label", S), T.StructField("confidence", S), T.StructField("confidence_raw", D),
    T.StructField("log", S), T.StructField("severity", S), T.StructField("priority", S),
    T.StructField("contact", S), T.StructField("recommended_actions", STRINGS),
])
