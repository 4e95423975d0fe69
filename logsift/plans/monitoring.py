"""Monitoring jobs over the stored host logs: classification views, the batch run and its reports.

Each function takes a Spark session and the folder holding the stored tables, and returns a
DataFrame; nothing is collected. Jobs that persist output write below the shared checkpoint
folder (see ``logsift.session``) and read their result back from what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift import schemas
from logsift.functions.formatting import percent_text, utc_date
from logsift.functions.text import clean_text, text_or_empty, tokens
from logsift.operators import reports
from logsift.plans import sql_parts as sql
from logsift.operators.monitoring import PREDICTION_COLUMNS, build_alerts as alerts_of, process_logs
from logsift.operators.rules import (
    RuleSet, classify_explicit as explicit_of, classify_rules as rules_of, probability_map,
    rule_hit_counts as hits_of, score_rules as scores_of, top_k_classes,
)
from logsift.session import work_dir
from logsift.sources.tables import read_table, spread


def load_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    return RuleSet.from_table(read_table(spark, data_dir, "cause_rules"))


def host_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host log table, spread over all cores for the regex work that follows."""
    return spread(read_table(spark, data_dir, "host_logs"))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction records of every host log line (not persisted)."""
    return process_logs(host_logs(spark, data_dir), load_rules(spark, data_dir),
                        read_table(spark, data_dir, "cause_catalog"))


# Text views


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_logs(spark, data_dir).select("log_id", clean_text("log").alias("cleaned"))


def tokenize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_logs(spark, data_dir).select("log_id", tokens("log").alias("tokens"))


def first_logs(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` host log rows in arrival (log_id) order; 0 means all rows.

    Ordering and limiting plan as a top-n: each task keeps its own n smallest rows and one
    task merges them, so nothing but n rows per task is ever shuffled.
    """
    logs = read_table(spark, data_dir, "host_logs").select("log_id", "timestamp", "source", "log")
    return logs.orderBy("log_id").limit(n) if n else logs


# Rule classification views


def score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = host_logs(spark, data_dir).select("log_id", "log")
    return scores_of(logs, load_rules(spark, data_dir)).select("log_id", "scores")


def classify_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = host_logs(spark, data_dir).select("log_id", "log")
    return rules_of(logs, load_rules(spark, data_dir)).select("log_id", "prediction", "confidence", "probabilities")


def classify_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = host_logs(spark, data_dir).select("log_id", "log")
    return explicit_of(logs, load_rules(spark, data_dir)).select("log_id", "prediction", "confidence", "probabilities")


def predict_logs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Inference records: class, confidence, class-to-probability map and a confidence flag."""
    rules = load_rules(spark, data_dir)
    logs = host_logs(spark, data_dir).select("log_id", text_or_empty("log").alias("text"))
    out = rules_of(logs, rules, "text")
    return out.select(
        "log_id", "text", F.col("prediction").alias("predicted_class"), "confidence",
        probability_map(rules).alias("probabilities"),
        (F.col("confidence") >= F.lit(threshold)).alias("is_confident"),
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class with its probability beside the chosen class, one row per (line, class)."""
    rules = load_rules(spark, data_dir)
    logs = host_logs(spark, data_dir).select("log_id", "log")
    out = rules_of(logs, rules)
    classes = F.array(*[F.lit(c) for c in rules.classes])
    pairs = F.arrays_zip(classes.alias("cls"), F.col("probabilities").alias("probability"))
    return out.select(
        "log_id", F.col("prediction").alias("predicted_class"), "confidence", F.inline(pairs),
        F.lit(False).alias("has_attention_weights"),
    )


def top_k_causes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    rules = load_rules(spark, data_dir)
    logs = host_logs(spark, data_dir).select("log_id", "log")
    return top_k_classes(rules_of(logs, rules), rules, k)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = host_logs(spark, data_dir).select("log")
    return hits_of(logs, load_rules(spark, data_dir))


def unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned texts no rule matches, with line counts, first line and distinct sources."""
    logs = host_logs(spark, data_dir).select("log_id", "source", "log")
    abstained = explicit_of(logs, load_rules(spark, data_dir)).where(F.col("prediction").isNull())
    return abstained.groupBy(clean_text("log").alias("cleaned")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("log_id").alias("first_log_id"),
        F.count_distinct("source").alias("sources"),
    )


# The monitoring run and its views


def build_alerts(spark: SparkSession, data_dir: str, alert_table: str | None = None) -> DataFrame:
    """Alert records of every flagged host log line, appended to ``alert_table``.

    The table defaults to a fresh folder for this run; returns the table as written.
    """
    alert_table = alert_table or os.path.join(work_dir(spark, "build_alerts"), "alerts")
    alerts_of(predictions(spark, data_dir)).write.mode("append").parquet(alert_table)
    return spark.read.schema(schemas.ALERT).parquet(alert_table)


def prediction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions as an API returns them: percent confidence, raw confidence, all probabilities."""
    rules = load_rules(spark, data_dir)
    preds = process_logs(host_logs(spark, data_dir), rules, read_table(spark, data_dir, "cause_catalog"),
                         extra_columns=("probabilities",))
    return preds.select(
        "log_id", "source", "prediction", "label",
        percent_text("confidence").alias("confidence"),
        F.col("confidence").alias("confidence_raw"),
        "severity", "priority", "contact", "recommended_actions", "alert_triggered",
        probability_map(rules).alias("all_probabilities"), F.col("model_backend").alias("backend"),
    )


def alerting_causes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerting_causes_report(predictions(spark, data_dir))


def alerts_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_per_source(predictions(spark, data_dir))


RUN_SUMMARY_SCHEMA = ("processed_logs long, alerts_triggered long, backend string, "
                      "prediction_distribution map<string,long>, total_predictions long, total_alerts long")


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector re-deliveries per host: rows that repeat an earlier row's line exactly.

    Monitoring keeps re-delivered rows (each gets its own prediction and possibly its own
    alert), so this report sizes the duplicate alerting per host.
    """
    logs = read_table(spark, data_dir, "host_logs").select("source", "timestamp", "log", "file_path")
    return reports.redelivered_lines(logs)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ingested more than an hour after their event time, per host and event day."""
    logs = read_table(spark, data_dir, "host_logs").select("source", "timestamp", "ingested_at")
    return reports.late_arrivals(logs)


def run_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary of a monitoring run over the host logs, written as a replaced JSON snapshot."""
    path = os.path.join(out_dir or work_dir(spark, "run_summary"), "run_summary")
    summary = reports.run_summary(predictions(spark, data_dir), read_table(spark, data_dir, "counter_state"),
                                  "heuristic")
    summary.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(RUN_SUMMARY_SCHEMA).json(path)


def write_monitoring_run(preds: DataFrame, counters: DataFrame, out_dir: str, backend: str = "heuristic") -> dict:
    """Persist one monitoring run; a re-run into the same folder replaces its output.

    Predictions are written first, partitioned by processing day, and alerts, counters and
    the summary are derived from the written predictions, so the rule patterns run once.
    Returns the paths written.
    """
    spark = preds.sparkSession
    paths = {name: os.path.join(out_dir, name) for name in ("predictions", "alerts", "counters", "run_summary")}
    (preds.withColumn("processed_day", utc_date("processed_at")).hint("rebalance", "processed_day")
     .write.mode("overwrite").partitionBy("processed_day").parquet(paths["predictions"]))
    stored = T.StructType(schemas.PREDICTION.fields + [T.StructField("processed_day", T.DateType())])
    written = spark.read.schema(stored).parquet(paths["predictions"])  # extra columns stay in the files
    written = written.select(*PREDICTION_COLUMNS)
    alerts_of(written).write.mode("overwrite").parquet(paths["alerts"])
    stats = reports.prediction_stats(
        written.select("prediction", "alert_triggered", "confidence"), counters)
    stats.coalesce(1).write.mode("overwrite").parquet(paths["counters"])
    (reports.run_summary(written, counters, backend).coalesce(1)
     .write.mode("overwrite").option("ignoreNullFields", "false").json(paths["run_summary"]))
    return paths


def monitor_host_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch monitoring run: classify, enrich and flag every host log line, then persist
    predictions, alerts, cumulative counters and a run summary; returns the written predictions."""
    out_dir = out_dir or work_dir(spark, "monitor_host_logs")
    paths = write_monitoring_run(predictions(spark, data_dir), read_table(spark, data_dir, "counter_state"), out_dir)
    return spark.read.parquet(paths["predictions"]).select(*PREDICTION_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names). Tests compute the
# same results this second way and compare.

_HOST_TEXTS = "SELECT log_id AS id, log AS text FROM host_logs"

FIRST_LOGS_SQL = "SELECT log_id, timestamp, source, log FROM host_logs ORDER BY log_id LIMIT 1000"

CLEAN_LOGS_SQL = f"SELECT log_id, {sql.clean_sql('log')} AS cleaned FROM host_logs"

TOKENIZE_LOGS_SQL = f"SELECT log_id, {sql.tokens_sql('log')} AS tokens FROM host_logs"

SCORE_RULES_SQL = f"""WITH {sql.rule_grid_ctes(_HOST_TEXTS)}
SELECT id AS log_id, scores FROM decided"""

CLASSIFY_RULES_SQL = f"""WITH {sql.rule_grid_ctes(_HOST_TEXTS)}
SELECT id AS log_id, prediction, confidence, probabilities FROM decided"""

CLASSIFY_EXPLICIT_SQL = f"""WITH {sql.rule_grid_ctes(_HOST_TEXTS)},
explicit AS (
  SELECT id, max(s) AS top, list(s / total ORDER BY class_index) AS probabilities,
    first(cause ORDER BY s DESC, class_index) AS best,
    max(s / total) AS best_p
  FROM (SELECT *, sum(s) OVER (PARTITION BY id) AS total FROM grid) GROUP BY id)
SELECT id AS log_id, CASE WHEN top >= 0.55 THEN best END AS prediction,
  CASE WHEN top >= 0.55 THEN best_p END AS confidence, probabilities
FROM explicit"""

PREDICT_LOGS_SQL = f"""WITH {sql.rule_grid_ctes(_HOST_TEXTS)}
SELECT h.log_id, coalesce(h.log, '') AS text, d.prediction AS predicted_class, d.confidence,
  map_from_entries(list_zip(d.class_names, d.probabilities)) AS probabilities,
  d.confidence >= 0.5 AS is_confident
FROM host_logs h JOIN decided d ON d.id = h.log_id"""

EXPLAIN_PREDICTIONS_SQL = f"""WITH {sql.rule_grid_ctes(_HOST_TEXTS)}
SELECT p.id AS log_id, d.prediction AS predicted_class, d.confidence, p.cause AS cls, p.p AS probability,
  false AS has_attention_weights
FROM probs p JOIN decided d USING (id)"""

TOP_K_CAUSES_SQL = f"""WITH {sql.rule_grid_ctes(_HOST_TEXTS)},
ranked AS (SELECT id, cause, p, row_number() OVER (PARTITION BY id ORDER BY p DESC, class_index DESC) AS rank
           FROM probs)
SELECT id AS log_id, rank::INTEGER AS rank, cause AS cls, p AS probability FROM ranked WHERE rank <= 3"""

RULE_HIT_COUNTS_SQL = f"""WITH {sql.rule_grid_ctes(_HOST_TEXTS)}
SELECT r.rule_id::INTEGER AS rule_id, r.cause, count(m.id)::BIGINT AS lines,
  count(m.id) FILTER (WHERE d.prediction = m.cause AND g.s = m.weight)::BIGINT AS decisive
FROM cause_rules r
LEFT JOIN matches m ON m.rule_id = r.rule_id
LEFT JOIN decided d ON d.id = m.id
LEFT JOIN grid g ON g.id = m.id AND g.class_index = m.class_index
GROUP BY r.rule_id, r.cause"""

UNMATCHED_LINES_SQL = f"""WITH {sql.rule_grid_ctes(_HOST_TEXTS)},
abstained AS (SELECT id FROM grid GROUP BY id HAVING max(s) < 0.55)
SELECT {sql.clean_sql('h.log')} AS cleaned, count(*)::BIGINT AS lines, min(h.log_id) AS first_log_id,
  count(DISTINCT h.source)::BIGINT AS sources
FROM host_logs h JOIN abstained a ON a.id = h.log_id
GROUP BY 1"""

MONITOR_HOST_LOGS_SQL = f"""WITH {sql.rule_grid_ctes(_HOST_TEXTS)}
SELECT h.log_id, CASE WHEN h.source IS NULL OR h.source = '' THEN 'unknown' ELSE h.source END AS source,
  h.timestamp AS event_timestamp, h.ingested_at AS processed_at, coalesce(h.log, '') AS log,
  {sql.clean_sql('h.log')} AS cleaned_log, d.prediction, c.label, c.severity, c.priority, c.contact,
  c.actions AS recommended_actions, d.confidence,
  d.confidence >= 0.7 AND d.prediction <> 'normal_operation' AS alert_triggered,
  'heuristic' AS model_backend, NULL::DOUBLE AS latency_ms
FROM host_logs h JOIN decided d ON d.id = h.log_id LEFT JOIN cause_catalog c ON c.cause = d.prediction"""

BUILD_ALERTS_SQL = f"""WITH m AS ({MONITOR_HOST_LOGS_SQL})
SELECT log_id, processed_at AS timestamp, prediction AS cause, label, {sql.percent_sql('confidence')} AS confidence,
  confidence AS confidence_raw, log, severity, priority, contact, recommended_actions
FROM m WHERE alert_triggered"""

PREDICTION_RESPONSES_SQL = f"""WITH m AS ({MONITOR_HOST_LOGS_SQL.replace('SELECT h.log_id,', 'SELECT d.class_names, d.probabilities, h.log_id,', 1)})
SELECT log_id, source, prediction, label, {sql.percent_sql('confidence')} AS confidence,
  confidence AS confidence_raw, severity, priority, contact, recommended_actions, alert_triggered,
  map_from_entries(list_zip(class_names, probabilities)) AS all_probabilities, model_backend AS backend
FROM m"""

ALERTING_CAUSES_REPORT_SQL = f"""WITH m AS ({MONITOR_HOST_LOGS_SQL})
SELECT prediction, severity, contact, count(*)::BIGINT AS logs,
  count(*) FILTER (WHERE alert_triggered)::BIGINT AS alerts, avg(confidence) AS mean_confidence
FROM m GROUP BY prediction, severity, contact"""

ALERTS_PER_SOURCE_SQL = f"""WITH m AS ({MONITOR_HOST_LOGS_SQL})
SELECT source, prediction, count(*)::BIGINT AS alerts, min(processed_at) AS first_at, max(processed_at) AS last_at
FROM m WHERE alert_triggered GROUP BY source, prediction"""

REDELIVERED_LINES_SQL = """SELECT CASE WHEN source IS NULL OR source = '' THEN 'unknown' ELSE source END AS source,
  sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_lines, sum(n - 1)::BIGINT AS redelivered
FROM (SELECT source, timestamp, log, file_path, count(*) AS n FROM host_logs GROUP BY source, timestamp, log, file_path)
GROUP BY 1"""

LATE_ARRIVALS_SQL = f"""WITH t AS (
  SELECT CASE WHEN source IS NULL OR source = '' THEN 'unknown' ELSE source END AS source, ingested_at,
    {sql.event_time_sql('timestamp')} AS event_time
  FROM host_logs)
SELECT source, CAST(event_time AS DATE) AS event_day, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0 > 3600)::BIGINT AS late,
  max((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0) AS max_delay_s
FROM t WHERE event_time IS NOT NULL GROUP BY 1, 2"""

RUN_SUMMARY_SQL = f"""WITH m AS ({MONITOR_HOST_LOGS_SQL}),
run AS (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE alert_triggered)::BIGINT AS a FROM m),
dist AS (SELECT map_from_entries(list(struct_pack(k := prediction, v := c) ORDER BY prediction)) AS d
         FROM (SELECT prediction, count(*)::BIGINT AS c FROM m GROUP BY prediction)),
carried AS (SELECT coalesce(sum(predictions), 0)::BIGINT AS n, coalesce(sum(alerts), 0)::BIGINT AS a FROM counter_state)
SELECT run.n AS processed_logs, run.a AS alerts_triggered, 'heuristic' AS backend, dist.d AS prediction_distribution,
  (run.n + carried.n)::BIGINT AS total_predictions, (run.a + carried.a)::BIGINT AS total_alerts
FROM run, dist, carried"""
