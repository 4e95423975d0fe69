"""Jobs over the history a running service has already written: predictions and alerts.

Dashboards, consumer views and alert policies read these tables. All are projections,
grouped aggregates, broadcast joins with small reference tables or top-n queries.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.formatting import parse_event_time, percent_text
from logsift.operators import latency, reports
from logsift.operators.catalog import enrich_causes as enrich_of, severity_of
from logsift.operators.monitoring import alert_flag, process_logs, threshold_flag, with_cause_threshold
from logsift.plans import sql_parts as sql
from logsift.plans.monitoring import load_rules
from logsift.session import work_dir
from logsift.sources.tables import read_table, spread

PROBABILITIES_TYPE = "map<string,double>"
WEBHOOK_SIREN = "\U0001F6A8"
LOG_EXCERPT_CHARS = 100
METRIC_NAME = "log_anomaly_count"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_history")


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_history")


def latency_quantiles(spark: SparkSession, data_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None,
                      store: str | None = None) -> DataFrame:
    """Typical and slow latencies (p50, p95, p99) per day and over the whole range of days, both ends included.

    Days that the folder ``store`` lacks are summarised there first; without one, a new store is made.
    """
    store = store or work_dir(spark, "latency_quantiles")
    latency.add_days(spark, history(spark, data_dir), store)
    return latency.latency_quantiles(spark, store, first_day, last_day)


def flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions the monitoring policy turns into alerts."""
    return history(spark, data_dir).select("pred_id", alert_flag("confidence", "prediction").alias("alert"))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions at or above their cause's threshold, with catalog severity."""
    h = history(spark, data_dir).select("pred_id", "processed_at", "prediction", "confidence", "log")
    kept = with_cause_threshold(h, read_table(spark, data_dir, "alert_thresholds"), "prediction").where(
        threshold_flag("confidence", "threshold"))
    with_sev = severity_of(kept, read_table(spark, data_dir, "cause_catalog"), "prediction")
    return with_sev.select("pred_id", F.col("processed_at").alias("timestamp"), F.col("prediction").alias("cause"),
                           "confidence", "log", "severity")


def threshold_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.threshold_alert_counts(history(spark, data_dir).select("prediction", "confidence"),
                                          read_table(spark, data_dir, "alert_thresholds"))


def enrich_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog details of each stored alert's cause, with defaults for unknown causes."""
    alerts = alert_history(spark, data_dir).select("alert_id", "cause")
    out = enrich_of(alerts, read_table(spark, data_dir, "cause_catalog"), "cause")
    return out.select("alert_id", "cause", "label", "severity", "priority", "contact", "symptoms", "actions")


def alert_payloads(spark: SparkSession, data_dir: str, sender=None) -> DataFrame:
    """One chat-webhook JSON body per stored alert (an outbox table).

    With ``sender`` (a function taking one JSON body), every payload is also delivered from
    the executors, partition by partition; a retried task sends its payloads again, so
    delivery is at least once.
    """
    outbox = payloads_of(alert_history(spark, data_dir))
    if sender is not None:
        deliver_payloads(outbox, sender)
    return outbox


def deliver_payloads(outbox: DataFrame, sender) -> None:
    """Send every payload with ``sender`` from the executors (at least once)."""
    def send_partition(rows):
        for row in rows:
            sender(row["payload"])

    outbox.select("payload").foreachPartition(send_partition)


def payloads_of(a: DataFrame) -> DataFrame:
    """Webhook bodies: siren, severity and cause as text; confidence and a log excerpt as fields."""
    severity = F.coalesce(F.col("severity"), F.lit("None"))
    body = F.struct(
        F.concat(F.lit(WEBHOOK_SIREN + " "), severity, F.lit(" - "), F.col("cause")).alias("text"),
        F.array(F.struct(
            F.when(F.col("severity") == F.lit("CRITICAL"), F.lit("danger")).otherwise(F.lit("warning")).alias("color"),
            F.array(
                F.struct(F.lit("Confiance").alias("title"), percent_text("confidence_raw").alias("value"),
                         F.lit(True).alias("short")),
                F.struct(F.lit("Log").alias("title"), F.substring(F.col("log"), 1, LOG_EXCERPT_CHARS)
                         .alias("value"), F.lit(False).alias("short")),
            ).alias("fields"),
        )).alias("attachments"),
    )
    return a.select("alert_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))


def metric_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One exposition-format counter line per stored prediction, also written as a text file."""
    h = history(spark, data_dir)
    lines = h.select("pred_id", F.concat(F.lit(METRIC_NAME + '{cause="'), F.col("prediction"), F.lit('"} 1'))
                     .alias("line"))
    path = os.path.join(out_dir or work_dir(spark, "metric_lines"), "metrics")
    lines.select("line").write.mode("overwrite").text(path)
    return lines


def load_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with event times and probabilities parsed leniently."""
    h = history(spark, data_dir)
    return h.select(
        "pred_id", "source", parse_event_time("event_timestamp").alias("event_time"), "processed_at", "log",
        "prediction", "severity", "confidence",
        F.from_json("probabilities", PROBABILITIES_TYPE).alias("probabilities"),
        "alert_triggered", "model_backend", "latency_ms",
    )


def align_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored probabilities re-expressed over the carried-over counters' class list.

    Missing classes are zero, unknown ones are ignored, and the vector is renormalised. The
    class list is one row that every prediction is joined with.
    """
    names = read_table(spark, data_dir, "counter_state").agg(F.array_sort(F.collect_set("cause")).alias("names"))
    h = history(spark, data_dir).select("pred_id", F.from_json("probabilities", PROBABILITIES_TYPE).alias("p"))
    picked = F.transform("names", lambda name: F.coalesce(F.try_element_at("p", name), F.lit(0.0)))
    total = F.aggregate(F.col("picked"), F.lit(0.0), lambda acc, x: acc + x)
    aligned = F.when(total > 0, F.transform(F.col("picked"), lambda x: x / total)).otherwise(F.col("picked"))
    out = h.join(F.broadcast(names)).withColumn("picked", picked).withColumn("aligned", aligned)
    return out.select("pred_id", "aligned", F.get("names", F.array_position("aligned", F.array_max("aligned")).cast("int") - 1).alias("prediction"))


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prediction_stats(history(spark, data_dir).select("prediction", "alert_triggered", "confidence"),
                                    read_table(spark, data_dir, "counter_state"))


def monitoring_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monitoring_kpis(history(spark, data_dir), alert_history(spark, data_dir))


def cause_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cause_distribution(history(spark, data_dir))


def activity_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_per_second(history(spark, data_dir))


def confidence_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.confidence_series(history(spark, data_dir))


def format_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.format_for_display(history(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_predictions(history(spark, data_dir))


def latest_explanations(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The newest stored predictions with what explains them: cleaned text, actions and contact."""
    return reports.latest_explanations(history(spark, data_dir), n)


def reclassify_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify all stored predictions again with the present rules and show what changes.

    Writes complete records (with catalog details of the new causes) to a table of their
    own, ``reclassified``; the stored history stays as it is.
    """
    path = os.path.join(out_dir or work_dir(spark, "reclassify_history"), "reclassified")
    old = history(spark, data_dir).withColumnsRenamed({"prediction": "old_prediction", "alert_triggered": "old_alert"})
    new = process_logs(spread(old), load_rules(spark, data_dir), read_table(spark, data_dir, "cause_catalog"), id_col="pred_id",
                       event_time_col="event_timestamp", processed_at_col="processed_at", carry=("old_prediction", "old_alert"))
    was, now = F.coalesce("old_alert", F.lit(False)), F.col("alert_triggered")
    change = (F.when(now & ~was, "raised").when(was & ~now, "dropped")
              .when(~F.col("old_prediction").eqNullSafe(F.col("prediction")), "relabelled").otherwise("same"))
    new.withColumnRenamed("log_id", "pred_id").withColumn("change", change).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "pred_id", "old_prediction", F.col("prediction").alias("new_prediction"), F.col("confidence").alias("new_confidence"),
        "old_alert", F.col("alert_triggered").alias("new_alert"), "change")


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_alerts(alert_history(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views under their names). Tests compute the
# same results this second way and compare.

FLAG_ALERTS_SQL = """SELECT pred_id,
  coalesce(confidence >= 0.7 AND prediction IS DISTINCT FROM 'normal_operation', false) AS alert
FROM prediction_history"""

_THRESHOLDED = """SELECT h.*, coalesce(t.threshold, 0.8) AS threshold
FROM prediction_history h LEFT JOIN alert_thresholds t ON t.cause = h.prediction"""

THRESHOLD_ALERTS_SQL = f"""SELECT h.pred_id, h.processed_at AS timestamp, h.prediction AS cause, h.confidence, h.log,
  coalesce(c.severity, 'LOW') AS severity
FROM ({_THRESHOLDED}) h LEFT JOIN cause_catalog c ON c.cause = h.prediction
WHERE h.confidence >= h.threshold"""

THRESHOLD_ALERT_COUNTS_SQL = f"""WITH f AS (
  SELECT prediction,
    coalesce(confidence >= 0.7 AND prediction IS DISTINCT FROM 'normal_operation', false) AS m,
    coalesce(confidence >= threshold, false) AS t
  FROM ({_THRESHOLDED}))
SELECT prediction, count(*)::BIGINT AS rows, count(*) FILTER (WHERE m)::BIGINT AS monitoring_alerts,
  count(*) FILTER (WHERE t)::BIGINT AS threshold_alerts, count(*) FILTER (WHERE m AND t)::BIGINT AS both
FROM f GROUP BY prediction"""

_TITLE = r"""array_to_string(list_transform(regexp_extract_all(replace(a.cause, '_', ' '), '(\pL+|[^\pL]+)'),
    lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')"""

ENRICH_CAUSES_SQL = f"""SELECT a.alert_id, a.cause,
  CASE WHEN c.cause IS NULL THEN {_TITLE} ELSE c.label END AS label,
  coalesce(c.severity, 'LOW') AS severity, coalesce(c.priority, 'LOW') AS priority,
  coalesce(c.contact, 'Operations Team') AS contact,
  CASE WHEN c.cause IS NULL THEN []::VARCHAR[] ELSE c.symptoms END AS symptoms,
  CASE WHEN c.cause IS NULL THEN ['Investigate manually'] ELSE c.actions END AS actions
FROM alert_history a LEFT JOIN cause_catalog c ON c.cause = a.cause"""

ALERT_PAYLOADS_SQL = f"""SELECT alert_id, json_object(
  'text', chr(128680) || ' ' || coalesce(severity, 'None') || ' - ' || cause,
  'attachments', [json_object(
     'color', CASE WHEN severity = 'CRITICAL' THEN 'danger' ELSE 'warning' END,
     'fields', [json_object('title', 'Confiance', 'value', {sql.percent_sql('confidence_raw')}, 'short', true),
                json_object('title', 'Log', 'value', left(log, 100), 'short', false)])])::VARCHAR AS payload
FROM alert_history"""

METRIC_LINES_SQL = """SELECT pred_id, 'log_anomaly_count{cause="' || prediction || '"} 1' AS line
FROM prediction_history"""

_PROBABILITY_MAP = ("CASE WHEN json_valid(probabilities) THEN "
                    "try_cast(probabilities::JSON AS MAP(VARCHAR, DOUBLE)) END")

LOAD_PREDICTION_HISTORY_SQL = f"""SELECT pred_id, source, {sql.event_time_sql('event_timestamp')} AS event_time,
  processed_at, log, prediction, severity, confidence, {_PROBABILITY_MAP} AS probabilities,
  alert_triggered, model_backend, latency_ms
FROM prediction_history"""

ALIGN_PROBABILITIES_SQL = f"""WITH t AS (SELECT cause, row_number() OVER (ORDER BY cause) AS i FROM counter_state),
p AS (SELECT pred_id, {_PROBABILITY_MAP} AS m FROM prediction_history),
g AS (SELECT p.pred_id, t.i, t.cause, coalesce(map_extract_value(p.m, t.cause), 0.0)::DOUBLE AS v
      FROM p CROSS JOIN t),
n AS (SELECT pred_id, i, cause, CASE WHEN tot > 0 THEN v / tot ELSE v END AS a
      FROM (SELECT *, sum(v) OVER (PARTITION BY pred_id) AS tot FROM g))
SELECT pred_id, list(a ORDER BY i) AS aligned, first(cause ORDER BY a DESC, i) AS prediction
FROM n GROUP BY pred_id"""

PREDICTION_STATS_SQL = """WITH fresh AS (
  SELECT prediction AS cause, count(*) AS predictions,
    count(*) FILTER (WHERE coalesce(alert_triggered, confidence > 0.7, false)) AS alerts
  FROM prediction_history GROUP BY prediction),
u AS (SELECT * FROM fresh UNION ALL SELECT cause, predictions, alerts FROM counter_state)
SELECT cause, sum(predictions)::BIGINT AS predictions, sum(alerts)::BIGINT AS alerts FROM u GROUP BY cause"""

MONITORING_KPIS_SQL = """WITH p AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE confidence >= 0.7) AS conf, avg(latency_ms) AS lat,
    max(processed_at) AS last
  FROM prediction_history),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE coalesce(contains(severity, 'CRITICAL'), false)) AS crit
      FROM alert_history)
SELECT p.n::BIGINT AS logs_analysed, a.crit::BIGINT AS critical_alerts,
  a.n::DOUBLE / greatest(p.n, 1) * 100.0 AS alert_rate,
  CASE WHEN p.n > 0 THEN p.conf::DOUBLE / p.n * 100.0 ELSE 0.0 END AS confident_rate,
  p.lat AS mean_latency_ms, p.last AS last_analysis
FROM p, a"""

CAUSE_DISTRIBUTION_SQL = """SELECT prediction, count(*)::BIGINT AS count FROM prediction_history
GROUP BY prediction ORDER BY count DESC, prediction"""

ACTIVITY_PER_SECOND_SQL = """SELECT second, count FROM (
  SELECT date_trunc('second', processed_at) AS second, count(*)::BIGINT AS count
  FROM prediction_history GROUP BY 1 ORDER BY 1 DESC LIMIT 30)
ORDER BY second"""

CONFIDENCE_SERIES_SQL = """SELECT pred_id, processed_at, confidence FROM (
  SELECT * FROM prediction_history ORDER BY processed_at DESC, pred_id DESC LIMIT 50)
ORDER BY processed_at, pred_id"""

FORMAT_FOR_DISPLAY_SQL = f"""SELECT pred_id, {sql.percent_sql('confidence')} AS confidence_pct,
  array_to_string(recommended_actions, ' | ') AS actions_text
FROM prediction_history"""

LATEST_PREDICTIONS_SQL = f"""SELECT rank::INTEGER AS rank, pred_id, processed_at, source, prediction, severity,
  {sql.percent_sql('confidence')} AS confidence_pct, array_to_string(recommended_actions, ' | ') AS actions, log
FROM (SELECT *, row_number() OVER (ORDER BY processed_at DESC, pred_id DESC) AS rank FROM prediction_history)
WHERE rank <= 25"""

LATEST_ALERTS_SQL = f"""SELECT rank::INTEGER AS rank, alert_id, alert_time, cause, severity, confidence,
  array_to_string(recommended_actions, ' | ') AS actions, log
FROM (SELECT *, row_number() OVER (ORDER BY alert_time DESC NULLS LAST, alert_id DESC) AS rank
      FROM (SELECT *, {sql.event_time_sql('timestamp')} AS alert_time FROM alert_history))
WHERE rank <= 25"""

LATEST_EXPLANATIONS_SQL = """SELECT rank::INTEGER AS rank, pred_id, processed_at, prediction, cleaned_log,
  array_to_string(recommended_actions, ' | ') AS actions, contact
FROM (SELECT *, row_number() OVER (ORDER BY processed_at DESC, pred_id DESC) AS rank FROM prediction_history)
WHERE rank <= 25"""

RECLASSIFY_HISTORY_SQL = f"""WITH {sql.rule_grid_ctes('SELECT pred_id AS id, log AS text FROM prediction_history')},
c AS (
  SELECT h.pred_id, h.prediction AS old_prediction, d.prediction AS new_prediction, d.confidence AS new_confidence,
    h.alert_triggered AS old_alert, d.confidence >= 0.7 AND d.prediction <> 'normal_operation' AS new_alert
  FROM prediction_history h JOIN decided d ON d.id = h.pred_id)
SELECT *, CASE WHEN new_alert AND old_alert IS NOT TRUE THEN 'raised' WHEN old_alert AND NOT new_alert THEN 'dropped'
  WHEN old_prediction IS DISTINCT FROM new_prediction THEN 'relabelled' ELSE 'same' END AS change
FROM c"""
