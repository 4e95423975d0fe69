"""Monitoring reports over prediction records, alert records and counters.

Every report is a grouped aggregate (partial aggregation in each task, then a small
shuffle keyed by the group) or a top-n (``TakeOrderedAndProject``: each task keeps its own
n best rows). None collects rows to the driver, and none joins two large tables: when two
inputs feed one answer they are unioned and aggregated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.formatting import join_actions, parse_event_time, percent_text, utc_date
from logsift.operators.monitoring import (
    ALERT_THRESHOLD, alert_flag, counter_alert_flag, normal_source, threshold_flag, with_cause_threshold,
)

CRITICAL_MARK = "CRITICAL"


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    """The first n rows in ``order`` with rank 1..n (top-n first, so the window sees n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def alerting_causes_report(predictions: DataFrame) -> DataFrame:
    """Per (prediction, severity, contact): rows, alerts and mean confidence."""
    return predictions.groupBy("prediction", "severity", "contact").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("alert_triggered")).alias("alerts"),
        F.avg("confidence").alias("mean_confidence"),
    )


def alerts_per_source(predictions: DataFrame) -> DataFrame:
    """Per (source, prediction) with alerts: count and first and last processing time.

    Alerts are counted inside the aggregate rather than filtered first: a row filter on the
    computed alert flag would be pushed below the classification and evaluate every rule
    pattern twice.
    """
    alert = F.col("alert_triggered")
    grouped = predictions.groupBy("source", "prediction").agg(
        F.count_if(alert).alias("alerts"),
        F.min(F.when(alert, F.col("processed_at"))).alias("first_at"),
        F.max(F.when(alert, F.col("processed_at"))).alias("last_at"),
    )
    return grouped.where(F.col("alerts") > 0)


def cause_distribution(history: DataFrame) -> DataFrame:
    """Predictions per cause, largest first, then by name."""
    return (history.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("prediction")))


def activity_per_second(history: DataFrame, seconds: int = 30, time_col: str = "processed_at") -> DataFrame:
    """Rows per second of processing time for the latest non-empty seconds, ascending."""
    per_second = history.groupBy(F.date_trunc("second", F.col(time_col)).alias("second")).agg(
        F.count(F.lit(1)).alias("count"))
    return per_second.orderBy(F.desc("second")).limit(seconds).orderBy("second")


def confidence_series(history: DataFrame, points: int = 50) -> DataFrame:
    """The latest confidence values, returned oldest first."""
    latest = history.orderBy(F.desc("processed_at"), F.desc("pred_id")).limit(points)
    return latest.select("pred_id", "processed_at", "confidence").orderBy("processed_at", "pred_id")


def format_for_display(history: DataFrame) -> DataFrame:
    """Confidence as a two-decimal percent and actions joined for display."""
    return history.select(
        "pred_id",
        percent_text("confidence").alias("confidence_pct"),
        join_actions("recommended_actions").alias("actions_text"),
    )


def latest_predictions(history: DataFrame, n: int = 25) -> DataFrame:
    """The newest predictions (ties: larger pred_id first), rank 1 newest."""
    ranked = _ranked(history, [F.desc("processed_at"), F.desc("pred_id")], n)
    return ranked.select(
        "rank", "pred_id", "processed_at", "source", "prediction", "severity",
        percent_text("confidence").alias("confidence_pct"),
        join_actions("recommended_actions").alias("actions"),
        "log",
    )


def latest_explanations(history: DataFrame, n: int = 25) -> DataFrame:
    """Cleaned text, actions and contact of the newest predictions (ties: larger pred_id first), rank 1 newest."""
    ranked = _ranked(history, [F.desc("processed_at"), F.desc("pred_id")], n)
    return ranked.select("rank", "pred_id", "processed_at", "prediction", "cleaned_log",
                         join_actions("recommended_actions").alias("actions"), "contact")


def latest_alerts(alerts: DataFrame, n: int = 25) -> DataFrame:
    """The newest alerts by parsed time (unparseable last, then larger alert_id first)."""
    timed = alerts.withColumn("alert_time", parse_event_time("timestamp"))
    ranked = _ranked(timed, [F.desc_nulls_last("alert_time"), F.desc("alert_id")], n)
    return ranked.select(
        "rank", "alert_id", "alert_time", "cause", "severity", "confidence",
        join_actions("recommended_actions").alias("actions"), "log",
    )


def monitoring_kpis(history: DataFrame, alerts: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Headline figures: logs analysed, critical alerts, alert and confident rates, latency, last run."""
    preds = history.select(
        F.lit(True).alias("is_prediction"), "confidence", "latency_ms", "processed_at",
        F.lit(None).cast("string").alias("severity"))
    alrt = alerts.select(
        F.lit(False).alias("is_prediction"), F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("double").alias("latency_ms"), F.lit(None).cast("timestamp").alias("processed_at"),
        "severity")
    both = preds.unionByName(alrt)
    totals = both.agg(
        F.count_if(F.col("is_prediction")).alias("logs_analysed"),
        F.count_if(~F.col("is_prediction")).alias("alert_rows"),
        F.count_if(~F.col("is_prediction") & F.coalesce(F.col("severity").contains(CRITICAL_MARK), F.lit(False)))
        .alias("critical_alerts"),
        F.count_if(F.col("is_prediction") & (F.col("confidence") >= F.lit(threshold))).alias("confident"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("processed_at").alias("last_analysis"),
    )
    logs = F.col("logs_analysed")
    return totals.select(
        "logs_analysed",
        "critical_alerts",
        (F.col("alert_rows") / F.greatest(logs, F.lit(1)) * F.lit(100.0)).alias("alert_rate"),
        F.when(logs > 0, F.col("confident") / logs * F.lit(100.0)).otherwise(F.lit(0.0)).alias("confident_rate"),
        "mean_latency_ms",
        "last_analysis",
    )


def prediction_stats(history: DataFrame, counters: DataFrame) -> DataFrame:
    """Carried-over counters plus per-cause prediction and alert counts of the history."""
    fresh = history.groupBy(F.col("prediction").alias("cause")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(counter_alert_flag()).alias("alerts"),
    )
    carried = counters.select("cause", "predictions", "alerts")
    return fresh.unionByName(carried).groupBy("cause").agg(
        F.sum("predictions").alias("predictions"), F.sum("alerts").alias("alerts"))


def run_summary(predictions: DataFrame, counters: DataFrame, backend: str, followed_col: str | None = None) -> DataFrame:
    """One row: this run's rows, alerts and class distribution beside the cumulative totals.

    With ``followed_col`` the row also lists the distinct values of that column (for
    example the containers a run followed) as ``containers``.
    """
    followed = F.collect_set(followed_col) if followed_col else F.array().cast("array<string>")
    per_class = predictions.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("alert_triggered")).alias("a"), followed.alias("f"),
    ).withColumn("carried", F.lit(False))
    carried = counters.select(
        F.lit(None).cast("string").alias("prediction"),
        F.col("predictions").alias("n"), F.col("alerts").alias("a"), F.array().cast("array<string>").alias("f"),
        F.lit(True).alias("carried"))
    this_run = ~F.col("carried")
    agg = per_class.unionByName(carried).agg(
        F.coalesce(F.sum(F.when(this_run, F.col("n"))), F.lit(0)).cast("long").alias("processed_logs"),
        F.coalesce(F.sum(F.when(this_run, F.col("a"))), F.lit(0)).cast("long").alias("alerts_triggered"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(this_run, F.struct(
            F.col("prediction").alias("key"), F.col("n").alias("value")))))).alias("prediction_distribution"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_predictions"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("total_alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("f")))).alias("containers"),
    )
    cols = ["processed_logs", "alerts_triggered", F.lit(backend).alias("backend"),
            "prediction_distribution", "total_predictions", "total_alerts"]
    return agg.select(*cols, "containers") if followed_col else agg.select(*cols)


def threshold_alert_counts(history: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per prediction: rows, monitoring-policy alerts, per-cause-threshold alerts and both."""
    flagged = with_cause_threshold(history, thresholds, "prediction").select(
        "prediction",
        alert_flag("confidence", "prediction").alias("m"),
        threshold_flag("confidence", "threshold").alias("t"),
    )
    return flagged.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("m").alias("monitoring_alerts"),
        F.count_if("t").alias("threshold_alerts"),
        F.count_if(F.col("m") & F.col("t")).alias("both"),
    )


def container_alert_summary(container_predictions: DataFrame) -> DataFrame:
    """Per (container, image, prediction): lines, alerts and the largest confidence."""
    return container_predictions.groupBy("container", "image", "prediction").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("alert_triggered")).alias("alerts"),
        F.max("confidence").alias("max_confidence"),
    )


def redelivered_lines(logs: DataFrame) -> DataFrame:
    """Per source: rows, distinct lines and re-deliveries.

    A re-delivery repeats an earlier row's timestamp, source, log and file_path. Lines are
    counted by a grouped aggregate (partial counts per task, so a hot line or host is
    pre-aggregated before the shuffle); each line's extra copies are then summed per
    source, with null or empty sources as 'unknown'.
    """
    per_line = logs.groupBy("source", "timestamp", "log", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy(normal_source("source").alias("source")).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("n") - 1).cast("long").alias("redelivered"),
    )


LATE_AFTER_SECONDS = 3600


def late_arrivals(logs: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per source and UTC event day: rows with a parseable event time, late rows and the largest delay.

    A row is late when it was ingested more than ``late_after_seconds`` after its event
    time; such rows are what a streaming watermark must wait for. Rows without a parseable
    event time are left out. One grouped aggregate with partial aggregation per task.
    """
    event_time = parse_event_time("timestamp")
    delay = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    timed = logs.select(normal_source("source").alias("source"), "ingested_at", event_time.alias("event_time")) \
        .where(F.col("event_time").isNotNull()).withColumn("delay_s", delay)
    return timed.groupBy("source", utc_date("event_time").alias("event_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_s") > F.lit(float(late_after_seconds))).alias("late"),
        F.max("delay_s").alias("max_delay_s"),
    )
