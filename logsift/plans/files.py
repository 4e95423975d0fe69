"""File jobs: land host logs, and CSV and JSON Lines round trips of logs and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logsift import schemas
from logsift.plans import sql_parts as sql
from logsift.session import work_dir
from logsift.sources import files
from logsift.sources.tables import read_table

LANDED_COLUMNS = ["log_id", "ingested_at", "file_path", "timestamp", "event_time", "event_day", "source", "log", "valid"]
JSONL_COLUMNS = ["pred_id", "source", "event_timestamp", "processed_at", "log", "prediction", "severity",
                 "recommended_actions", "confidence", "alert_triggered", "latency_ms"]


def ingest_host_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land host logs as a typed table partitioned by event day, with a quarantine of invalid rows.

    Re-running against the same ``out_dir`` lands only log ids not landed before.
    """
    out_dir = out_dir or work_dir(spark, "ingest_host_logs")
    table, quarantine = f"{out_dir}/host_logs", f"{out_dir}/quarantine"
    files.land_host_logs(spark, read_table(spark, data_dir, "host_logs"), table, quarantine)
    return spark.read.parquet(table).select(*LANDED_COLUMNS)


def write_read_log_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw host logs as headered CSV and read them back by column name."""
    path = f"{out_dir or work_dir(spark, 'write_read_log_csv')}/host_logs_csv"
    logs = read_table(spark, data_dir, "host_logs").select("log_id", "timestamp", "source", "log")
    files.write_log_csv(logs, path)
    return files.read_log_csv(spark, path)


def write_predictions_jsonl(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            batch_id: int = 0) -> DataFrame:
    """Append stored predictions as JSON Lines (one batch) and read them back with their schema."""
    folder = f"{out_dir or work_dir(spark, 'write_predictions_jsonl')}/predictions_jsonl"
    rows = read_table(spark, data_dir, "prediction_history").select(*JSONL_COLUMNS)
    files.write_jsonl(rows, folder, batch_id)
    schema = T.StructType([f for f in schemas.PREDICTION_HISTORY.fields if f.name in JSONL_COLUMNS])
    return files.read_jsonl(spark, folder, schema).select(*JSONL_COLUMNS)


def read_text_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write host log lines as the plain text files collectors find, one per log file, and read them back.

    A long log file is spread over several text files, each a range of log ids.
    """
    root = f"{out_dir or work_dir(spark, 'read_text_logs')}/text_logs"
    files.write_text_logs(read_table(spark, data_dir, "host_logs"), root)
    return files.read_text_logs(spark, [root])


# Reference SQL (DuckDB, tables registered as views under their names). Tests compute the
# same results this second way and compare.

INGEST_HOST_LOGS_SQL = f"""SELECT log_id, ingested_at, file_path, timestamp, event_time,
  CAST(coalesce(event_time, ingested_at) AS DATE) AS event_day, source, coalesce(log, '') AS log,
  event_time IS NOT NULL AS valid
FROM (SELECT *, {sql.event_time_sql('timestamp')} AS event_time FROM host_logs)"""

WRITE_READ_LOG_CSV_SQL = "SELECT log_id, timestamp, source, coalesce(log, '') AS log FROM host_logs"

WRITE_PREDICTIONS_JSONL_SQL = f"SELECT {', '.join(JSONL_COLUMNS)} FROM prediction_history"
