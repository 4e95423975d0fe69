"""Container jobs: parsing, current inventory, selection, backlog, unified raw view and triage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.formatting import parse_event_time
from logsift.operators import containers as ops
from logsift.operators import reports
from logsift.operators.mentions import mentioned_names
from logsift.operators.monitoring import UNKNOWN_SOURCE, alert_flag
from logsift.operators.rules import classify_rules
from logsift.plans import sql_parts as sql
from logsift.plans.monitoring import load_rules
from logsift.sources import lines as text_lines
from logsift.sources.tables import read_table, spread


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "container_lines")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_containers(read_table(spark, data_dir, "container_inventory"))


def parse_container_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = ops.parse_container_lines(lines(spark, data_dir))
    return parsed.select("line_id", "container", "source", "event_timestamp", "message")


def current_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir)


def resolve_containers(spark: SparkSession, data_dir: str, names: Sequence[str] = ()) -> DataFrame:
    out = ops.resolve_containers(lines(spark, data_dir), current(spark, data_dir), names)
    return out.select("line_id", "container", "image", "status", "line")


def container_backlog_tail(spark: SparkSession, data_dir: str, tail: int = ops.BACKLOG_TAIL) -> DataFrame:
    return ops.backlog_tail(lines(spark, data_dir), tail)


def union_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = ops.resolve_containers(lines(spark, data_dir), current(spark, data_dir))
    parsed = ops.parse_container_lines(resolved)
    return ops.union_raw_logs(read_table(spark, data_dir, "host_logs"), parsed)


def latest_raw_logs(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    return ops.latest_raw_logs(union_raw_logs(spark, data_dir), n)


def mentioned_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts and containers name one another in their logs, and in how many lines."""
    def named(name: Column) -> Column:
        return F.lower(F.trim(name))

    hosts = read_table(spark, data_dir, "host_logs").select("source").distinct()
    names = hosts.union(current(spark, data_dir).select("name")).select(named(F.col("source")).alias("name")).where("name <> ''").distinct()
    source = F.coalesce(F.nullif(named(F.coalesce("container", "source")), F.lit("")), F.lit(UNKNOWN_SOURCE))
    return mentioned_names(spread(union_raw_logs(spark, data_dir)).select(source.alias("source"), "log"), names)


def container_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring records of all container lines, as the container stream produces them."""
    return ops.container_predictions(spread(lines(spark, data_dir)), current(spark, data_dir), load_rules(spark, data_dir),
                                     read_table(spark, data_dir, "cause_catalog"))


def container_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.container_alert_summary(container_predictions(spark, data_dir))


def container_state_at_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every container alert with the image and status that its container had at that moment."""
    alerts = container_predictions(spark, data_dir).where("alert_triggered").select(
        "line_id", "container", F.coalesce(parse_event_time("event_timestamp"), "processed_at").alias("alert_time"), "prediction", "confidence")
    return ops.state_at(alerts, read_table(spark, data_dir, "container_inventory"), "alert_time")


def assemble_stack_traces(spark: SparkSession, data_dir: str, files: Sequence[str], folder: str, range_bytes: int = text_lines.RANGE_BYTES) -> DataFrame:
    """Classify the records in text files of container output below ``folder``, one file per container.

    Lines of a stack trace belong to the record that they continue. ``data_dir`` holds the rules.
    """
    text_lines.register(spark)
    lines = spark.read.format(text_lines.FORMAT).options(**text_lines.options(files, folder, range_bytes)).load()
    records = classify_rules(ops.assemble_records(lines), load_rules(spark, data_dir), "message")
    return records.select(F.col("source").alias("container"), "first_line", "lines", "event_timestamp", "message", "prediction", "confidence",
                          alert_flag("confidence", "prediction").alias("alert_triggered"))


def container_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every time a container was found crashed or restarting, the cause its own log points to.

    The cause is the one with most alerts since the container was last seen (ties: the one
    whose latest alert is newest).
    """
    failures = ops.container_failures(read_table(spark, data_dir, "container_inventory"))
    written = ops.parse_container_lines(spread(ops.lines_before_failures(lines(spark, data_dir), failures)))
    judged = classify_rules(written.select("entry_id", "line_id", "message"), load_rules(spark, data_dir), "message").withColumn(
        "alert", alert_flag("confidence", "prediction"))
    per_cause = judged.groupBy("entry_id", "prediction").agg(
        F.count("*").alias("lines"), F.count_if("alert").alias("alerts"),
        F.max(F.when(F.col("alert"), F.struct("line_id", "message"))).alias("latest"))
    top = F.max(F.when(F.col("alerts") > 0, F.struct("alerts", "latest", "prediction")))
    causes = per_cause.groupBy("entry_id").agg(F.sum("lines").alias("lines"), F.sum("alerts").alias("alerts"), top.alias("top"))
    return failures.join(causes, "entry_id", "left").select(
        "entry_id", F.col("name").alias("container"), "image", "status", "observed_at",
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"), F.coalesce("alerts", F.lit(0).cast("long")).alias("alerts"),
        F.col("top.prediction").alias("cause"), F.col("top.latest.message").alias("last_message"))


# Reference SQL (DuckDB, tables registered as views under their names). Tests compute the
# same results this second way and compare.

_STRIP = f"'^{sql.SPACE}+|{sql.SPACE}+$'"

PARSE_CONTAINER_LINES_SQL = """SELECT line_id, container, 'docker:' || container AS source,
  CASE WHEN strpos(line, ' ') > 0 THEN left(line, strpos(line, ' ') - 1) END AS event_timestamp,
  CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) ELSE line END AS message
FROM container_lines WHERE line <> ''"""

_OBSERVATIONS = f"""WITH e AS (
  SELECT entry_id, observed_at, regexp_replace(entry, {_STRIP}, '', 'g') AS t FROM container_inventory),
f AS (SELECT entry_id, observed_at, string_split(t, chr(9)) AS parts FROM e WHERE t <> '')
SELECT regexp_replace(parts[1], {_STRIP}, '', 'g') AS name,
  CASE WHEN len(parts) >= 2 THEN regexp_replace(parts[2], {_STRIP}, '', 'g') ELSE 'unknown' END AS image,
  CASE WHEN len(parts) >= 3 THEN regexp_replace(parts[3], {_STRIP}, '', 'g') ELSE 'unknown' END AS status,
  observed_at, entry_id
FROM f"""

CURRENT_CONTAINERS_SQL = f"""SELECT name, image, status, observed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY observed_at DESC, entry_id DESC) AS rn FROM ({_OBSERVATIONS}))
WHERE rn = 1"""

RESOLVE_CONTAINERS_SQL = f"""WITH cur AS ({CURRENT_CONTAINERS_SQL})
SELECT l.line_id, l.container, c.image, c.status, l.line
FROM container_lines l JOIN cur c ON c.name = l.container WHERE l.line <> ''"""

CONTAINER_BACKLOG_TAIL_SQL = """SELECT container, line_id, rank::INTEGER AS rank, line FROM (
  SELECT *, row_number() OVER (PARTITION BY container ORDER BY line_id DESC) AS rank
  FROM container_lines WHERE line <> '')
WHERE rank <= 50"""

UNION_RAW_LOGS_SQL = f"""WITH cur AS ({CURRENT_CONTAINERS_SQL}),
parsed AS ({PARSE_CONTAINER_LINES_SQL})
SELECT 'host' AS origin, log_id AS id, timestamp, source, NULL::VARCHAR AS container, NULL::VARCHAR AS image,
  NULL::VARCHAR AS status, log, 'host_logs' AS raw_source_file
FROM host_logs
UNION ALL
SELECT 'container', p.line_id, p.event_timestamp, p.source, p.container, c.image, c.status, p.message,
  'container_lines'
FROM parsed p JOIN cur c ON c.name = p.container"""

LATEST_RAW_LOGS_SQL = f"""SELECT rank::INTEGER AS rank, origin, id, event_time, source, log FROM (
  SELECT *, row_number() OVER (ORDER BY event_time DESC NULLS LAST, origin, id DESC) AS rank
  FROM (SELECT *, {sql.event_time_sql('timestamp')} AS event_time FROM ({UNION_RAW_LOGS_SQL})))
WHERE rank <= 25"""

_CONTAINER_TEXTS = f"""SELECT line_id AS id, message AS text FROM ({PARSE_CONTAINER_LINES_SQL})"""

# Every run of letters, digits, underscores and hyphens is put between marks, in lines and names
# alike, so that a plain search finds whole names only.
_MARKED = r"regexp_replace(lower({}), '([\pL\pN_-]+)', chr(57344) || '\1' || chr(57345), 'g')"

MENTIONED_HOSTS_SQL = f"""WITH names AS (
  SELECT DISTINCT lower(trim(name)) AS name FROM (SELECT source AS name FROM host_logs UNION ALL SELECT name FROM ({CURRENT_CONTAINERS_SQL}))
  WHERE trim(name) <> ''),
l AS (SELECT coalesce(nullif(lower(trim(coalesce(container, source))), ''), 'unknown') AS source, {_MARKED.format('log')} AS log
      FROM ({UNION_RAW_LOGS_SQL}))
SELECT source, name AS mentioned, count(*)::BIGINT AS lines
FROM l JOIN (SELECT name, {_MARKED.format('name')} AS marked FROM names) ON contains(log, marked) AND name <> source GROUP BY ALL"""

CONTAINER_ALERT_SUMMARY_SQL = f"""WITH {sql.rule_grid_ctes(_CONTAINER_TEXTS)},
cur AS ({CURRENT_CONTAINERS_SQL}),
parsed AS ({PARSE_CONTAINER_LINES_SQL}),
rows AS (
  SELECT p.container, coalesce(c.image, 'unknown') AS image, d.prediction, d.confidence,
    d.confidence >= 0.7 AND d.prediction <> 'normal_operation' AS alert
  FROM parsed p JOIN decided d ON d.id = p.line_id LEFT JOIN cur c ON c.name = p.container)
SELECT container, image, prediction, count(*)::BIGINT AS lines, count(*) FILTER (WHERE alert)::BIGINT AS alerts,
  max(confidence) AS max_confidence
FROM rows GROUP BY container, image, prediction"""

CONTAINER_STATE_AT_ALERT_SQL = f"""WITH {sql.rule_grid_ctes(_CONTAINER_TEXTS)},
a AS (
  SELECT l.line_id, l.container, coalesce({sql.event_time_sql('p.event_timestamp')}, l.ingested_at) AS alert_time, d.prediction, d.confidence
  FROM container_lines l JOIN ({PARSE_CONTAINER_LINES_SQL}) p USING (line_id) JOIN decided d ON d.id = l.line_id
  WHERE d.confidence >= 0.7 AND d.prediction <> 'normal_operation')
SELECT a.*, coalesce(o.image, 'unknown') AS image, coalesce(o.status, 'unknown') AS status, o.observed_at
FROM a LEFT JOIN ({_OBSERVATIONS}) o ON o.name = a.container AND o.observed_at <= a.alert_time
QUALIFY row_number() OVER (PARTITION BY a.line_id ORDER BY o.observed_at DESC NULLS LAST, o.entry_id DESC) = 1"""

CONTAINER_FAILURE_CAUSES_SQL = f"""WITH {sql.rule_grid_ctes(_CONTAINER_TEXTS)},
o AS (SELECT *, lag(observed_at) OVER (PARTITION BY name ORDER BY observed_at, entry_id) AS since FROM ({_OBSERVATIONS})),
f AS (SELECT * FROM o WHERE regexp_matches(status, '^(Exited|Restarting) \\(-?0*[1-9][0-9]*\\)')),
l AS (
  SELECT f.entry_id, c.line_id, p.message, d.prediction, d.confidence >= 0.7 AND d.prediction <> 'normal_operation' AS alert
  FROM f JOIN container_lines c ON c.container = f.name AND c.ingested_at <= f.observed_at AND (f.since IS NULL OR c.ingested_at > f.since)
  JOIN ({PARSE_CONTAINER_LINES_SQL}) p USING (line_id) JOIN decided d ON d.id = c.line_id),
n AS (SELECT entry_id, count(*) AS lines, count(*) FILTER (WHERE alert) AS alerts FROM l GROUP BY entry_id),
t AS (
  SELECT entry_id, prediction AS cause, arg_max(message, line_id) AS last_message FROM l WHERE alert GROUP BY entry_id, prediction
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY count(*) DESC, max(line_id) DESC) = 1)
SELECT entry_id, name AS container, image, status, observed_at, coalesce(lines, 0)::BIGINT AS lines,
  coalesce(alerts, 0)::BIGINT AS alerts, cause, last_message
FROM f LEFT JOIN n USING (entry_id) LEFT JOIN t USING (entry_id)"""
