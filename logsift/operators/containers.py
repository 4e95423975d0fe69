"""Container output: line parsing, inventory snapshots, selection, backlog tail and raw views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.formatting import parse_event_time
from logsift.functions.text import SPACE
from logsift.operators.monitoring import process_logs
from logsift.operators.rules import RuleSet

UNKNOWN = "unknown"
SOURCE_PREFIX = "docker:"
BACKLOG_TAIL = 50
# A time as a record begins with it, and the space behind it.
RECORD_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})) "
# A crash or a restart loop with an exit code other than 0.
FAILED_STATUS = r"^(Exited|Restarting) \(-?0*[1-9][0-9]*\)"
ISO_UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _strip(col):
    return F.regexp_replace(col, f"^{SPACE}+|{SPACE}+$", "")


def parse_container_lines(lines: DataFrame, fallback_time: str | None = None) -> DataFrame:
    """Split each non-empty line at its first space into event time text and message.

    A line with no space keeps the whole line as message; its event time is null, or the
    ISO-8601 UTC text of ``fallback_time`` (a timestamp column) when given. Lines of only
    spaces are kept; empty lines are dropped.
    """
    line = F.col("line")
    cut = F.instr(line, " ")
    has_space = cut > 0
    if fallback_time is None:
        no_space_time = F.lit(None).cast("string")
    else:
        no_space_time = F.date_format(F.to_utc_timestamp(fallback_time, F.current_timezone()), ISO_UTC_MICROS)
    return lines.where(line != F.lit("")).withColumns({
        "source": F.concat(F.lit(SOURCE_PREFIX), F.col("container")),
        "event_timestamp": F.when(has_space, F.substring(line, F.lit(1), cut - 1)).otherwise(no_space_time),
        "message": F.when(has_space, F.expr("substring(line, instr(line, ' ') + 1)")).otherwise(line),
    })


def container_observations(inventory: DataFrame) -> DataFrame:
    """Name, image and status of every inventory entry, with its entry_id and observed_at.

    Entries are trimmed and split on tabs; absent fields are 'unknown' and blank entries are skipped.
    """
    entry = _strip(F.col("entry"))
    parts = F.split(entry, "\t")
    return inventory.where(entry != F.lit("")).select(
        _strip(F.element_at(parts, 1)).alias("name"),
        F.when(F.size(parts) >= 2, _strip(F.element_at(parts, 2))).otherwise(F.lit(UNKNOWN)).alias("image"),
        F.when(F.size(parts) >= 3, _strip(F.element_at(parts, 3))).otherwise(F.lit(UNKNOWN)).alias("status"),
        "observed_at", "entry_id",
    )


def current_containers(inventory: DataFrame) -> DataFrame:
    """The latest inventory entry per container name (ties: larger entry_id).

    ``max_by`` aggregates partially in each task, so a name listed in a third of all
    snapshots costs no more than any other.
    """
    latest = container_observations(inventory).groupBy("name").agg(F.max_by(
        F.struct("image", "status", "observed_at"), F.struct("observed_at", "entry_id")).alias("e"))
    return latest.select("name", "e.image", "e.status", "e.observed_at")


def container_failures(inventory: DataFrame) -> DataFrame:
    """Observations of a crashed or restarting container, with the time of the observation before (``since``)."""
    before = Window.partitionBy("name").orderBy("observed_at", "entry_id")
    seen = container_observations(inventory).withColumn("since", F.lag("observed_at").over(before))
    return seen.where(F.col("status").rlike(FAILED_STATUS))


def lines_before_failures(lines: DataFrame, failures: DataFrame) -> DataFrame:
    """Non-empty lines that a container wrote between a failure and the observation before it, with the failure's entry_id.

    Lines and failures meet by container and hour, so that the lines of a busy container are
    spread over many tasks. The time before a container's failures never overlaps, so it
    holds at most one row per hour and failure.
    """
    written = lines.where(F.col("line") != F.lit(""))
    start = F.coalesce("since", F.lit(written.agg(F.min("ingested_at")).first()[0]))
    hours = F.sequence(_hour(F.least(start, "observed_at")), _hour(F.col("observed_at")))
    spans = failures.select("entry_id", "since", "observed_at", F.col("name").alias("container"), F.explode(hours).alias("hour"))
    found = written.withColumn("hour", _hour(F.col("ingested_at"))).join(spans, ["container", "hour"])
    return found.where((F.col("ingested_at") <= F.col("observed_at")) & (F.col("since").isNull() | (F.col("ingested_at") > F.col("since"))))


def _hour(time):
    return F.floor(F.unix_seconds(time) / 3600)


def resolve_containers(lines: DataFrame, current: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Non-empty lines of the selected containers, tagged with image and status.

    With no names, every inventoried container is selected (an inner join does selection
    and tagging at once); otherwise exactly the named ones, 'unknown' where not inventoried.
    Spark broadcasts the inventory side while it is small, so hot containers do not
    skew a shuffle.
    """
    inv = current.select(F.col("name").alias("_name"), "image", "status")
    non_empty = lines.where(F.col("line") != F.lit(""))
    if names:
        chosen = non_empty.where(F.col("container").isin(list(names)))
        joined = chosen.join(inv, F.col("container") == F.col("_name"), "left")
        return joined.withColumns({
            "image": F.coalesce(F.col("image"), F.lit(UNKNOWN)),
            "status": F.coalesce(F.col("status"), F.lit(UNKNOWN)),
        }).drop("_name")
    return non_empty.join(inv, F.col("container") == F.col("_name"), "inner").drop("_name")


def backlog_tail(lines: DataFrame, tail: int = BACKLOG_TAIL, carry: tuple[str, ...] = ()) -> DataFrame:
    """The newest ``tail`` non-empty lines of each container, rank 1 newest, with the columns ``carry``.

    A row_number filter over a per-container window plans as a partial group limit in each
    task before the shuffle, so a container with a third of all lines sends at most
    ``tail`` rows per task.
    """
    w = Window.partitionBy("container").orderBy(F.desc("line_id"))
    ranked = lines.where(F.col("line") != F.lit("")).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= F.lit(tail)).select(
        "container", "line_id", F.col("rank").cast("int").alias("rank"), "line", *carry)


def union_raw_logs(host: DataFrame, containers: DataFrame) -> DataFrame:
    """UNION ALL of host rows and parsed, resolved container rows, aligned by name."""
    host_rows = host.select(
        F.lit("host").alias("origin"), F.col("log_id").alias("id"), "timestamp", "source", "log",
        F.lit("host_logs").alias("raw_source_file"))
    container_rows = containers.select(
        F.lit("container").alias("origin"), F.col("line_id").alias("id"),
        F.col("event_timestamp").alias("timestamp"), "source", "container", "image", "status",
        F.col("message").alias("log"), F.lit("container_lines").alias("raw_source_file"))
    out = host_rows.unionByName(container_rows, allowMissingColumns=True)
    return out.select("origin", "id", "timestamp", "source", "container", "image", "status", "log",
                      "raw_source_file")


def latest_raw_logs(raw: DataFrame, n: int = 25) -> DataFrame:
    """Newest raw rows by parsed event time (unparseable last), then origin, then id descending."""
    timed = raw.withColumn("event_time", parse_event_time("timestamp"))
    order = [F.desc_nulls_last("event_time"), F.asc("origin"), F.desc("id")]
    top = timed.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "origin", "id", "event_time", "source", "log")


def container_predictions(lines: DataFrame, current: DataFrame, rules: RuleSet, catalog: DataFrame) -> DataFrame:
    """Monitoring records of every non-empty container line of every followed container.

    Image and status come from the current inventory ('unknown' if the name has none); a
    line with no space takes its arrival time as event time.
    """
    inv = current.select(F.col("name").alias("_name"), "image", "status")
    parsed = parse_container_lines(lines, fallback_time="ingested_at")
    tagged = parsed.join(inv, F.col("container") == F.col("_name"), "left").withColumns({
        "image": F.coalesce(F.col("image"), F.lit(UNKNOWN)),
        "status": F.coalesce(F.col("status"), F.lit(UNKNOWN)),
    })
    preds = process_logs(tagged, rules, catalog, id_col="line_id", text_col="message",
                         event_time_col="event_timestamp", processed_at_col="ingested_at",
                         carry=("container", "image", "status", "message"))
    return preds.withColumnRenamed("log_id", "line_id")


def assemble_records(lines: DataFrame) -> DataFrame:
    """Join the lines of a stack trace to the record that they continue.

    Takes lines as the source ``log_lines`` gives them. A line that begins with a time and a
    space begins a record; every other line continues the one before it, and lines before the first
    make one of their own, without a time. Returns source, first_line (from 1; empty lines
    count but are dropped), lines, event_timestamp (as written) and message.

    Each range of a file is searched for its records alone. Only the last beginning in a range,
    and its number of lines, are passed on to the ranges behind it, so a large file is shared out over many tasks.
    """
    begins = F.col("line").rlike(RECORD_TIME)
    marked = lines.select("source", "range_start", "line_in_range", "line", F.when(begins, F.col("line_in_range")).alias("begin"))
    ranges = marked.groupBy("source", "range_start").agg(F.max("line_in_range").alias("count"), F.max("begin").alias("last"))
    earlier = Window.partitionBy("source").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).select(
        "source", "range_start", "before", F.coalesce(F.max(F.col("before") + F.col("last")).over(earlier), F.lit(0)).alias("open"))
    inside = Window.partitionBy("source", "range_start").orderBy("line_in_range").rowsBetween(Window.unboundedPreceding, 0)
    placed = marked.withColumn("begin", F.max("begin").over(inside)).where("line <> ''").join(ranges, ["source", "range_start"]).select(
        "source", F.coalesce(F.col("before") + F.col("begin"), "open").alias("record"),
        F.struct((F.col("before") + F.col("line_in_range")).alias("number"), "line").alias("line"))
    records = placed.groupBy("source", "record").agg(F.array_sort(F.collect_list("line")).alias("found"))
    whole = F.concat_ws("\n", F.col("found.line"))
    timed = F.col("record") > 0
    return records.select(
        "source", F.col("found")[0]["number"].alias("first_line"), F.size("found").cast("long").alias("lines"),
        F.when(timed, F.regexp_extract(whole, RECORD_TIME, 1)).alias("event_timestamp"),
        F.when(timed, F.regexp_replace(whole, RECORD_TIME, "")).otherwise(whole).alias("message"))


def state_at(events: DataFrame, inventory: DataFrame, time_col: str) -> DataFrame:
    """Add the image, status and observed_at that each event's container had at ``time_col``.

    That is the latest observation at or before the time (ties: larger entry_id); 'unknown' and
    null where there is none. An event meets only the observations of its container's hour and the
    last one before it, so the events of a busy container are spread over many tasks.
    """
    seen = container_observations(inventory).select(
        F.col("name").alias("container"), _hour(F.col("observed_at")).alias("hour"), F.struct("observed_at", "entry_id", "image", "status").alias("seen"))
    timed = events.withColumn("hour", _hour(F.col(time_col)))
    wanted = timed.select("container", "hour").distinct().withColumn("seen", F.lit(None).cast(seen.schema["seen"].dataType))
    earlier = Window.partitionBy("container").orderBy("hour", F.col("seen").isNotNull(), "seen").rowsBetween(Window.unboundedPreceding, 0)
    known = wanted.union(seen).withColumn("seen", F.last("seen", ignorenulls=True).over(earlier))
    known = known.groupBy("container", "hour").agg(F.collect_list("seen").alias("known"))
    state = F.array_max(F.filter("known", lambda s: s["observed_at"] <= F.col(time_col)))
    return timed.join(known, ["container", "hour"], "left").withColumn("state", state).select(
        *events.columns, *(F.coalesce(F.col(f"state.{c}"), F.lit(UNKNOWN)).alias(c) for c in ("image", "status")), "state.observed_at")
