"""Streams that watch over hosts: text logs followed as they grow, and hosts that fall silent.

Like the monitoring streams, each writes one folder per batch, with what the next batch needs
to know beside it, so a batch that is run again replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift import schemas
from logsift.functions.text import SPACE
from logsift.sources import lines
from logsift.sources.landing import BATCH_COLUMN, latest_batch, read_sink, write_batch
from logsift.streaming.monitoring import StreamFolders, file_stream, run_stream

FOLLOWED = T.StructType([T.StructField("source", T.StringType()), T.StructField("line_number", T.LongType()),
                         T.StructField("timestamp", T.TimestampType()), T.StructField("log", T.StringType())])
LINE_TOTALS = T.StructType([T.StructField("source", T.StringType()), T.StructField("total", T.LongType())])
SILENCE_HOURS = 6
NOTICE = T.StructType([T.StructField("source", T.StringType()), T.StructField("silent_since", T.TimestampType()),
                       T.StructField("returned_at", T.TimestampType())])
LAST_SEEN = T.StructType([T.StructField("source", T.StringType()), T.StructField("last_seen", T.TimestampType()),
                          T.StructField("noticed", T.BooleanType()), T.StructField("clock", T.TimestampType())])


def _before(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What the last batch before this one knew."""
    return latest_batch(read_sink(spark, folder, schema, keep_batch=True).where(F.col(BATCH_COLUMN) < batch_id))


def follow_text_logs(spark: SparkSession, files: Sequence[str], folder: str, folders: StreamFolders, seconds: float | None = None,
                     range_bytes: int = lines.RANGE_BYTES) -> DataFrame:
    """Collect every line appended to the listed files below ``folder`` once, with its number.

    Files that don't exist are skipped until they appear; a last line counts once it has ended.
    Without ``seconds`` the run stops when all lines written so far are collected; with it, after
    that time, and at 0 when it is stopped. Called again with the same ``folders`` it goes on
    where it was. Returns source (the file as listed), line_number (from 1), timestamp (of reading) and log (the
    line without white space around it). Lines are counted range by range in the tasks that read them.
    """
    lines.register(spark)
    grown = spark.readStream.format(lines.FORMAT).options(**lines.options(files, folder, range_bytes)).load()

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = _before(spark, folders.totals, LINE_TOTALS, batch_id)
        ranges = batch.groupBy("source", "range_start").agg(F.max("line_in_range").alias("lines"))
        earlier = Window.partitionBy("source").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
        offsets = ranges.withColumn("earlier", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).join(known, "source", "left").select(
            "source", "range_start", (F.col("earlier") + F.coalesce("total", F.lit(0))).alias("before"))
        write_batch(batch.join(offsets, ["source", "range_start"]).select(
            "source", (F.col("before") + F.col("line_in_range")).alias("line_number"), "timestamp",
            F.regexp_replace("line", f"^{SPACE}+|{SPACE}+$", "").alias("log")), folders.lines, batch_id)
        written = spark.read.schema(FOLLOWED).parquet(f"{folders.lines}/{BATCH_COLUMN}={batch_id}")
        now = written.groupBy("source").agg(F.max("line_number").alias("total"))
        write_batch(known.union(now).groupBy("source").agg(F.max("total").alias("total")), folders.totals, batch_id)

    run_stream(grown.writeStream.foreachBatch(sink), folders.checkpoint, seconds)
    return read_sink(spark, folders.lines, FOLLOWED)


def watch_silence(spark: SparkSession, landing: str, folders: StreamFolders, hours: float = SILENCE_HOURS) -> None:
    """Give a notice when a host has sent nothing for more than ``hours``, and another when it returns.

    Time passes with the rows of all hosts, by their arrival. Rows are first reduced to the
    first and last of each host and hour, so that the busiest host costs no more than others.
    """
    silence = F.expr(f"INTERVAL {int(hours * 3600)} SECONDS")
    hosts = file_stream(spark, landing, schemas.HOST_LOGS).select("source", "ingested_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = _before(spark, folders.last_seen, LAST_SEEN, batch_id)
        hour = F.date_trunc("hour", "ingested_at").alias("hour")
        seen = batch.groupBy("source", hour).agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
        write_batch(seen.drop("hour"), folders.seen, batch_id)
        seen = spark.read.parquet(f"{folders.seen}/{BATCH_COLUMN}={batch_id}")
        clock = seen.agg(F.max("last").alias("now")).union(before.agg(F.max("clock"))).agg(F.max("now").alias("clock"))

        spans = before.select("source", F.col("last_seen").alias("first"), F.col("last_seen").alias("last"), "noticed").unionByName(
            seen.where("source <> ''"), allowMissingColumns=True)
        earlier = Window.partitionBy("source").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
        spans = spans.withColumn("since", F.max("last").over(earlier))
        returns = spans.where(F.col("first") > F.col("since") + silence).select("source", F.col("since").alias("silent_since"), F.col("first").alias("returned_at"))
        latest = spans.groupBy("source").agg(F.max("last").alias("last_seen"), F.max(F.when(F.col("noticed"), F.col("last"))).alias("told")).crossJoin(F.broadcast(clock))
        silent = F.col("last_seen") < F.col("clock") - silence
        told = F.coalesce(F.col("told") == F.col("last_seen"), F.lit(False))
        missing = latest.where(silent & ~told).select("source", F.col("last_seen").alias("silent_since"), F.lit(None).cast("timestamp").alias("returned_at"))
        write_batch(returns.union(missing), folders.notices, batch_id)
        write_batch(latest.select("source", "last_seen", silent.alias("noticed"), "clock"), folders.last_seen, batch_id)

    run_stream(hosts.writeStream.foreachBatch(sink), folders.checkpoint)


def silences(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """One row per silence: its two notices together."""
    return read_sink(spark, folders.notices, NOTICE).groupBy("source", "silent_since").agg(F.max("returned_at").alias("returned_at"))
