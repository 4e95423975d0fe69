"""File formats logs travel in: headered CSV, JSON Lines, and the landed host log table."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions.formatting import parse_event_time, utc_date
from logsift.operators.ranking import dense_rank_by
from logsift.session import work_dir
from logsift.sources.landing import not_landed

# Marker for null in CSV files, so an empty string ("") and a null stay apart.
CSV_NULL = "\\N"
ESCAPED_NULL = r"^\\+N\z"
# Microsecond timestamps with an offset, so JSON round trips keep every digit.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
WRITE_BYTES = 1 << 16


def _missing(exc: AnalysisException) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


# CSV


def write_log_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV that keeps quotes, commas, newlines and spaces.

    Every value is quoted (so carriage returns and tabs survive), quotes are doubled, and
    leading or trailing spaces are not trimmed. A null is written as ``\\N`` and an empty
    string as ``""``, so the two stay apart. A value that is itself ``\\N`` gets one more
    backslash, which ``read_log_csv`` takes away again.
    """
    texts = {f.name: F.regexp_replace(f.name, ESCAPED_NULL, r"\\$0") for f in df.schema if isinstance(f.dataType, T.StringType)}
    (df.withColumns(texts).write.mode("overwrite")
     .option("header", True).option("quoteAll", True).option("escape", '"').option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_log_csv(spark: SparkSession, path: str, columns: Sequence[str] = ("log_id", "timestamp", "source", "log"),
                 text_col: str = "log", id_col: str | None = "log_id", multiline: bool = True) -> DataFrame:
    """Read headered CSV binding columns by the header of each file, all as strings except ``id_col``.

    Files may have their columns in any order or lack some: a missing text column reads as ''
    and other missing columns as null. ``multiline`` allows quoted newlines; it makes each
    file one split, so turn it off for very large single-line files.
    """
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), F.struct(F.monotonically_increasing_id().alias("at"), "value").alias("line"))
    groups: dict[str, list[str]] = {}
    for file, header in lines.groupBy("file").agg(F.min("line").alias("first")).select("file", "first.value").collect():
        groups.setdefault(header, []).append(unquote(file))
    parts = [_read_csv(spark, files, columns, text_col, id_col, multiline) for _, files in sorted(groups.items())]
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` {'long' if c == id_col else 'string'}" for c in columns))
    return reduce(DataFrame.unionByName, parts)


def _read_csv(spark: SparkSession, files: list[str], columns: Sequence[str], text_col: str, id_col: str | None,
              multiline: bool) -> DataFrame:
    """Read files that share one header."""
    raw = (spark.read.option("header", True).option("multiLine", multiline).option("escape", '"')
           .option("nullValue", CSV_NULL)
           .option("inferSchema", False).option("mode", "FAILFAST").csv(files))
    present = set(raw.columns)
    out = []
    for name in columns:
        col = F.lit(None).cast("string")
        if name in present:
            col = F.when(F.col(name).rlike(ESCAPED_NULL), F.substring(name, 2, 1 << 30)).otherwise(F.col(name))
        if name == text_col:
            col = F.coalesce(col, F.lit(""))
        if name == id_col:
            col = col.cast("long")
        out.append(col.alias(name))
    return raw.select(*out)


# JSON Lines


def write_jsonl(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch as JSON Lines with explicit nulls; rewriting a batch id replaces it."""
    (df.write.mode("overwrite").option("ignoreNullFields", False).option("timestampFormat", JSON_TIME_FORMAT)
     .json(f"{folder}/batch_id={batch_id}"))


def read_jsonl(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read every batch with a declared schema; malformed JSON fails, a missing folder is empty."""
    try:
        df = (spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
              .option("mode", "FAILFAST").option("timestampFormat", JSON_TIME_FORMAT).json(folder))
    except AnalysisException as exc:
        if not _missing(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


# Plain text log files


def write_text_logs(logs: DataFrame, folder: str) -> None:
    """Write the texts ``log`` of each ``file_path`` in order of ``log_id`` to a plain text file named after that path.

    Each task has its own folder below ``folder``, so folders don't multiply with log files and are listed side
    by side. A long log file is spread over several tasks, each with a range of log ids.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        part = f"{root}/{TaskContext.get().partitionId()}"
        system.create_dir(part)
        rows = (row for batch in batches for row in zip(batch.column("file_path").to_pylist(), batch.column("log").to_pylist()))
        names = set()
        for file_path, texts in groupby(rows, itemgetter(0)):
            name = re.sub("[^A-Za-z0-9_.-]", "_", file_path)
            while name in names:  # of another path that differs in replaced characters only
                name += "_"
            names.add(name)
            with system.open_output_stream(f"{part}/file={name}", buffer_size=WRITE_BYTES) as file:
                for _, text in texts:
                    file.write(f"{text or ''}\n".encode())
        yield pa.RecordBatch.from_pydict({"files": [len(names)]})

    ordered = logs.select("file_path", "log_id", "log").repartitionByRange("file_path", "log_id").sortWithinPartitions("file_path", "log_id")
    ordered.mapInArrow(write, "files long").collect()


def read_text_logs(spark: SparkSession, paths: Sequence[str], ingested_at=None) -> DataFrame:
    """Lines of many log files, each stripped of surrounding white space and tagged with its file.

    Columns ``file_path, line_no, ingested_at, log``. Of a folder, the files in all folders
    below it are read as well. Paths that do not exist are skipped;
    blank lines are kept (as ''). ``line_no`` is the zero-based position of the line in its
    file: lines are numbered inside each split of the file (a split is read in order by one
    task) and offset by the sizes of the earlier splits, so a large file is never funnelled
    through one task. ``ingested_at`` defaults to the time the query runs.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            present.append(p)
    if not present:
        return spark.createDataFrame([], "file_path string, line_no long, ingested_at timestamp, log string")
    raw = spark.read.option("recursiveFileLookup", True).text(present).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        "value")
    path = work_dir(spark, "text_lines")  # numbering reads the lines twice, and opening many small files takes long
    raw.write.parquet(path)
    lines = spark.read.schema(raw.schema).parquet(path)
    numbered = dense_rank_by(lines, [F.col("block"), F.col("seq")], F.col("block"), ["file_path"], "line_no")
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return numbered.select(
        "file_path", "line_no", stamp.alias("ingested_at"),
        F.regexp_replace("value", r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+$", "")
        .alias("log"))


# Landed host logs


def typed_host_logs(raw: DataFrame) -> DataFrame:
    """Raw host log rows with null text as '', a parsed UTC event time, its day and a validity flag."""
    event_time = parse_event_time("timestamp")
    return raw.select(
        "log_id", "ingested_at", "file_path", "timestamp", event_time.alias("event_time"),
        utc_date(F.coalesce(event_time, F.col("ingested_at"))).alias("event_day"),
        "source", F.coalesce(F.col("log"), F.lit("")).alias("log"),
        event_time.isNotNull().alias("valid"),
    )


def land_host_logs(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Append rows whose log_id is not landed yet to ``table`` (partitioned by event_day).

    Rows failing validation are also appended to ``quarantine`` (once per log_id). The
    quarantine is written before the table, while both still show the state before this
    run, so a run that stops part way is simply run again. Re-deliveries carry new log ids
    and are kept. Returns the rows landed by this run.
    """
    typed = typed_host_logs(raw)
    fresh = not_landed(typed, table, "log_id")
    not_landed(fresh.where(~F.col("valid")), quarantine, "log_id").write.mode("append").parquet(quarantine)
    fresh.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(table)
    return fresh
