"""Daily latency summaries that answer for any range of days.

A summary holds a KLL sketch, a sample of the day's values from which quantiles can be read
within a small error of rank. Sketches of several days merge into one of the whole range, so
the predictions themselves are read once, when their day is summarised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.formatting import utc_date

# About 100 KB a day; ranks are then off by some 0.1 %, and 0.5 % is promised.
SKETCH_SIZE = 4096
SUMMARY_SCHEMA = "day date, predictions long, sketch binary, run long"


def add_days(spark: SparkSession, history: DataFrame, store: str) -> None:
    """Summarise the days of ``history`` that the folder ``store`` lacks.

    The last stored day may have been incomplete, so it is summarised again, under a higher run number;
    earlier days are not read. Rows without a latency don't count. One run at a time may write to a store.
    """
    spark.createDataFrame([], SUMMARY_SCHEMA).write.mode("ignore").parquet(store)
    last_day, last_run = spark.read.schema(SUMMARY_SCHEMA).parquet(store).agg(F.max("day"), F.max("run")).first()
    if last_day is not None:
        history = history.where(F.col("processed_at") >= F.lit(dt.datetime.combine(last_day, dt.time(), dt.timezone.utc)))
    known = history.where(F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms"))
    known.groupBy(utc_date("processed_at").alias("day")).agg(
        F.count("*").alias("predictions"), F.kll_sketch_agg_double("latency_ms", F.lit(SKETCH_SIZE)).alias("sketch"),
        F.lit((last_run or 0) + 1).cast("long").alias("run")).write.mode("append").parquet(store)


def latency_quantiles(spark: SparkSession, store: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Predictions, p50, p95 and p99 of each stored day in the range, and of the whole range (day null)."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(store)
    if first_day is not None:
        stored = stored.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        stored = stored.where(F.col("day") <= F.lit(last_day))
    days = stored.groupBy("day").agg(F.max_by(F.struct("predictions", "sketch"), "run").alias("latest")).select("day", "latest.*")
    merged = days.rollup("day").agg(F.sum("predictions").alias("predictions"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("day", "predictions", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}") for q in (50, 95, 99)))
