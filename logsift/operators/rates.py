"""When the rate of alerts shifted: each series of hourly counts is cut into stretches of steady rate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

HOUR_SECONDS = 3600
STRETCH_COST = 10.0


def hour_of(time: Column | str) -> Column:
    """Whole hours since 1970, UTC."""
    return F.floor(F.unix_seconds(time) / HOUR_SECONDS)


def steady_stretches(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut hourly ``counts`` into stretches [start, stop) of steady rate.

    The sum of STRETCH_COST - a * ln(a / h) over all stretches (a alerts in h hours, the Poisson
    likelihood of one rate) is the smallest there is. A cut between two equal counts is never
    better than both cuts at the ends of their run, so only places where the count changes are
    tried, and a start that has fallen behind a later one by more than a stretch costs is given up.
    """
    edges = np.concatenate([[0], np.flatnonzero(np.diff(counts)) + 1, [len(counts)]])
    before = np.concatenate([[0], np.cumsum(counts)])[edges].astype(np.float64)
    best, begun = np.zeros(len(edges)), np.zeros(len(edges), dtype=np.int64)
    starts = np.zeros(1, dtype=np.int64)
    for stop in range(1, len(edges)):
        alerts, hours = before[stop] - before[starts], edges[stop] - edges[starts]
        costs = best[starts] - alerts * np.log(np.maximum(alerts, 1) / hours)
        least = int(np.argmin(costs))
        best[stop], begun[stop] = costs[least] + STRETCH_COST, starts[least]
        starts = np.append(starts[costs <= best[stop]], stop)
    found, stop = [], len(edges) - 1
    while stop:
        found.append((int(edges[begun[stop]]), int(edges[stop])))
        stop = begun[stop]
    return found[::-1]


def rate_changes(alerts: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Stretches of steady alert rate per source and prediction, from ``first_hour`` to ``last_hour``.

    ``alerts`` has source, prediction and ``hour`` (see ``hour_of``). They are counted per hour in every
    task first; a series then has one entry for each hour with alerts, however many there are.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("hours", pa.int64()), ("alerts", pa.int64())]))

    @arrow_udf("array<struct<start:long,hours:long,alerts:long>>")
    def cut(series: pa.Array) -> pa.Array:
        out = []
        for entries in series.to_pylist():
            counts = np.zeros(last_hour - first_hour + 1, dtype=np.int64)
            counts[[e["hour"] - first_hour for e in entries]] = [e["alerts"] for e in entries]
            out.append([{"start": first_hour + a, "hours": b - a, "alerts": int(counts[a:b].sum())} for a, b in steady_stretches(counts)])
        return pa.array(out, kind)

    keys = ["source", "prediction"]
    hourly = alerts.groupBy(*keys, "hour").agg(F.count("*").alias("alerts"))
    series = hourly.groupBy(*keys).agg(F.collect_list(F.struct("hour", "alerts")).alias("series"))
    found = series.select(*keys, cut("series").alias("found")).select(*keys, "found", F.posexplode("found").alias("at", "now"))

    def rate(stretch: Column) -> Column:
        return stretch["alerts"] / stretch["hours"]

    return found.select(
        *keys, F.timestamp_seconds(F.col("now.start") * HOUR_SECONDS).alias("starts_at"), "now.hours", "now.alerts",
        rate(F.col("now")).alias("rate"), rate(F.get("found", F.col("at") - 1)).alias("previous_rate"))
