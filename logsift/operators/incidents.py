"""What belongs together among alerts: incidents, orders of causes that recur in them, and notifications with silence between."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
INCIDENT_GAP_SECONDS = 5 * 60
SILENCE_SECONDS = 60 * 60


def group_incidents(alerts: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS) -> DataFrame:
    """Group each source's alerts into incidents: an alert later than the gap after the one before starts a new one.

    Takes source, time, log_id and prediction. Returns source, started_at, ended_at, the
    log_id and prediction (``root_cause``) of the first alert, the distinct predictions in
    order of first appearance (``causes``) and the number of ``alerts``.

    Alerts inside one span of the gap's length always belong together. They are first counted
    per span, partially in every task; only spans are then put in order per source, and a
    source has no more of them than the covered time allows, however many alerts it raises.
    """
    gap = gap_seconds * MICROS
    micros = F.unix_micros("time")
    per_cause = alerts.groupBy("source", (micros - F.pmod(micros, F.lit(gap))).alias("span"), "prediction").agg(
        F.min(F.struct("time", "log_id")).alias("first"), F.max("time").alias("last"), F.count("*").alias("alerts"))
    spans = per_cause.groupBy("source", "span").agg(
        F.min("first.time").alias("start"), F.max("last").alias("end"), F.sum("alerts").alias("alerts"),
        F.collect_list(F.struct("first", "prediction")).alias("causes"))
    in_order = Window.partitionBy("source").orderBy("span")
    apart = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order)) > gap
    numbered = spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "incident", F.sum("apart").over(in_order))
    incidents = numbered.groupBy("source", "incident").agg(
        F.min("start").alias("started_at"), F.max("end").alias("ended_at"), F.sum("alerts").alias("alerts"),
        F.array_sort(F.flatten(F.collect_list("causes"))).alias("seen"))
    return incidents.select(
        "source", "started_at", "ended_at", F.col("seen")[0]["first"]["log_id"].alias("first_log_id"),
        F.col("seen")[0]["prediction"].alias("root_cause"),
        F.array_distinct(F.transform("seen", lambda c: c["prediction"])).alias("causes"), "alerts")


def recurring_sequences(incidents: DataFrame, support: int) -> DataFrame:
    """Orders in which two or more causes follow one another in at least ``support`` incidents.

    ``incidents`` is a stored table with ``causes``, the distinct causes of each in order of appearance; others may
    stand between those of a sequence. ``followed_share`` tells in how many of the incidents
    that contain all but the last cause, in this order, the last one follows.
    """
    total, longest = incidents.agg(F.count("*"), F.max(F.size("causes"))).first()
    steps = incidents.select(F.transform("causes", lambda cause: F.array(cause)).alias("sequence"))
    # The miner rounds a share of all rows up to a count, so half a row less gives exactly the support.
    miner = PrefixSpan(minSupport=min(1.0, (support - 0.5) / max(total, 1)), maxPatternLength=max(longest or 0, 1))
    found = miner.findFrequentSequentialPatterns(steps).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("incidents"))
    shorter = found.select(F.col("sequence").alias("before"), F.col("incidents").alias("begun"))
    return found.where(F.size("sequence") > 1).join(
        shorter, F.slice("sequence", 1, F.size("sequence") - 1) == F.col("before")).select(
        "sequence", "incidents", (F.col("incidents") / F.col("begun")).alias("followed_share"))


NOTICE_SCHEMA = "source string, prediction string, log_id long, at long, suppressed long"


def choose_notifications(alerts: DataFrame, state: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Which alerts to send: the first of each source and prediction, then none until the silence is over.

    ``alerts`` has source, prediction, log_id and processed_at; ``state`` has, per source and
    prediction seen before, ``sent_at`` (microseconds) and ``suppressed`` (alerts held back since).
    Returns one row per sent alert (log_id, its time ``at``, alerts suppressed before it) and,
    with a null log_id, the new state of every source and prediction among ``alerts``.

    Each decision depends on the one before, so the narrow rows of one source and prediction
    pass through one task in log_id order. They are sorted by Spark, which spills, and read
    batch by batch, so the task's memory does not grow with them.
    """
    silence = silence_seconds * MICROS

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, sent_at, held = None, None, 0
        for batch in batches:
            out = []
            starts = np.flatnonzero((batch[["source", "prediction"]] != batch[["source", "prediction"]].shift()).any(axis=1))
            for first, stop in zip(starts, [*starts[1:], len(batch)]):
                part = batch.iloc[first:stop]
                now = part["source"].iloc[0], part["prediction"].iloc[0]
                if now != key:
                    if key is not None:
                        out.append((*key, None, sent_at, held))
                    known = part["sent_at"].iloc[0]
                    key, sent_at, held = now, None if pd.isna(known) else int(known), int(part["suppressed"].fillna(0).iloc[0])
                latest, ids, at = np.maximum.accumulate(part["at"].to_numpy()), part["log_id"].to_numpy(), 0
                while True:  # the first alert past the silence is where the latest time so far passes it
                    due = at if sent_at is None else max(at, int(np.searchsorted(latest, sent_at + silence)))
                    if due >= len(part):
                        held += len(part) - at
                        break
                    sent_at = int(latest[due])
                    out.append((*key, int(ids[due]), sent_at, held + due - at))
                    at, held = due + 1, 0
            yield _notices(out)
        if key is not None:
            yield _notices([(*key, None, sent_at, held)])

    keys = ["source", "prediction"]
    rows = alerts.select(*keys, "log_id", F.unix_micros("processed_at").alias("at")).join(
        state.select(*keys, "sent_at", "suppressed"), keys, "left")
    return rows.repartition(*keys).sortWithinPartitions(*keys, "log_id").mapInPandas(choose, NOTICE_SCHEMA)


def _notices(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["source", "prediction", "log_id", "at", "suppressed"])
    return frame.astype({"log_id": "Int64", "at": "Int64", "suppressed": "Int64"})
