"""Alert rates, latency summaries, mentions, precedents and doubtful labels against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import re
import threading
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsift.operators import custom, latency
from logsift.operators.incidents import recurring_sequences
from logsift.operators.mentions import mentioned_names
from logsift.operators.rates import rate_changes, steady_stretches
from logsift.plans import history
from logsift.sources.tables import read_table


def cost(counts: list[int], start: int, stop: int) -> float:
    alerts = sum(counts[start:stop])
    return 10 - (alerts * math.log(alerts / (stop - start)) if alerts else 0)


def least_cost(counts: list[int]) -> float:
    best = [0.0]
    for stop in range(1, len(counts) + 1):
        best.append(min(best[start] + cost(counts, start, stop) for start in range(stop)))
    return best[-1]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 0, 1, 2, 9, 40]), st.integers(1, 8)), min_size=1, max_size=12))
def test_stretches_cost_the_least(runs):
    counts = [n for n, hours in runs for _ in range(hours)]
    found = steady_stretches(np.array(counts))
    assert [start for start, _ in found] == [0, *(stop for _, stop in found[:-1])] and found[-1][1] == len(counts)
    assert sum(cost(counts, *stretch) for stretch in found) == pytest.approx(least_cost(counts), abs=1e-6)


def test_planted_rate_change(spark):
    rows = [("web", "disk_full", hour) for hour in range(100, 200) for _ in range(1 if hour < 150 else 8)]
    rows += [("db", "disk_full", hour) for hour in range(100, 200)]
    found = rate_changes(spark.createDataFrame(rows, "source string, prediction string, hour long"), 100, 199)
    got = sorted((r.source, r.starts_at, r.hours, r.alerts, r.rate, r.previous_rate) for r in found.collect())
    start = dt.datetime(1970, 1, 1)
    assert got == [("db", start + dt.timedelta(hours=100), 100, 100, 1.0, None), ("web", start + dt.timedelta(hours=100), 50, 50, 1.0, None),
                   ("web", start + dt.timedelta(hours=150), 50, 400, 8.0, 1.0)]


def within(values: np.ndarray, value: float, share: float) -> bool:
    return value in values and (values < value).mean() <= share + 0.005 and (values <= value).mean() >= share - 0.005


def test_latency_summaries(spark, medium_dir, scratch):
    rows = read_table(spark, medium_dir, "prediction_history").where("latency_ms IS NOT NULL AND NOT isnan(latency_ms)").select(
        F.to_date("processed_at").alias("day"), "latency_ms").toPandas()
    days = sorted(rows["day"].unique())
    first, last = days[3], days[10]
    for range_ in ((None, None), (first, last), (first, first)):
        chosen = rows[(rows["day"] >= (range_[0] or days[0])) & (rows["day"] <= (range_[1] or days[-1]))]
        found = history.latency_quantiles(spark, medium_dir, *range_, store=f"{scratch}/store").collect()
        assert {r.day for r in found} == {None, *chosen["day"]}
        for r in found:
            values = (chosen if r.day is None else chosen[chosen["day"] == r.day])["latency_ms"].to_numpy()
            assert r.predictions == len(values) and r.p50 <= r.p95 <= r.p99
            assert within(values, r.p50, 0.5) and within(values, r.p95, 0.95) and within(values, r.p99, 0.99)
    assert history.latency_quantiles(spark, medium_dir, dt.date(1999, 1, 1), dt.date(1999, 1, 2)).count() == 0


def test_new_days_are_added_without_the_old(spark, scratch):
    def rows(*values):
        return spark.createDataFrame([(dt.datetime(2026, 1, day, 12), float(ms)) for day, ms in values], "processed_at timestamp, latency_ms double")

    latency.add_days(spark, rows((1, 5), (2, 7)), f"{scratch}/store")
    # The first day is no longer there to be read; the second got another row.
    latency.add_days(spark, rows((2, 7), (2, 9), (3, 11)), f"{scratch}/store")
    found = {r.day and r.day.day: (r.predictions, r.p99) for r in latency.latency_quantiles(spark, f"{scratch}/store").collect()}
    assert found == {1: (1, 5.0), 2: (2, 9.0), 3: (1, 11.0), None: (4, 11.0)}


def test_latency_sketches_of_many_rows(spark, scratch):
    rows = spark.range(400_000).select(
        F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") % 4 * 86_400).alias("processed_at"), F.exp(F.rand(3) * 9).alias("latency_ms"))
    rows.write.parquet(f"{scratch}/rows")
    latency.add_days(spark, spark.read.parquet(f"{scratch}/rows"), f"{scratch}/store")
    values = spark.read.parquet(f"{scratch}/rows").toPandas()["latency_ms"].to_numpy()
    whole = latency.latency_quantiles(spark, f"{scratch}/store").where("day IS NULL").first()
    assert within(values, whole.p50, 0.5) and within(values, whole.p95, 0.95) and within(values, whole.p99, 0.99)


def test_mentions_equal_a_plain_search(spark):
    names = ["web-1", "web-10", "db.internal", "internal", "***", ".cache", "my host", "é-1", r"a\e", r"x\E.y"]
    lines = [("web-1", "WEB-1 calls web-10, db.internal and web-10"), ("b", "xdb.internal db.internals db-internal"), ("b", None), ("b", ""),
             ("b", "a***b *** c"), ("b", "a.cache"), ("b", "see .cache/x in my host"), ("b", "É-1 xé-1 é-1é"), ("b", "web-1_ web-1. web-1"),
             ("b", r"A\E or x\e.y")]
    names = [name.lower() for name in names]
    expected = {}
    for source, log in lines:
        for name in names:
            if name != source and re.search(rf"(?<![\w-]){re.escape(name)}(?![\w-])", (log or "").lower()):
                expected[source, name] = expected.get((source, name), 0) + 1
    found = mentioned_names(spark.createDataFrame(lines, "source string, log string"), spark.createDataFrame([(n,) for n in names], "name string"))
    assert {(r.source, r.mentioned): r.lines for r in found.collect()} == expected and len(expected) > 8


def test_sequences_without_incidents(spark, scratch):
    spark.createDataFrame([], "causes array<string>").write.parquet(f"{scratch}/none")
    assert recurring_sequences(spark.read.parquet(f"{scratch}/none"), 2).count() == 0


def test_term_model_is_not_slowed_by_one_long_line():
    predict = custom.term_model({"disk": ["Disk", "full"], "network": ["timeout"]}).make_predict_fn()
    texts = np.array([*["disk FULL"] * 1_000, "x" * 200_000, "a timeout", ""], dtype=object)
    tracemalloc.start()
    found = predict(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.argmax(axis=1).tolist() == [0] * 1_001 + [1, 0]
    assert np.allclose(found[0], np.exp([2, 0]) / np.exp([2, 0]).sum()) and most < 10_000_000
