"""Laws of the jobs whose results SQL cannot state: splits, orders, files, models and sinks."""

from __future__ import annotations

import glob
import os
import re
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsift.operators import custom, ml
from logsift.operators import dataset as data_ops
from logsift.plans import dataset, files, history, monitoring
from logsift.sources import files as file_ops
from logsift.sources.tables import read_table


def test_stratified_split_shares(spark, medium_dir):
    out = dataset.stratified_split(spark, medium_dir)
    labelled = read_table(spark, medium_dir, "labelled_logs").where(F.col("label").isNotNull())
    assert out.count() == labelled.count()
    assert out.select("sample_id").distinct().count() == out.count()
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    for label in {k[0] for k in counts}:
        c = sum(v for (lab, _), v in counts.items() if lab == label)
        for split, share in (("train", 0.75), ("validation", 0.125), ("test", 0.125)):
            assert abs(counts.get((label, split), 0) - c * share) <= 1.0, (label, split)


def test_stratified_split_ignores_partitioning(spark, medium_dir):
    table = read_table(spark, medium_dir, "labelled_logs")
    a = {r["sample_id"]: r["split"] for r in data_ops.stratified_split(table).collect()}
    b = {r["sample_id"]: r["split"] for r in data_ops.stratified_split(table.repartition(13)).collect()}
    assert a == b
    c = {r["sample_id"]: r["split"] for r in data_ops.stratified_split(table, seed=7).collect()}
    assert a != c


def test_shuffle_is_a_seeded_permutation(spark, medium_dir):
    table = read_table(spark, medium_dir, "labelled_logs")
    a = data_ops.shuffle_positions(table, 42)
    positions = sorted(r["position"] for r in a.select("position").collect())
    assert positions == list(range(table.count()))
    first = {r["sample_id"]: r["position"] for r in a.collect()}
    again = {r["sample_id"]: r["position"] for r in data_ops.shuffle_positions(table.repartition(5), 42).collect()}
    other = {r["sample_id"]: r["position"] for r in data_ops.shuffle_positions(table, 43).collect()}
    assert first == again and first != other
    assert sorted(first) != [k for k, _ in sorted(first.items(), key=lambda kv: kv[1])]


def test_generated_labelled_logs(spark, small_dir):
    n = read_table(spark, small_dir, "labelled_logs").count()
    out = dataset.generate_labelled_logs(spark, small_dir)
    rows = out.collect()
    assert len(rows) == n and sorted(r["row_id"] for r in rows) == list(range(n))
    per = {}
    for r in rows:
        per[r["label"]] = per.get(r["label"], 0) + 1
    assert all(v >= n // 5 for v in per.values()) and len(per) == 5
    assert rows == dataset.generate_labelled_logs(spark, small_dir).collect()
    assert all("{" not in r["log"] and r["log"] for r in rows)


def test_missing_model_means_rules_and_corrupt_model_fails(spark, small_dir, scratch):
    from logsift.operators import ml

    assert ml.load_classifier(f"{scratch}/nothing") is None
    os.makedirs(f"{scratch}/bad/metadata")
    with open(f"{scratch}/bad/metadata/part-0", "w") as fh:
        fh.write('{"class_labels": ["a"]}')
    with pytest.raises(Exception):
        ml.load_classifier(f"{scratch}/bad")
    rules = monitoring.load_rules(spark, small_dir)
    logs = read_table(spark, small_dir, "host_logs").select("log_id", "log")
    got = ml.score_hybrid(logs, rules, None).select("backend").distinct().collect()
    assert [r[0] for r in got] == ["heuristic"]


def test_csv_files_with_headers_of_their_own(spark, scratch):
    # Made-up files as different collectors would write them.
    os.makedirs(f"{scratch}/csv dir")
    for name, text in {"a": "log_id,timestamp,source,log\n1,t1,s1,l1\n", "b": "log,log_id,source,timestamp\nl2,2,s2,t2\n", "c": "log_id,source\n3,s3\n"}.items():
        with open(f"{scratch}/csv dir/{name}.csv", "w") as file:
            file.write(text)
    assert sorted(map(tuple, file_ops.read_log_csv(spark, f"{scratch}/csv dir").collect())) == [
        (1, "t1", "s1", "l1"), (2, "t2", "s2", "l2"), (3, None, "s3", "")]


def test_csv_keeps_the_null_marker_as_text(spark, scratch):
    rows = [(1, None, "\\N", "\\N"), (2, "", "\\\\N", "a\\N"), (3, "\\", "\\NN", "\\N\n")]
    file_ops.write_log_csv(spark.createDataFrame(rows, "log_id long, timestamp string, source string, log string"), f"{scratch}/csv")
    assert sorted(map(tuple, file_ops.read_log_csv(spark, f"{scratch}/csv").collect())) == rows


def test_histograms_of_an_empty_table(spark, small_dir):
    from logsift.operators import dataset as ops

    assert ops.length_histograms(spark.createDataFrame([], "len_raw int, words int")).count() == 0


def test_arrival_time_is_utc_in_any_session(spark):
    from logsift.operators.containers import parse_container_lines

    lines = spark.sql("SELECT 1L line_id, 'c' container, timestamp_micros(0) ingested_at, 'oneword' line")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert parse_container_lines(lines, "ingested_at").first()["event_timestamp"] == "1970-01-01T00:00:00.000000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_csv_round_trip(spark, odd_dir, scratch):
    back = files.write_read_log_csv(spark, odd_dir, scratch)
    src = read_table(spark, odd_dir, "host_logs").select(
        "log_id", "timestamp", "source", F.coalesce("log", F.lit("")).alias("log"))
    assert sorted(back.collect()) == sorted(src.collect())


def test_csv_missing_columns(spark, scratch):
    path = f"{scratch}/partial"
    # Made-up rows for the test.
    spark.createDataFrame([("1", "a")], "log_id string, other string").write.option("header", True).csv(path)
    row = files.files.read_log_csv(spark, path).first()
    assert row["log"] == "" and row["source"] is None and row["timestamp"] is None


def test_jsonl_round_trip_is_idempotent(spark, odd_dir, scratch):
    first = sorted(files.write_predictions_jsonl(spark, odd_dir, scratch).collect())
    again = sorted(files.write_predictions_jsonl(spark, odd_dir, scratch).collect())
    src = read_table(spark, odd_dir, "prediction_history").select(*files.JSONL_COLUMNS)
    assert first == sorted(src.collect()) == again
    from logsift import schemas
    assert files.files.read_jsonl(spark, f"{scratch}/none", schemas.PREDICTION_HISTORY).count() == 0


def test_ingest_lands_each_log_once(spark, odd_dir, scratch):
    first = files.ingest_host_logs(spark, odd_dir, scratch)
    n = read_table(spark, odd_dir, "host_logs").count()
    assert first.count() == n
    invalid = first.where(~F.col("valid")).count()
    again = files.ingest_host_logs(spark, odd_dir, scratch)
    assert again.count() == n
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert quarantined == invalid > 0
    assert glob.glob(f"{scratch}/host_logs/event_day=*")


def test_metric_lines_written_as_text(spark, small_dir, scratch):
    lines = history.metric_lines(spark, small_dir, scratch)
    written = spark.read.text(f"{scratch}/metrics")
    assert written.count() == lines.count() == read_table(spark, small_dir, "prediction_history").count()


def test_payload_delivery_through_a_sender(spark, small_dir, scratch):
    outbox = f"{scratch}/sent"
    os.makedirs(outbox)

    def sender(body):
        with open(os.path.join(outbox, f"{abs(hash(body))}.json"), "w") as fh:
            fh.write(body)

    payloads = history.alert_payloads(spark, small_dir, sender=sender)
    assert len(os.listdir(outbox)) == payloads.select("payload").distinct().count()


def test_monitor_run_replaces_its_output(spark, small_dir, scratch):
    first = monitoring.monitor_host_logs(spark, small_dir, scratch).count()
    again = monitoring.monitor_host_logs(spark, small_dir, scratch).count()
    # Each run replaces the earlier output, so the table holds one run's rows.
    n = read_table(spark, small_dir, "host_logs").count()
    assert first == again == n
    assert spark.read.parquet(f"{scratch}/alerts").count() == monitoring.build_alerts(spark, small_dir).count()
    summary = spark.read.json(f"{scratch}/run_summary").first()
    assert summary["processed_logs"] == n


def test_resolve_named_containers(spark, medium_dir):
    from logsift.operators import containers as ops

    lines = read_table(spark, medium_dir, "container_lines")
    current = ops.current_containers(read_table(spark, medium_dir, "container_inventory"))
    # A made-up name that no inventory lists.
    got = ops.resolve_containers(lines, current, ["checkout-api-0", "no-such-container"])
    assert {r["container"] for r in got.select("container").distinct().collect()} <= {"checkout-api-0"}
    assert got.count() == lines.where("container = 'checkout-api-0' AND line <> ''").count()


def test_incremental_ingest_quarantines_new_rows(spark, odd_dir, scratch):
    from logsift.sources import files as file_ops

    raw = read_table(spark, odd_dir, "host_logs")
    cut = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY log_id)")).first()[0]
    table, quarantine = f"{scratch}/t", f"{scratch}/q"
    file_ops.land_host_logs(spark, raw.where(F.col("log_id") <= cut), table, quarantine)
    file_ops.land_host_logs(spark, raw, table, quarantine)
    file_ops.land_host_logs(spark, raw, table, quarantine)
    landed = spark.read.parquet(table)
    assert landed.count() == raw.count() == landed.select("log_id").distinct().count()
    q = spark.read.parquet(quarantine)
    assert q.count() == landed.where(~F.col("valid")).count() == q.select("log_id").distinct().count()


def test_text_log_files(spark, small_dir, scratch):
    from logsift.sources import files as file_ops

    logs = read_table(spark, small_dir, "host_logs").where(F.col("log").isNotNull()).select(
        "log_id", F.regexp_replace("log", r"[\r\n]", " ").alias("log"))
    expected = sorted(r["log"] for r in logs.collect())
    ordered = logs.orderBy("log_id").coalesce(1)
    # One file in log_id order, with two blank lines appended.
    blank = spark.createDataFrame([(10**12, ""), (10**12 + 1, "   ")], "log_id long, log string")
    ordered.unionByName(blank).orderBy("log_id").coalesce(1).select("log").write.text(f"{scratch}/a")
    got = file_ops.read_text_logs(spark, [f"{scratch}/a", f"{scratch}/missing"])
    rows = got.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(len(expected) + 2))
    stripped = [r["log"] for r in rows]
    assert stripped[-2:] == ["", ""]
    assert sorted(stripped[:-2]) == sorted(e.strip(" \t") for e in expected)
    first = [r["log"] for r in logs.orderBy("log_id").limit(3).collect()]
    assert stripped[:3] == [x.strip(" \t") for x in first]
    assert file_ops.read_text_logs(spark, [f"{scratch}/missing"]).count() == 0


def test_texts_are_read_once_for_all_candidates(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(i):
        read.add(1)
        return f"{'disk full' if i % 2 else 'link down'} {i}"

    rows = spark.range(60).select(text("id").alias("log"), (F.col("id") % 2).cast("string").alias("label"))
    one, other = ml.fit_classifiers(rows, [ml.ClassifierSettings(max_iter=5), ml.ClassifierSettings(max_iter=5, binary=True)])
    assert read.value == 60
    assert one.vocab_size == other.vocab_size == 64 and other.settings.binary
    assert ml.score(rows, other).where("prediction <> label").count() == 0


def test_text_logs_of_many_files_share_folders(spark, scratch):
    paths = [f"/var/log/host-{i}/syslog" for i in range(150)] + ["/var/log_a", "/var/log/a"]  # the last two get the same name
    rows = [(i, paths[i % len(paths)], None if i % 7 == 0 else f" line {i} ") for i in range(900)]
    spark.createDataFrame(rows, "log_id long, file_path string, log string").write.parquet(f"{scratch}/host_logs.parquet")
    found = files.read_text_logs(spark, scratch, f"{scratch}/out").collect()
    assert sum(1 for _ in os.walk(f"{scratch}/out/text_logs")) < 20
    by_file = {}
    for r in sorted(found, key=lambda r: r.line_no):
        by_file.setdefault(r.file_path, []).append(r.log)
    wanted = {}
    for _, path, log in rows:
        wanted.setdefault(path, []).append((log or "").strip())
    together = {}
    for path in sorted(by_file, key=lambda path: int(path.split("/")[-2])):  # a log file can go on in the next folder
        together.setdefault(path.split("/")[-1].rstrip("_"), []).extend(by_file[path])
    assert set(together) == {"file=" + re.sub("[^A-Za-z0-9_.-]", "_", path) for path in paths}
    for i in range(150):
        assert together[f"file=_var_log_host-{i}_syslog"] == wanted[paths[i]]
    assert sorted(together["file=_var_log_a"]) == sorted(wanted["/var/log_a"] + wanted["/var/log/a"])


def test_encoding_shuffles_input_rows_once(spark, small_dir, scratch):
    vocab_path = f"{scratch}/vocab"
    dataset.build_vocab(spark, small_dir).write.parquet(vocab_path)
    logs = read_table(spark, small_dir, "host_logs").select("log_id", "log")
    encoded = data_ops.encode_ids(logs, spark.read.parquet(vocab_path), "log_id", "log")
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    # One hash exchange (the narrow input rows by id); the vocabulary is broadcast.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastExchange" in plan
    assert all(len(r["ids"]) == 256 for r in encoded.collect())


def test_vocabulary_ignores_partitioning(spark, medium_dir):
    table = read_table(spark, medium_dir, "labelled_logs")
    a = sorted(data_ops.build_vocab(table).collect())
    b = sorted(data_ops.build_vocab(table.repartition(11)).collect())
    assert a == b
    ids = {r["token_id"] for r in a}
    assert len(ids) == len(a) and {0, 1} <= ids


def test_custom_model_sees_only_unmatched_lines(spark, small_dir, scratch):
    import json
    import uuid

    import numpy as np

    from logsift.operators import custom, ml

    seen_dir = f"{scratch}/seen"
    os.makedirs(seen_dir)
    classes = ["disk_full", "normal_operation"]

    def make_predict_fn():
        def predict(texts):
            with open(os.path.join(seen_dir, uuid.uuid4().hex), "w") as fh:
                json.dump([str(t) for t in texts], fh)
            return np.tile(np.array([0.25, 0.75]), (len(texts), 1))
        return predict

    model = custom.CustomModel(make_predict_fn, classes, batch_size=64)
    rules = monitoring.load_rules(spark, small_dir)
    logs = read_table(spark, small_dir, "host_logs").select("log_id", "log")
    out = ml.score_hybrid(logs, rules, model, stage_dir=f"{scratch}/stage").collect()
    seen = []
    for name in os.listdir(seen_dir):
        with open(os.path.join(seen_dir, name)) as fh:
            seen.extend(json.load(fh))
    explicit = {r["log_id"]: r for r in monitoring.classify_explicit(spark, small_dir).collect()}
    texts = {r["log_id"]: r["log"] or "" for r in logs.collect()}
    unmatched = sorted(texts[k] for k, e in explicit.items() if e["prediction"] is None)
    assert sorted(seen) == unmatched
    modelled = [r for r in out if r["backend"] == "model"]
    assert len(modelled) == len(unmatched)
    assert all(r["prediction"] == "normal_operation" and abs(r["confidence"] - 0.75) < 1e-12 for r in modelled)
