"""Goldens for cleaning, tokens, rule classification, display formats and catalog defaults.

Every input line here is made up for the test.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from logsift.functions.formatting import join_actions, parse_event_time, percent_text, title_words
from logsift.functions.text import char_count, clean_text, tokens, word_count
from logsift.operators import rules as rule_ops
from logsift.operators.rules import RuleSet
from logsift.plans.monitoring import load_rules


@pytest.fixture(scope="module")
def rules(spark, small_dir) -> RuleSet:
    return load_rules(spark, small_dir)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_examples(spark):
    got = one_column(spark, [
        "job 12345 on 999.1.1.1 took 30000ms",
        "2024-01-15 pool ZFS degraded",
        "2024-01-15T10:30:45Z  ERROR\tDisk\r\nfull",
        "no date here Z",
        "2024-01-15 but never a capital zed",
        None,
        "1.2.3.4 5.6.7.8 12345 67890",
        "id_12345 x12345 12345_y 123456",
        "  Ünïcode  ＡＢＣ  ",
        "line one 2024-01-15 spans\nlines Z end",
    ], clean_text)
    assert got == [
        "job num_id on ip_addr took 30000ms",
        "fs degraded",
        "error disk full",
        "no date here z",
        "2024-01-15 but never a capital zed",
        "",
        "ip_addr ip_addr num_id num_id",
        "id_12345 x12345 12345_y num_id",
        "ünïcode ａｂｃ",
        "line one end",
    ]


def test_tokens_example(spark):
    got = one_column(spark, ["2024-01-15T10:30:45Z ERROR", "", "   ", None, "été→ok", "a_b-c"], tokens)
    assert got == [
        ["2024", "-", "01", "-", "15T10", ":", "30", ":", "45Z", "ERROR"], [], [], [],
        ["été", "→", "ok"], ["a_b", "-", "c"],
    ]


def test_lengths_count_code_points_and_space_runs(spark):
    assert one_column(spark, ["héllo wörld", "", None, "a\tb  c\n", "😀 x"], char_count) == [11, 0, 0, 7, 3]
    assert one_column(spark, ["héllo wörld", "", None, "a\tb  c\n", "😀 x"], word_count) == [2, 0, 0, 3, 2]


def test_percent_rounds_half_even_on_binary_value(spark):
    got = one_column(spark, [0.9515, 0.78125, 1.0, 0.0, None, 0.123456], percent_text, "double")
    assert got == ["95.15%", "78.12%", "100.00%", "0.00%", None, "12.35%"]


def test_actions_join(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(join_actions("v")).collect()] == ["a | b", "", None]


def test_title_words(spark):
    got = one_column(spark, ["cache_miss", "http5xx", "db-down_now"], title_words)
    assert got == ["Cache Miss", "Http5Xx", "Db-Down Now"]


def test_event_time_parse(spark):
    got = one_column(spark, [
        "2026-03-01T01:11:47+02:00", "2026-03-01 00:11:35", "2026-03-01T00:36:30.624826009Z", "",
        None, "not-a-time", "2026-02-30T25:61:00Z", "2026-03-01T00:00Z",
    ], lambda c: F.date_format(parse_event_time(c), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    assert got == [
        "2026-02-28 23:11:47.000000", "2026-03-01 00:11:35.000000", "2026-03-01 00:36:30.624826", None,
        None, None, None, "2026-03-01 00:00:00.000000",
    ]


CLASSIFY_EXAMPLES = [
    ("nothing to see", "normal_operation", 0.6 / 0.65),
    ("disk space low after connection timeout", "disk_full", 0.98 / 2.0),
    ("cheap flights", "memory_leak", 0.82 / 0.87),
    ("perf: interrupt took too long", "normal_operation", 0.6 / 0.65),
    ("perf:x", "resource_exhaustion", 0.7 / 0.75),
    ("service reloaded", "normal_operation", 0.55 / 0.6),
    ("AUTHENTICATION FAILED for root", "authentication_error", 0.95 / 1.0),
    ("sudo: session opened", "authentication_error", 0.72 / 0.77),
    ("pseudo timeout", "network_failure", 0.84 / 0.89),
    ("écran disk éteint", "disk_full", 0.8 / 0.85),
    ("édisk", "normal_operation", 0.6 / 0.65),
    ("", "normal_operation", 0.6 / 0.65),
    (None, "normal_operation", 0.6 / 0.65),
]


def test_classify_rules_examples(spark, rules):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CLASSIFY_EXAMPLES)], "log_id long, log string")
    got = {r["log_id"]: r for r in rule_ops.classify_rules(df, rules).collect()}
    for i, (text, cls, conf) in enumerate(CLASSIFY_EXAMPLES):
        row = got[i]
        assert abs(sum(row["probabilities"]) - 1.0) < 1e-12
        assert row["prediction"] == cls, text
        assert abs(row["confidence"] - conf) < 1e-9, text


def test_ties_go_to_lower_class_index(spark, rules):
    # 'disk space low' (disk_full 0.98) and 'memory leak' (memory_leak 0.98) tie.
    df = spark.createDataFrame([(1, "disk space low and memory leak")], "log_id long, log string")
    row = rule_ops.classify_rules(df, rules).first()
    assert row["prediction"] == "disk_full"
    top = rule_ops.top_k_classes(rule_ops.classify_rules(df, rules), rules, 3).orderBy("rank").collect()
    # Equal probabilities rank the higher class index first.
    assert [r["cls"] for r in top[:2]] == ["memory_leak", "disk_full"]


def test_explicit_abstains_without_a_rule(spark, rules):
    df = spark.createDataFrame([(1, "nothing here"), (2, "service reloaded")], "log_id long, log string")
    got = {r["log_id"]: r for r in rule_ops.classify_explicit(df, rules).collect()}
    assert got[1]["prediction"] is None and got[1]["confidence"] is None
    assert got[2]["prediction"] == "normal_operation"


def test_rule_path_has_no_python_and_no_shuffle(spark, small_dir, rules):
    from logsift.sources.tables import read_table

    logs = read_table(spark, small_dir, "host_logs")
    plan = rule_ops.classify_rules(logs, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_alert_filter_runs_each_pattern_once(spark, small_dir):
    from logsift.plans.monitoring import predictions
    from logsift.operators.monitoring import build_alerts

    plan = build_alerts(predictions(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    # 18 of the 46 rules need a boundary check; each appears once in the plan.
    assert plan.count("RLIKE") == 18


@pytest.mark.parametrize("classify", [rule_ops.classify_explicit, rule_ops.classify_rules])
def test_generated_code_is_short_enough_to_be_compiled(spark, small_dir, rules, classify, capsys):
    """The JVM only interprets methods of over 8,000 bytes, which takes several times as long."""
    logs = spark.read.parquet(f"{small_dir}/host_logs.parquet").select("log_id", "log")
    classify(logs, rules).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8_000
