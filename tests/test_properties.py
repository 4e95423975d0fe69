"""Property tests: the JVM expressions agree with small Python models written from the rules.

Python's ``re`` treats ``\\b``, ``\\w``, ``\\d`` and ``\\s`` as Unicode for text, which is the
behaviour the jobs promise; the generated text mixes ASCII with Unicode digits, letters,
marks and spaces where the two regex dialects would otherwise differ.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsift.functions.text import clean_text, tokens, word_count
from logsift.operators import rules as rule_ops
from logsift.plans.monitoring import load_rules

ALPHABET = list("0123456789abcdeZz .-_:/\t\n\r") + [
    "é", "Ж", "日", "٣", "²", "́", " ", " ", "　", "\x1c", "\u0085", "😀", "İ",
]
WORDS = ["disk", "memory", "timeout", "perf:", "sudo", "auth", "oom", "2024-01-15", "10.0.0.1", "123456",
         "service", "heap", "connection", "inode", "mount"]

texts = st.lists(
    st.lists(st.one_of(st.sampled_from(ALPHABET), st.sampled_from(WORDS)), max_size=12).map("".join),
    min_size=30, max_size=60)


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


# Made-up lines with the cleaned text and the tokens worked out by hand.
LINES = [
    ("2026-03-01T10:00:00Z Disk FULL at 10.0.0.12", "disk full at ip_addr", ["2026", "-", "03", "-", "01T10", ":", "00", ":", "00Z", "Disk", "FULL", "at", "10", ".", "0", ".", "0", ".", "12"]),
    ("  id 123456,\tretry 1234 ", "id num_id, retry 1234", ["id", "123456", ",", "retry", "1234"]),
    ("Échec_réseau!\r\n", "échec_réseau!", ["Échec_réseau", "!"]),
    ("", "", []),
]


def test_cleaning_and_tokens(spark):
    lines = [line for line, _, _ in LINES]
    assert spark_values(spark, lines, clean_text) == [cleaned for _, cleaned, _ in LINES]
    assert spark_values(spark, lines, tokens) == [wanted for _, _, wanted in LINES]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts)
def test_words_are_what_white_space_parts(spark, values):
    assert spark_values(spark, values, word_count) == [len(v.split()) for v in values]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts)
def test_rule_scores_match_model(spark, small_dir, values):
    rules = load_rules(spark, small_dir)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "log_id long, log string")
    got = [list(r["scores"]) for r in rule_ops.score_rules(df, rules).orderBy("log_id").collect()]
    expected = []
    for v in values:
        low = v.lower()
        scores = []
        for cls in rules.classes:
            hits = [r.weight for r in rules.rules if r.cause == cls and re.search(r.pattern, low)]
            scores.append(max([0.01, *hits]))
        expected.append(scores)
    assert got == expected
