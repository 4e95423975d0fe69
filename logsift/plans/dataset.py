"""Dataset jobs over the labelled training table: profiles, labels, order, splits, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import dataset as ops
from logsift.plans import sql_parts as sql
from logsift.sources.generator import generate_labelled_logs as generate
from logsift.sources.tables import read_table

SHUFFLE_SEED = 42


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_logs")


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.text_lengths(labelled(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.label_distribution(labelled(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dataset_summary(labelled(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cleaning_impact(text_lengths(spark, data_dir))


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.text_stats(text_lengths(spark, data_dir))


def length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.length_histograms(text_lengths(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.encode_labels(labelled(spark, data_dir))


def shuffle_labelled_logs(spark: SparkSession, data_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    return ops.shuffle_positions(labelled(spark, data_dir), seed).select("sample_id", "log", "label", "position")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = ops.SPLIT_SEED) -> DataFrame:
    return ops.stratified_split(labelled(spark, data_dir), seed).select("sample_id", "label", "split")


def build_vocab(spark: SparkSession, data_dir: str, min_freq: int = 2) -> DataFrame:
    return ops.build_vocab(labelled(spark, data_dir), "sample_id", "log", min_freq)


def encode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host log lines encoded with the training vocabulary (min_freq 2)."""
    vocab = build_vocab(spark, data_dir)
    logs = read_table(spark, data_dir, "host_logs").select("log_id", "log")
    return ops.encode_ids(logs, vocab, "log_id", "log")


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = build_vocab(spark, data_dir)
    return ops.prepare_dataset(labelled(spark, data_dir), vocab)


def generate_labelled_logs(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A synthetic table the size of the stored labelled table, equal shares over fault causes."""
    n = labelled(spark, data_dir).select(F.count(F.lit(1))).collect()[0][0]
    return generate(spark, n, seed)


# Reference SQL (DuckDB, tables registered as views under their names). Tests compute the
# same results this second way and compare.

TEXT_LENGTHS_SQL = f"""SELECT sample_id, length(coalesce(log, ''))::INTEGER AS len_raw,
  length({sql.clean_sql('log')})::INTEGER AS len_clean, {sql.word_count_sql('log')}::INTEGER AS words
FROM labelled_logs"""

LABEL_DISTRIBUTION_SQL = """SELECT label, count(*)::BIGINT AS count, count(*) / sum(count(*)) OVER () AS share
FROM labelled_logs GROUP BY label"""

DATASET_SUMMARY_SQL = """WITH per AS (SELECT label, count(*) AS n FROM labelled_logs GROUP BY label)
SELECT (SELECT count(*) FROM labelled_logs)::BIGINT AS rows,
  (SELECT count(DISTINCT label) FROM labelled_logs)::BIGINT AS labels,
  (SELECT avg(length(coalesce(log, ''))) FROM labelled_logs) AS mean_length,
  coalesce((SELECT count(*) >= 2 AND stddev_samp(n) < 50 FROM per WHERE label IS NOT NULL), false) AS balanced"""

CLEANING_IMPACT_SQL = f"""SELECT avg(len_raw) AS mean_raw, avg(len_clean) AS mean_clean,
  CASE WHEN avg(len_raw) <> 0 THEN (1 - avg(len_clean) / avg(len_raw)) * 100 END AS reduction_pct
FROM ({TEXT_LENGTHS_SQL})"""

TEXT_STATS_SQL = f"""SELECT avg(len_raw) AS mean_chars, max(len_raw)::INTEGER AS max_chars, avg(words) AS mean_words
FROM ({TEXT_LENGTHS_SQL})"""

LENGTH_HISTOGRAMS_SQL = f"""WITH v AS (
  SELECT 'chars' AS measure, len_raw::DOUBLE AS v FROM ({TEXT_LENGTHS_SQL})
  UNION ALL SELECT 'words', words::DOUBLE FROM ({TEXT_LENGTHS_SQL})),
r AS (SELECT measure, min(v) AS lo0, max(v) AS hi0 FROM v GROUP BY measure),
rr AS (SELECT measure, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, hi0 FROM r),
bins AS (SELECT rr.measure, b.b::INTEGER AS bin, rr.lo + (b.b - 1) * ((rr.hi - rr.lo) / 35) AS lower,
           rr.lo + b.b * ((rr.hi - rr.lo) / 35) AS upper, rr.hi0
         FROM rr CROSS JOIN range(1, 36) b(b))
SELECT bins.measure, bins.bin, bins.lower, bins.upper, count(*)::BIGINT AS count
FROM bins JOIN v ON v.measure = bins.measure
  AND ((v.v >= bins.lower AND v.v < bins.upper) OR (bins.bin = 35 AND v.v >= bins.upper)
       OR (bins.bin = 1 AND v.v < bins.lower))
GROUP BY ALL"""

ENCODE_LABELS_SQL = """SELECT sample_id, lower(trim(label)) AS label,
  (dense_rank() OVER (ORDER BY lower(trim(label))) - 1)::INTEGER AS label_id
FROM labelled_logs WHERE label IS NOT NULL"""

BUILD_VOCAB_SQL = f"""WITH t AS (
  SELECT sample_id, unnest({sql.tokens_sql('log')}) AS token,
    generate_subscripts({sql.tokens_sql('log')}, 1) AS pos
  FROM labelled_logs),
per AS (SELECT token, count(*) AS freq, min((sample_id, pos)) AS first FROM t GROUP BY token),
ranked AS (SELECT token, freq, row_number() OVER (ORDER BY first) - 1 AS rank FROM per)
SELECT token, (rank + 2)::INTEGER AS token_id, freq::BIGINT AS freq FROM ranked WHERE freq >= 2
UNION ALL SELECT '<PAD>', 0, NULL UNION ALL SELECT '<UNK>', 1, NULL"""


def _encode_sql(rows: str, id_col: str, text: str) -> str:
    """SQL encoding ``text`` of ``rows`` into 256 vocabulary ids (unknown 1, padding 0)."""
    return f"""WITH vocab AS ({BUILD_VOCAB_SQL}),
src AS ({rows}),
t AS (SELECT {id_col} AS id, unnest({sql.tokens_sql(text)}[1:256]) AS token,
        generate_subscripts({sql.tokens_sql(text)}[1:256], 1) AS pos FROM src),
ids AS (SELECT t.id, list(coalesce(v.token_id, 1) ORDER BY t.pos) AS ids
        FROM t LEFT JOIN vocab v ON v.token = t.token GROUP BY t.id)"""


ENCODE_LOGS_SQL = _encode_sql("SELECT * FROM host_logs", "log_id", "log") + """
SELECT h.log_id, list_resize(coalesce(i.ids, []::INTEGER[]), 256, 0)::INTEGER[] AS ids
FROM host_logs h LEFT JOIN ids i ON i.id = h.log_id"""

PREPARE_DATASET_SQL = _encode_sql(
    f"SELECT sample_id, {sql.clean_sql('log')} AS cleaned, label FROM labelled_logs", "sample_id", "cleaned") + """
SELECT s.sample_id, s.cleaned, list_resize(coalesce(i.ids, []::INTEGER[]), 256, 0)::INTEGER[] AS ids, s.label
FROM src s LEFT JOIN ids i ON i.id = s.sample_id"""
