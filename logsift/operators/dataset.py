"""Labelled-data preparation: profiling, label ids, shuffling, splitting, vocabulary, encoding.

All of it runs as grouped aggregates, joins and bucketed ranks (see ``ranking``); nothing is
collected except a handful of scalars (a minimum and maximum, or the largest id) used to
shape a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.text import char_count, clean_text, tokens, word_count
from logsift.operators.ranking import dense_rank_by, hash_bucket, hash_order_key
from logsift.session import checkpoint_root

PAD, PAD_ID = "<PAD>", 0
UNK, UNK_ID = "<UNK>", 1
FIRST_TOKEN_ID = 2
MAX_LENGTH = 256
HISTOGRAM_BINS = 35
BALANCE_STDDEV = 50.0
SPLIT_SEED = 42
VALIDATION_SHARE = 0.125
TEST_SHARE = 0.125
ORDER_BUCKETS = 4096


def normal_label(col: str = "label"):
    """Labels as classes: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


# Profiling


def text_lengths(df: DataFrame, id_col: str = "sample_id", text_col: str = "log") -> DataFrame:
    return df.select(
        id_col,
        char_count(text_col).alias("len_raw"),
        char_count(clean_text(text_col)).alias("len_clean"),
        word_count(text_col).alias("words"),
    )


def label_distribution(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows and share of rows per stored label value (null is its own group)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label_col, "count", (F.col("count") / total).alias("share"))


def dataset_summary(df: DataFrame, label_col: str = "label", text_col: str = "log") -> DataFrame:
    """Rows, distinct labels, mean length, and balance (sample std of class sizes < 50)."""
    per_label = df.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(char_count(text_col)).alias("chars"))
    labelled = F.col(label_col).isNotNull()
    agg = per_label.agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_if(labelled).cast("long").alias("labels"),
        (F.sum("chars") / F.sum("n")).alias("mean_length"),
        F.stddev_samp(F.when(labelled, F.col("n"))).alias("_std"),
    )
    return agg.select("rows", "labels", "mean_length",
                      F.coalesce((F.col("labels") >= 2) & (F.col("_std") < F.lit(BALANCE_STDDEV)), F.lit(False))
                      .alias("balanced"))


def cleaning_impact(lengths: DataFrame) -> DataFrame:
    agg = lengths.agg(F.avg("len_raw").alias("mean_raw"), F.avg("len_clean").alias("mean_clean"))
    return agg.select("mean_raw", "mean_clean",
                      F.when(F.col("mean_raw") != 0, (F.lit(1.0) - F.col("mean_clean") / F.col("mean_raw")) * 100)
                      .alias("reduction_pct"))


def text_stats(lengths: DataFrame) -> DataFrame:
    return lengths.agg(F.avg("len_raw").alias("mean_chars"), F.max("len_raw").cast("int").alias("max_chars"),
                       F.avg("words").alias("mean_words"))


def length_histograms(lengths: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of character and word counts; only non-empty bins.

    The two ranges are four scalars computed first; the binning is then a projection and a
    grouped count.
    """
    measures = lengths.select(F.inline(F.array(
        F.struct(F.lit("chars").alias("measure"), F.col("len_raw").cast("double").alias("v")),
        F.struct(F.lit("words").alias("measure"), F.col("words").cast("double").alias("v")),
    )))
    ranges = {r["measure"]: (r["lo"], r["hi"]) for r in
              measures.groupBy("measure").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    parts = []
    for measure, (lo, hi) in sorted(ranges.items()):
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        v = F.col("v")
        guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))

        def lower_of(b, lo=lo, width=width):
            return F.lit(lo) + (b - 1) * F.lit(width)

        fixed = (F.when((guess > 1) & (v < lower_of(guess)), guess - 1)
                 .when((guess < bins) & (v >= lower_of(guess + 1)), guess + 1)
                 .otherwise(guess))
        counts = (measures.where(F.col("measure") == F.lit(measure)).groupBy(fixed.alias("bin"))
                  .agg(F.count(F.lit(1)).alias("count")))
        parts.append(counts.select(F.lit(measure).alias("measure"), F.col("bin").cast("int").alias("bin"),
                                   lower_of(F.col("bin")).alias("lower"), (F.lit(lo) + F.col("bin") * F.lit(width))
                                   .alias("upper"), "count"))
    out = lengths.sparkSession.createDataFrame([], "measure string, bin int, lower double, upper double, count long")
    for p in parts:
        out = out.unionByName(p)
    return out


# Labels, order and splits


def encode_labels(df: DataFrame, id_col: str = "sample_id", label_col: str = "label") -> DataFrame:
    """Zero-based class ids in code-point order of the trimmed, lower-cased labels."""
    labelled = df.where(F.col(label_col).isNotNull()).select(id_col, normal_label(label_col).alias("label"))
    classes = labelled.select("label").distinct()
    ids = classes.withColumn("label_id", (F.dense_rank().over(Window.orderBy("label")) - 1).cast("int"))
    return labelled.join(ids, "label").select(id_col, "label", "label_id")


def shuffle_positions(df: DataFrame, seed: int, id_col: str = "sample_id") -> DataFrame:
    """Add ``position``: a seeded permutation of 0..n-1, the same whatever the partitioning."""
    keyed = df.withColumn("_h", hash_order_key(seed, id_col))
    ranked = dense_rank_by(keyed, [F.col("_h"), F.col(id_col)], hash_bucket(F.col("_h")), out_col="position")
    return ranked.drop("_h")


def stratified_split(df: DataFrame, seed: int = SPLIT_SEED, id_col: str = "sample_id", label_col: str = "label",
                     validation: float = VALIDATION_SHARE, test: float = TEST_SHARE) -> DataFrame:
    """Assign each labelled row to train, validation or test within its class.

    Each class of c rows gets round(c * validation) validation rows, round(c * test) test
    rows and the rest for training, chosen by a seeded hash order within the class.
    """
    labelled = df.where(F.col(label_col).isNotNull()).withColumn("label", normal_label(label_col))
    keyed = labelled.withColumn("_h", hash_order_key(seed, id_col))
    ranked = dense_rank_by(keyed, [F.col("_h"), F.col(id_col)], hash_bucket(F.col("_h")), ["label"], "_rank")
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
    with_size = ranked.join(sizes, "label")
    c = F.col("_c")
    n_val = F.floor(c * F.lit(validation) + F.lit(0.5))
    n_test = F.floor(c * F.lit(test) + F.lit(0.5))
    n_train = c - n_val - n_test
    split = (F.when(F.col("_rank") < n_train, F.lit("train"))
             .when(F.col("_rank") < n_train + n_val, F.lit("validation"))
             .otherwise(F.lit("test")))
    return with_size.withColumn("split", split).drop("_h", "_rank", "_c")


# Vocabulary and encoding


def build_vocab(corpus: DataFrame, id_col: str = "sample_id", text_col: str = "log", min_freq: int = 2) -> DataFrame:
    """Token vocabulary: ids by first appearance (id order, then position), a frequency cut.

    A token's id is 2 plus its rank among all distinct tokens, assigned before the cut, so
    ids have gaps; '<PAD>' is 0 and '<UNK>' is 1. Counting is a grouped aggregate with
    partial counts per task, so very frequent tokens cost no more than rare ones.
    """
    spark = corpus.sparkSession
    toks = corpus.select(id_col, F.inline(F.arrays_zip(
        F.sequence(F.lit(0), F.size(tokens(text_col)) - 1).alias("pos"), tokens(text_col).alias("token"))))
    toks = toks.where(F.col("token").isNotNull())
    per_token = toks.groupBy("token").agg(
        F.count(F.lit(1)).alias("freq"), F.min(F.struct(F.col(id_col).alias("i"), F.col("pos").alias("p"))).alias("first"))
    # One row per distinct token; stored once in the checkpoint folder so the corpus is
    # tokenised once, not once per pass of the ranking below.
    checkpoint_root(spark)
    per_token = per_token.checkpoint()
    low, top = per_token.agg(F.min("first.i"), F.max("first.i")).first()
    low, top = int(low or 0), int(top or 0)
    bucket = F.floor((F.col("first.i") - F.lit(low)) / F.lit((top - low) // ORDER_BUCKETS + 1))
    ranked = dense_rank_by(per_token, [F.col("first.i"), F.col("first.p")], bucket)
    vocab = ranked.where(F.col("freq") >= F.lit(min_freq)).select(
        "token", (F.col("rank") + FIRST_TOKEN_ID).cast("int").alias("token_id"), F.col("freq").cast("long"))
    specials = spark.createDataFrame([(PAD, PAD_ID, None), (UNK, UNK_ID, None)], "token string, token_id int, freq long")
    return vocab.unionByName(specials)


def encode_ids(df: DataFrame, vocab: DataFrame, id_col: str, text_col: str, max_length: int = MAX_LENGTH,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """``ids``: the first ``max_length`` token ids of each text (unknown 1), right-padded with 0.

    Rows are first hash-partitioned by id (one shuffle of the narrow input rows). Tokens
    are then exploded with their positions, looked up in the vocabulary (broadcast if it is
    small, otherwise a shuffle join) and regrouped by id in position order; with the
    broadcast lookup the regrouping reuses the id partitioning, so the many exploded rows
    are never shuffled. ``carry`` columns (one value per id) ride along.
    """
    pieces = F.slice(tokens(text_col), 1, max_length)
    exploded = df.repartition(id_col).select(id_col, *carry, F.posexplode_outer(pieces).alias("pos", "token"))
    lookup = vocab.select("token", "token_id")
    joined = exploded.join(lookup, "token", "left")
    entry = F.when(F.col("pos").isNotNull(), F.struct("pos", F.coalesce(F.col("token_id"), F.lit(UNK_ID)).alias("id")))
    grouped = joined.groupBy(id_col).agg(F.array_sort(F.collect_list(entry)).alias("_e"),
                                         *[F.first(c).alias(c) for c in carry])
    ids = F.transform(F.col("_e"), lambda e: e["id"])
    padded = F.concat(ids, F.array_repeat(F.lit(PAD_ID), F.lit(max_length) - F.size(ids)))
    return grouped.select(id_col, *carry, padded.cast("array<int>").alias("ids"))


def prepare_dataset(df: DataFrame, vocab: DataFrame, id_col: str = "sample_id", text_col: str = "log",
                    label_col: str = "label", max_length: int = MAX_LENGTH) -> DataFrame:
    """Cleaned text encoded with the vocabulary, the label carried unchanged."""
    cleaned = df.select(id_col, clean_text(text_col).alias("cleaned"), F.col(label_col).alias("label"))
    encoded = encode_ids(cleaned, vocab, id_col, "cleaned", max_length, carry=("cleaned", "label"))
    return encoded.select(id_col, "cleaned", "ids", "label")
