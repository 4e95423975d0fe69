"""From raw documents to packed training sequences, stage by stage.

Every stage works on all rows that the one before it has kept and passes on the columns of
the documents table; the last returns packed sequences. Classifiers learn from the stored
labelled documents. Each stage is written as a table before the next one starts, so a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.llm import mixing, packing, quality, simhash, toxicity
from logsift.llm.jobs import PACKED_END_ID, SEQUENCE_TOKENS
from logsift.llm.storage import stored
from logsift.llm.tokens import default_tokenizer
from logsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that score as poor."""
    return quality.drop_poor(docs, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into an order that keeps the sources at their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences, one row per piece of a document; ``sequence_id`` follows the order of the documents."""
    pieces = packing.cut_documents(docs, SEQUENCE_TOKENS, default_tokenizer(), PACKED_END_ID, keep_order=True)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
