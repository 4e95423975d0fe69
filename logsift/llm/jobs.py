"""Training-data jobs over the stored tables: each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import alignment, embeddings, mixing, neighbours, packing, quality, simhash, site_style, sketches, token_files, toxicity, url_filter
from logsift.llm.tokens import ID_BYTES, default_tokenizer
from logsift.session import work_dir
from logsift.sources.tables import read_table

TOKEN_FILE_END_ID = 1
PACKED_END_ID = 0
SEQUENCE_TOKENS = 2048
URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report, per document, what the files hold."""
    path = work_dir(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, default_tokenizer(), TOKEN_FILE_END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by 4 or fewer differing bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def mixed_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training order of all documents that interleaves the sources by target weight."""
    placed = mixing.mix(read_table(spark, data_dir, "documents"))
    return placed.select("document.doc_id", "source", "size", "block", "position", "rank")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch every document, and show how alike sketches find its edited text and the next document."""
    texts = sketches.edit_with_next(read_table(spark, data_dir, "documents"))
    own = F.col("own")
    return texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketches.sketch_text(own).alias("fingerprint"), sketches.sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.containment(own, F.col("edited_sketch")).alias("near_edited"),
        sketches.containment(own, F.col("next_own")).alias("near_next"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all vectors of cosine 0.95 or more and keep one of each group."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and say where each piece went."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.cut_documents(docs, SEQUENCE_TOKENS, default_tokenizer(), PACKED_END_ID)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the address of every page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return site_style.extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    return quality.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    return alignment.align_documents(read_table(spark, data_dir, "documents"), alignment.default_tokenizers())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding with all others."""
    vectors = neighbours.whole_vectors(read_table(spark, data_dir, "embeddings"))
    return neighbours.highest_products(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)
