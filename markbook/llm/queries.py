"""Ready-to-run corpus jobs. Each applies one operator to a full table in `data_dir` and returns per-row results."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm import bpe
from markbook.llm.decontamination import flag_contamination
from markbook.llm.language import identify_language, learn_profiles
from markbook.llm.main_text import extract_main_text
from markbook.llm.pii import BASE_KINDS, format_spans, find_personal_data
from markbook.llm.quality import MIN_SCORE, score_quality, train_quality_model
from markbook.llm.rows import or_empty, read_corpus_table
from markbook.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from markbook.llm.simhash import near_duplicate_groups

RANK_FILE = "byte_bpe_50k.tiktoken"
ROW_OVERHEAD_BYTES = 16
LANGUAGE_FOLDS = 5


def shard_documents(
    spark: SparkSession, data_dir: str, shard_count: int = 40
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard in a layout with one more shard."""
    text_bytes = or_empty("text").cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(
        docs, build_uniform_layout(shard_count), tie_breakers=["size", "text_crc32"]
    )
    return sharded.withColumn(
        "grown_shard",
        shard_for_key(F.col("doc_id"), build_uniform_layout(shard_count + 1)),
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a SHA-256 digest of those in `BASE_KINDS`."""

    def filter_spans(*entity_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*entity_types))

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(entity_type)).cast("long").alias(f"n_{entity_type}")
            for entity_type in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, standard_vocabulary(tokenizer_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and the matching benchmark items for each document."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and marked `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    profiles = learn_profiles(docs.filter(fold != 0))
    unlabelled = docs.select("doc_id", fold.eqNullSafe(0).alias("held_out"), "text")
    return identify_language(unlabelled, profiles).drop("text")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the unlabelled texts and return each document's score and `keep` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs))
    return scored.select("doc_id", "score", (F.col("score") >= MIN_SCORE).alias("keep"))


def standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def to_hex(value: Column) -> Column:
    """Format a bigint as an unsigned, 16-digit lowercase hexadecimal string."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
