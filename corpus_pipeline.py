"""Pipeline stages that prepare a training corpus, from raw documents to token ids.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output
of the previous stage. All stages but the last preserve the input columns. Empty input yields empty output.

Stages that run Python configure a small Arrow batch size, unless the session already sets one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm import bpe
from markbook.llm.batches import configure_arrow_batch_size
from markbook.llm.decontamination import drop_contaminated
from markbook.llm.language import drop_unidentified, learn_profiles
from markbook.llm.pii import mask_personal_data
from markbook.llm.queries import standard_vocabulary
from markbook.llm.rows import or_empty, read_corpus_table
from markbook.llm.simhash import SimHashOptions, drop_near_duplicates
from markbook.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in `docs`.

    Unlabelled documents are classified by their text like any other. If no document has a label, all
    documents containing letters are kept.
    """
    configure_arrow_batch_size(spark)
    return drop_unidentified(docs, learn_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest id per group."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimHashOptions(shingle_words=4, max_distance=4))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>` and recompute `n_chars`. Null text stays null."""
    configure_arrow_batch_size(spark)
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing `text` with `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the tokens decode back to the original text. Null text is treated as empty.
    """
    configure_arrow_batch_size(spark)
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == or_empty("text").cast("binary"),
    }
    return (
        bpe.encode_and_decode(docs, standard_vocabulary())
        .withColumns(derived_columns)
        .drop("text", "decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_private_spans),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing intermediate results in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
