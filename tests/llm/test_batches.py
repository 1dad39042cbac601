"""Tests for behaviour shared by all Python kernels: bounded batch sizes and invalid UTF-8 handling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from markbook.llm import bpe, queries
from markbook.llm.batches import (
    BATCH_BYTES_SETTING,
    CHUNK_BYTES,
    split_batches,
    configure_arrow_batch_size,
)
from markbook.llm.edit_embedding import edit_fingerprint
from markbook.llm.language import identify_language, learn_profiles
from markbook.llm.main_text import extract_main_text
from markbook.llm.pii import mask_personal_data


def test_split_batches_preserves_row_order_and_only_single_rows_exceed_limit():
    texts = ["a" * size for size in (1, 900, 30, 0, 5_000, 400, 400, 400, 2)]
    chunks = list(
        split_batches([pa.array(texts), pa.array([], pa.string())], limit=1_000)
    )
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(0 < chunk.nbytes <= 1_000 or len(chunk) == 1 for chunk in chunks)


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid byte.
    docs_df = spark.range(0, 1, 1, 1).select(
        F.lit(b"ab\xffc").cast("string").alias("text"), F.lit("xx").alias("lang")
    )
    repaired = "ab\ufffdc"
    assert (
        bpe.encode_and_decode(docs_df, queries.standard_vocabulary())
        .select("decoded")
        .first()[0]
        == repaired.encode()
    )
    assert (
        identify_language(docs_df, learn_profiles(docs_df))
        .select("lang_pred")
        .first()[0]
        == "xx"
    )
    assert mask_personal_data(docs_df).first().text == repaired
    assert (
        extract_main_text(
            docs_df.selectExpr("1L AS page_id", "'' AS url", "text AS html")
        )
        .first()
        .text
        == repaired
    )
    assert docs_df.select(
        edit_fingerprint(F.col("text")) == edit_fingerprint(F.lit(repaired))
    ).first()[0]


def test_arrow_batch_size_is_capped_unless_explicitly_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(0, 4_000, 1, 1).selectExpr(
        "repeat(string(id), 500) AS text"
    )
    assert (
        max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 2 * CHUNK_BYTES
    )
    session.conf.set(BATCH_BYTES_SETTING, "9m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "9m"
