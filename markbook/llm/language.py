"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character 1- to 3-grams of a language or document in descending order of
frequency. Text is lowercased, and each run of non-letter characters is treated as a single space. The
out-of-place distance sums the differences between each n-gram's rank in the document and in the language,
with the maximum penalty for n-grams missing from the language profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.batches import Kernel, apply_kernel, split_batches, release_memory
from markbook.llm.rows import readable

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
LANGUAGE_PROFILE_SIZE = 1_000
DOCUMENT_PROFILE_SIZE = 300
MIN_SCORE = 0.4

# Each n-gram is packed into one integer, using 21 bits per code point.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHUNK_CHARS = 1 << 17

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    labelled_df: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> Profiles:
    """Return the `size` most frequent n-grams of each language, counted over the full text of all rows.

    Rows with a null text or language are skipped, and duplicate rows count each time. Frequency ties are
    broken by n-gram length, then by code points. Raises `ValueError` for more than `MAX_LANGUAGES` labels,
    which bounds the data collected to the driver.
    """
    counts_df = (
        labelled_df.select(
            F.col(lang_col).cast("string").alias("lang"),
            readable(text_col).alias("text"),
        )
        .dropna()
        .mapInArrow(_count_partition_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    ranked_df = counts_df.withColumn("rank", rank).filter(F.col("rank") <= size)
    profiles_df = ranked_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    profiles = profiles_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} labels.")
    return {
        lang: [_unpack_ngram(ngram) for ngram in ngrams] for lang, ngrams in profiles
    }


def identify_language(
    docs: DataFrame,
    profiles: Profiles,
    size: int = DOCUMENT_PROFILE_SIZE,
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred`, the closest language by the full text's `size` most frequent n-grams, and its `score`.

    The score is 1 - distance / maximum possible distance. Ties go to the language that sorts first. Null
    texts and texts without letters get `und` with score 0, as do all texts if there are no profiles. All
    rows are preserved, including duplicates. Existing `lang_pred` and `score` columns are replaced.
    """
    predictions_df = _predict_language(
        docs.drop("lang_pred", "score"), profiles, size, text_col
    )
    return predictions_df.select("row.*", "guess.*")


def drop_unidentified(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the unmodified rows for which `identify_language` predicts a language with at least `min_score`.

    Without profiles no language can be ruled out, so only null texts and texts without letters are dropped.
    """
    if not profiles:
        return docs.filter(readable(text_col).rlike(r"\p{L}"))
    predictions_df = _predict_language(docs, profiles, DOCUMENT_PROFILE_SIZE, text_col)
    is_identified = (F.col("guess.lang_pred") != UNDETERMINED) & (
        F.col("guess.score") >= min_score
    )
    return predictions_df.filter(is_identified).select("row.*")


def _predict_language(
    docs: DataFrame, profiles: Profiles, size: int, text_col: str
) -> DataFrame:
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(dict(profiles))

    def make_kernel() -> Kernel:
        predict = _RankTable(broadcast_profiles.value, size).guess
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return lambda texts: pa.array(
            [predict(text) for text in texts.to_pylist()], result_type
        )

    prediction = apply_kernel(
        readable(text_col), make_kernel, "struct<lang_pred: string, score: double>"
    )
    return docs.select(F.struct("*").alias("row"), prediction.alias("guess"))


class _RankTable:
    """All profile entries sorted by n-gram, so scoring only visits the n-grams present in the document."""

    def __init__(self, profiles: Profiles, document_profile_size: int) -> None:
        self._languages = sorted(profiles)
        self._document_size = document_profile_size
        self._penalty = max([document_profile_size, *map(len, profiles.values())])
        self._letters = _letter_table()
        entries = sorted(
            (_pack_ngram(ngram), lang_id, rank)
            for lang_id, lang in enumerate(self._languages)
            for rank, ngram in enumerate(profiles[lang])
        )
        self._gram, self._language, self._rank = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )

    def guess(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, self._letters)
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._document_size]]
        match_starts = np.searchsorted(self._gram, profile)
        match_counts = np.searchsorted(self._gram, profile, side="right") - match_starts
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        entries = (
            np.arange(len(doc_ranks))
            + (match_starts + match_counts - match_counts.cumsum())[doc_ranks]
        )
        similarity = self._penalty - np.abs(self._rank[entries] - doc_ranks)
        scores = np.bincount(
            self._language[entries], similarity, len(self._languages)
        ) / (self._penalty * len(profile))
        return self._languages[scores.argmax()], float(scores.max())


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for batch in split_batches(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            ngrams, counts = _count_ngrams(" ".join(texts), letter_table)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )
    release_memory()


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, _SPACE)


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams of the text's space-padded words, and their counts."""
    padded, chunk_counts = f" {text.lower()} ", []
    for start in range(0, len(padded) - 2, _CHUNK_CHARS):
        # A chunk's first and last characters only provide n-gram context, so chunks overlap by two.
        chunk = padded[start : start + _CHUNK_CHARS + 2].encode("utf-32-le")
        code_points = letter_table.take(np.frombuffer(chunk, "<u4")).astype(np.int64)
        is_letter = code_points[1:-1] != _SPACE
        before = code_points[:-2][is_letter]
        letter = code_points[1:-1][is_letter]
        after = code_points[2:][is_letter]
        bigrams = before << _CODE_POINT_BITS | letter
        word_ends = letter[after == _SPACE] << _CODE_POINT_BITS | _SPACE
        ngrams = np.concatenate(
            [letter, bigrams, word_ends, bigrams << _CODE_POINT_BITS | after]
        )
        chunk_counts.append(np.unique(ngrams, return_counts=True))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    all_ngrams, counts = np.concatenate(
        [np.empty((2, 0), np.int64), *chunk_counts], axis=1
    )
    ngrams, inverse = np.unique(all_ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _CODE_POINT_BITS * position
        for position, char in enumerate(reversed(ngram))
    )


def _unpack_ngram(ngram: int) -> str:
    return (
        _unpack_ngram(ngram >> _CODE_POINT_BITS) + chr(ngram % (1 << _CODE_POINT_BITS))
        if ngram
        else ""
    )
