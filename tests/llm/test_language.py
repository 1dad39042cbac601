"""Test rank-order n-gram profiles against a pure-Python reference, and their accuracy on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from markbook.llm import queries
from markbook.llm.language import (
    MIN_SCORE,
    drop_unidentified,
    identify_language,
    learn_profiles,
)
from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    random_text,
    stored,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "αβγδε𐐨"}
LABELLED_SCHEMA = "lang string, text string"


def reference_profile(text, size):
    counts = Counter()
    for word in "".join(
        char if char.isalpha() else " " for char in text.lower()
    ).split():
        padded = f" {word} "
        counts.update(
            [
                *word,
                *(
                    padded[i : i + n]
                    for n in (2, 3)
                    for i in range(len(padded) - n + 1)
                ),
            ]
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def samples():
    return [
        (lang, random_text(300, seed, ALPHABETS[lang]).title() + ". 42")
        for lang in ALPHABETS
        for seed in (1, 2)
    ]


@pytest.fixture(scope="module")
def profiles(spark, samples):
    return learn_profiles(
        create_df(
            spark,
            [*samples, (None, "xyz"), ("aa", None), ("dd", "123")],
            LABELLED_SCHEMA,
        ),
        size=320,
    )


def test_profiles_rank_ngrams_by_total_count_per_language(samples, profiles):
    text_by_lang = {
        lang: " ".join(text for label, text in samples if label == lang)
        for lang in ALPHABETS
    }
    assert profiles == {
        lang: reference_profile(text, 320) for lang, text in text_by_lang.items()
    }


def test_scores_use_out_of_place_distance(spark, profiles):
    texts = [
        random_text(count, count, alphabet)
        for count in (1, 8, 30_000)
        for alphabet in (*ALPHABETS.values(), "acegxz")
    ]
    for row in identify_language(
        create_df(spark, enumerate(texts)), profiles
    ).collect():
        doc_profile = reference_profile(row.text, 300)
        distances = {
            lang: sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else 320
                for rank, ngram in enumerate(doc_profile)
            )
            for lang, ngrams in profiles.items()
        }
        assert row.lang_pred == min(sorted(distances), key=distances.get)
        assert row.score == pytest.approx(
            1 - min(distances.values()) / (320 * len(doc_profile))
        )


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    docs_df = create_df(
        spark, [(1, None), (2, ""), (3, "12 + 3?"), (None, "a"), (None, "a")]
    )
    docs_df = with_conflicting_columns(docs_df).withColumn("score", F.lit("old"))
    rows = identify_language(docs_df, {"yy": ["a"], "xx": ["a"]}).collect()
    assert Counter((row.lang_pred, row.score > 0) for row in rows) == {
        ("und", False): 3,
        ("xx", True): 2,
    }
    assert preserves_conflicting_columns(rows)


def test_drops_texts_with_unidentified_language(spark, profiles):
    docs_df = create_df(
        spark,
        [
            (1, random_text(20, 5, ALPHABETS["bb"])),
            (2, "Совсем другой язык"),
            (3, None),
            (4, "1234"),
        ],
    )
    rows = drop_unidentified(with_conflicting_columns(docs_df), profiles).collect()
    assert [row.doc_id for row in rows] == [1]
    assert preserves_conflicting_columns(rows)


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = create_df(
        spark,
        [(None, text) for text in ("word", "язык", None, "12 34")],
        LABELLED_SCHEMA,
    )
    assert sorted(
        row.text
        for row in drop_unidentified(docs_df, learn_profiles(docs_df)).collect()
    ) == ["word", "язык"]


def test_handles_empty_input_and_empty_profiles(spark):
    assert learn_profiles(create_df(spark, [], LABELLED_SCHEMA)) == {}
    assert identify_language(create_df(spark, [(1, "word")]), {}).collect() == [
        (1, "word", "und", 0.0)
    ]
    assert identify_language(create_df(spark, []), {"xx": ["a"]}).collect() == []


def test_job_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(medium_dir, "documents")}
    rows = queries.predict_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98
    assert min(row.score for row in rows) >= MIN_SCORE
