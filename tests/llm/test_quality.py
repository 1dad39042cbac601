"""Test the label model on votes of known accuracy, and the quality scorer against held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from markbook.llm import queries
from markbook.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    score_quality,
    train_quality_model,
)
from markbook.llm.rows import read_corpus_table
from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    random_text,
    stored,
    with_conflicting_columns,
    words,
)


def test_label_model_recovers_accuracies_from_vote_agreement():
    rng = np.random.default_rng(9)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.85, 0.99])
    specificity = np.array([0.9, 0.6, 0.8, 0.75, 0.4])
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(
        rng.random((60_000, 5)) < 0.3,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.02)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.02)


def test_job_agrees_with_manual_labels(spark, medium_dir):
    predictions = {
        row.doc_id: row.keep
        for row in queries.classify_quality(spark, medium_dir).collect()
    }
    assert len(predictions) == len(stored(medium_dir, "documents"))
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        is_correct = [
            predictions[row["doc_id"]] == label
            for row in stored(medium_dir, "labels")
            if row["quality"] == label
        ]
        assert sum(is_correct) / len(is_correct) >= min_recall


def test_model_is_independent_of_partitioning_and_scores_edge_cases(spark, medium_dir):
    corpus_df = read_corpus_table(spark, medium_dir, "documents")
    model, repartitioned_model = (
        train_quality_model(df, max_training_docs=600)
        for df in (corpus_df, corpus_df.repartition(3))
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    assert min(sensitivity for sensitivity, _ in model.accuracies().values()) > 0.9

    # Synthetic, deliberately corrupted text.
    spam = "$$$ ".join(words(80, seed=1))
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, spam),
        (5, random_text(60_000, seed=2)),
        (None, spam),
        (None, spam),
    ]
    rows = (
        score_quality(with_conflicting_columns(create_df(spark, docs)), model)
        .orderBy("doc_id")
        .collect()
    )
    scores = [row.score for row in rows]
    assert scores[2:5] == [0, 0, 0]
    assert scores[0] == scores[1] == scores[5] < 0.2 < 0.8 < scores[6]
    assert preserves_conflicting_columns(rows)


def test_all_documents_in_clean_corpus_score_above_threshold(spark):
    docs_df = create_df(
        spark, [(n, random_text(1 + 3 * n, seed=n) + ".") for n in range(60)]
    )
    assert (
        min(
            row.score
            for row in score_quality(docs_df, train_quality_model(docs_df)).collect()
        )
        > 0.5
    )


def test_empty_training_set_produces_neutral_model(spark):
    model = train_quality_model(create_df(spark, []))
    assert score_quality(create_df(spark, [(1, "word")]), model).first().score == 0.5
    assert score_quality(create_df(spark, []), model).collect() == []
