"""A weakly supervised document quality classifier that needs no manual labels.

1. Heuristic labelling functions vote good or bad on each document, or abstain. They are noisy and overlap.
2. Expectation-maximisation uses their agreement to estimate each function's accuracy on good and bad
   documents (Dawid and Skene, 1979). It needs only the count of each vote pattern, which Spark aggregates
   over the whole corpus.
3. The posterior probabilities of the good class are soft labels for a logistic regression on hashed words
   and word shapes. Only this scorer is used at inference time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.batches import apply_kernel
from markbook.llm.rows import readable

GOOD, ABSTAIN, BAD = 1, 0, -1
FEATURE_SLOTS = 1 << 16
MAX_TRAINING_DOCS = 8_000
MIN_SCORE = 0.5


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on the fraction of a document's words that have a trait, and abstains between the two thresholds."""

    trait: str
    good_below: float
    bad_above: float
    min_words: int = 1


LABELLING_FUNCTIONS = (
    LabellingFunction("symbolic", 0.05, 0.2),
    LabellingFunction("letterless", 0.1, 0.3, min_words=2),
    LabellingFunction("unwordlike", 0.15, 0.35, min_words=2),
    LabellingFunction("shouted", 0.2, 0.5, min_words=2),
    LabellingFunction("overpunctuated", 0.05, 0.25),
    LabellingFunction("stuttered", 0.08, 0.25, min_words=4),
    LabellingFunction("echoed", 0.12, 0.3, min_words=6),
    LabellingFunction("seen_pair", 0.3, 0.55, min_words=20),
)

# Regexes for the word traits that depend only on spelling, not on context.
_SPELLING_PATTERNS = {
    "symbolic": r"[#$%&*|^~=<>@\\]",
    "letterless": r"^\PL*$",
    "unwordlike": r"^\PL*$|[^\pL\pM\pN]{3}|\pN\pL",
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "overpunctuated": r"[!?#$%&*]{2}",
    "capitalised": r"^\p{Lu}",
    "ends_clause": r"[.,;:!?]$",
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each labelling function's per-class accuracy."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on vote patterns (one per row) and their counts.

        Each accuracy is smoothed with a prior of four correct votes out of five. This breaks the symmetry
        between classes and keeps the estimates defined when a class or labelling function has no votes.
        """
        good_votes = votes == GOOD
        bad_votes = votes == BAD
        p_good = np.where(bad_votes.any(axis=1), 0.1, 1.0)
        for _ in range(max_iterations):
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            model = cls(
                (good_counts.sum() + 4) / (counts.sum() + 5),
                (good_counts @ good_votes + 4)
                / (good_counts @ (good_votes | bad_votes) + 5),
                (bad_counts @ bad_votes + 4)
                / (bad_counts @ (good_votes | bad_votes) + 5),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each vote pattern."""
        good_log_ratios = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_log_ratios = np.log((1 - self.right_on_good) / self.right_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratios
            + (votes == BAD) @ bad_log_ratios
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the logistic regression weight for each feature slot."""

    labels: LabelModel
    weights: np.ndarray

    def accuracies(self) -> Mapping[str, tuple[float, float]]:
        """Return each labelling function's estimated accuracy on good and on bad documents."""
        pairs = zip(
            self.labels.right_on_good.tolist(),
            self.labels.right_on_bad.tolist(),
            strict=True,
        )
        return {
            labeller.trait: pair
            for labeller, pair in zip(LABELLING_FUNCTIONS, pairs, strict=True)
        }


def train_quality_model(
    docs: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS, text_col: str = "text"
) -> QualityModel:
    """Fit the label model on all documents' votes, and the scorer on a sample of at most `max_training_docs`.

    The sample contains the distinct texts with the lowest hashes, so it is independent of partitioning and
    does not favour duplicated texts. Only the sample and one count per vote pattern are collected to the driver.

    Null and empty texts get no votes. If the corpus has no text, the model predicts a constant 0.5.
    """
    texts = docs.select(readable(text_col).alias("text"))
    votes = texts.select(
        apply_kernel(F.col("text"), lambda: _vote_kernel, "binary").alias("votes")
    )
    patterns = votes.groupBy("votes").count().toArrow().sort_by("votes")
    counts = patterns["count"].to_numpy()
    label_model = LabelModel.fit(_vote_matrix(patterns["votes"]), counts)

    hashed = texts.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    )
    sampled = hashed.filter(
        F.col("draw") * int(counts.sum()) <= max_training_docs
    ).distinct()
    example = apply_kernel(
        F.col("text"),
        lambda: _example_kernel,
        "struct<votes binary, slots binary, values binary>",
    )
    examples = (
        sampled.select("draw", example.alias("example"))
        .orderBy("draw")
        .limit(max_training_docs)
    )
    return QualityModel(
        label_model, _fit_scorer(examples.select("example.*").toArrow(), label_model)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add a column with the probability that each document is good, scoring its full text without a shuffle.

    Texts that are null or have no words score 0, and identical texts get the same score. All rows are preserved,
    and empty input gives empty output. An existing `output_col` column is replaced.
    """
    weights = model.weights

    def score_batch(texts: pa.Array) -> pa.Array:
        batch = _TokenizedBatch(texts)
        doc_indices, slots, values = batch.features()
        scores = _sigmoid(np.bincount(doc_indices, weights[slots] * values, len(texts)))
        return pa.array(np.where(batch.counts > 0, scores, 0.0))

    return docs.withColumn(
        output_col, apply_kernel(readable(text_col), lambda: score_batch, "double")
    )


class _TokenizedBatch:
    """A batch of texts as one dictionary-encoded word array. Spelling features are computed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.utf8_split_whitespace(texts)
        non_empty = pc.not_equal(word_lists.flatten(), "")
        words = word_lists.flatten().filter(non_empty).dictionary_encode()
        self._owners = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        self._ids = words.indices.to_numpy().astype(np.int64)
        self._spellings = words.dictionary
        self.counts = np.bincount(self._owners, minlength=len(texts))
        self._traits = {
            name: pc.match_substring_regex(self._spellings, pattern).to_numpy(
                zero_copy_only=False
            )[self._ids]
            for name, pattern in _SPELLING_PATTERNS.items()
        }
        self._traits["stuttered"] = self._earlier(self._ids, 1) == self._ids
        self._traits["echoed"] = self._earlier(self._ids, 2) == self._ids

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        traits = {**self._traits, "seen_pair": self._seen_pairs()}
        votes = np.full((len(self.counts), len(LABELLING_FUNCTIONS)), ABSTAIN, np.int8)
        for index, labeller in enumerate(LABELLING_FUNCTIONS):
            fraction = np.bincount(
                self._owners, traits[labeller.trait], len(self.counts)
            ) / np.maximum(self.counts, 1)
            vote = np.select(
                [fraction < labeller.good_below, fraction > labeller.bad_above],
                [GOOD, BAD],
                ABSTAIN,
            )
            votes[:, index] = np.where(self.counts >= labeller.min_words, vote, ABSTAIN)
        return votes

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (document index, slot, value) arrays, sorted by document.

        The features are words, word shapes (trait bitmasks) and shape bigrams. Each value is the square root
        of the feature's count divided by the document's word count.
        """
        shapes = sum(
            trait.astype(np.int64) << bit
            for bit, trait in enumerate(self._traits.values())
        )
        shape_bigrams = (self._earlier(shapes, 1) + 2 << len(self._traits)) + shapes
        vocabulary = self._spellings.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, vocabulary), np.int64, len(vocabulary)
        )
        codes = np.concatenate([hashes[self._ids], shapes, shape_bigrams]).view(
            np.uint64
        )
        slots = (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).view(
            np.int64
        ) % FEATURE_SLOTS
        flat_indices, counts = np.unique(
            np.tile(self._owners, 3) * FEATURE_SLOTS + slots, return_counts=True
        )
        doc_indices, slots = np.divmod(flat_indices, FEATURE_SLOTS)
        return doc_indices, slots, np.sqrt(counts / self.counts[doc_indices])

    def _earlier(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Lag `values` by `offset` words within each text, padding with -1."""
        lagged = np.full(len(values), -1)
        lagged[offset:] = np.where(
            self._owners[offset:] == self._owners[:-offset], values[:-offset], -1
        )
        return lagged

    def _seen_pairs(self) -> np.ndarray:
        """Flag repeated bigrams within each text. Only per-text counts are meaningful, as sorting reorders flags."""
        bigrams = (self._earlier(self._ids, 1) + 1) * len(self._spellings) + self._ids
        keys = np.sort(self._owners * (bigrams.max(initial=0) + 1) + bigrams)
        return np.diff(keys, prepend=-1) == 0


def _vote_kernel(texts: pa.Array) -> pa.Array:
    return _pack_rows(_TokenizedBatch(texts).votes())


def _example_kernel(texts: pa.Array) -> pa.Array:
    batch = _TokenizedBatch(texts)
    doc_indices, slots, values = batch.features()
    offsets = np.searchsorted(doc_indices, np.arange(1, len(texts)))
    fields = (
        batch.votes(),
        np.split(slots.astype(np.uint16), offsets),
        np.split(values.astype(np.float16), offsets),
    )
    return pa.StructArray.from_arrays(
        [_pack_rows(rows) for rows in fields], ["votes", "slots", "values"]
    )


def _fit_scorer(
    examples: pa.Table,
    label_model: LabelModel,
    epochs: int = 5,
    learning_rate: float = 0.5,
) -> np.ndarray:
    """Minimise cross-entropy against the label model's posteriors using stochastic gradient descent."""
    slots = [np.frombuffer(row, np.uint16) for row in examples["slots"].to_pylist()]
    values = [
        np.frombuffer(row, np.float16).astype(np.float32)
        for row in examples["values"].to_pylist()
    ]
    targets = label_model.posterior(_vote_matrix(examples["votes"]))
    weights = np.zeros(FEATURE_SLOTS)
    for _ in range(epochs):
        for row_slots, row_values, target in zip(slots, values, targets, strict=True):
            weights[row_slots] += (
                learning_rate
                * (target - _sigmoid(weights[row_slots] @ row_values))
                * row_values
            )
    return weights


def _pack_rows(rows: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _vote_matrix(votes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(votes.to_pylist()), np.int8).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
