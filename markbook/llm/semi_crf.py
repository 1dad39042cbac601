"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is segmented into entities and single non-entity tokens. An entity's score is the sum of
its span-level feature weights for its entity type, plus the transition weight from the previous entity's
type. Non-entity tokens score 0. Dynamic programming over the candidate spans selects all boundaries and
entity types jointly.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_SLOTS = 1 << 16

# (start, exclusive end, entity type), with offsets in tokens.
Segment = tuple[int, int, str]
# End indices of the candidate spans that share a start token, and one row of feature slots per span.
Candidates = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Lattice:
    """All candidate spans of a line, keyed by start token index."""

    token_count: int
    candidates: Mapping[int, Candidates]

    def holds(self, segment: Segment) -> bool:
        """Return whether the segment is a candidate span."""
        start, end, _ = segment
        return start in self.candidates and end in self.candidates[start][0]


def feature_slot(number: int, value: object) -> int:
    """Hash a feature number and value to a row index in the weight matrix."""
    return zlib.crc32(f"{number}={value}".encode()) % FEATURE_SLOTS


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF with parameters `weights[slot, entity type]` and `transitions[previous type, entity type]`.

    The last row of `transitions` is the start state. `starts_anywhere` means that the model was trained with
    candidates starting at every token, and expects the same at inference time.
    """

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    starts_anywhere: bool = False

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Lattice, Sequence[Segment]]],
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> SemiCrf:
        """Maximise the conditional likelihood with AdaGrad. Each gold segment must be a candidate in its lattice."""
        entity_types = tuple(
            sorted(
                {
                    entity_type
                    for _, segments in examples
                    for *_, entity_type in segments
                }
            )
        )
        model = cls(
            entity_types,
            np.zeros((FEATURE_SLOTS, len(entity_types))),
            np.zeros((len(entity_types) + 1, len(entity_types))),
        )
        weight_grad_sq_sum = np.ones_like(model.weights)
        transition_grad_sq_sum = np.ones_like(model.transitions)
        examples = [
            example for example in examples if entity_types and example[0].candidates
        ]
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for index in rng.permutation(len(examples)):
                slots, weight_grad, transition_grad = model.gradient(*examples[index])
                weight_grad_sq_sum[slots] += weight_grad**2
                transition_grad_sq_sum += transition_grad**2
                model.weights[slots] += (
                    learning_rate * weight_grad / np.sqrt(weight_grad_sq_sum[slots])
                )
                model.transitions[:] += (
                    learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
                )
        return model

    def best_segments(
        self, candidates: Iterable[tuple[int, Candidates]]
    ) -> list[Segment]:
        """Return the entities of the best segmentation using Viterbi decoding. Ties favour no entity.

        Candidates must be in ascending order of start token. Only the best path per entity type and the
        pending spans are kept in memory, so lines can be arbitrarily long.
        """
        best_scores = self._start_table(0)[0]
        paths = [None] * (len(self.kinds) + 1)
        pending_spans: list[tuple] = []

        def finalize_spans(position: float) -> None:
            while pending_spans and pending_spans[0][0] <= position:
                end, start, scores, prev_paths = heapq.heappop(pending_spans)
                for state in (scores > best_scores[:-1]).nonzero()[0].tolist():
                    best_scores[state], paths[state] = scores[state], (
                        prev_paths[state],
                        (start, end, self.kinds[state]),
                    )

        for start, (ends, slots) in candidates:
            finalize_spans(start)
            incoming = best_scores[:, None] + self.transitions
            scores = incoming.max(axis=0) + self.weights.take(slots, axis=0).sum(axis=1)
            # Prune spans that improve no best score now: those scores never decrease, so they cannot improve one later.
            if (
                viable_spans := (scores > best_scores[:-1])
                .any(axis=1)
                .nonzero()[0]
                .tolist()
            ):
                prev_paths = [
                    paths[state] for state in incoming.argmax(axis=0).tolist()
                ]
                for span in viable_spans:
                    heapq.heappush(
                        pending_spans,
                        (int(ends[span]), start, scores[span], prev_paths),
                    )
        finalize_spans(math.inf)
        segments = []
        path = paths[len(self.kinds) - best_scores[::-1].argmax()]
        while path:
            path, segment = path
            segments.append(segment)
        return segments[::-1]

    def gradient(
        self, lattice: Lattice, gold_segments: Sequence[Segment]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active feature slots and the log-likelihood gradients for their weights and the transitions.

        Each gradient is a feature's count in `gold_segments` minus its expected count, computed with the
        forward-backward algorithm.
        """
        logsumexp = np.logaddexp.reduce
        scores = {
            start: self.weights[slots].sum(axis=1)
            for start, (_, slots) in lattice.candidates.items()
        }
        forward = self._start_table(lattice.token_count)
        incoming = {}
        for start in range(lattice.token_count):
            if start in scores:
                ends = lattice.candidates[start][0]
                incoming[start] = logsumexp(forward[start, :, None] + self.transitions)
                forward[ends, :-1] = np.logaddexp(
                    forward[ends, :-1], incoming[start] + scores[start]
                )
            forward[start + 1] = np.logaddexp(forward[start + 1], forward[start])

        backward = np.full(forward.shape, -logsumexp(forward[-1]))
        span_grads = {}
        transition_grad = np.zeros_like(self.transitions)
        for start in reversed(range(lattice.token_count)):
            backward[start] = backward[start + 1]
            if start in scores:
                suffix_scores = (
                    scores[start] + backward[lattice.candidates[start][0], :-1]
                )
                outgoing = self.transitions + logsumexp(suffix_scores)
                backward[start] = np.logaddexp(
                    backward[start], logsumexp(outgoing, axis=1)
                )
                span_grads[start] = -np.exp(incoming[start] + suffix_scores)
                transition_grad -= np.exp(forward[start, :, None] + outgoing)

        prev_state = len(self.kinds)
        for start, end, entity_type in sorted(gold_segments):
            state = self.kinds.index(entity_type)
            span_grads[start][lattice.candidates[start][0] == end, state] += 1
            transition_grad[prev_state, state] += 1
            prev_state = state
        slots = np.concatenate([lattice.candidates[start][1] for start in span_grads])
        active_slots, inverse_indices = np.unique(slots, return_inverse=True)
        weight_grad = np.zeros((len(active_slots), len(self.kinds)))
        np.add.at(
            weight_grad,
            inverse_indices.reshape(slots.shape),
            np.concatenate([*span_grads.values()])[:, None],
        )
        return active_slots, weight_grad, transition_grad

    def _start_table(self, token_count: int) -> np.ndarray:
        """Create a score table indexed by token position and last entity type, starting in the no-entity state."""
        table = np.full((token_count + 1, len(self.kinds) + 1), -np.inf)
        table[0, -1] = 0.0
        return table
