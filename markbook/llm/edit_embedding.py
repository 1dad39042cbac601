"""Edit-distance fingerprints from the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016; Zhang and Zhang, 2017).

At each step, a random walk emits the current character and advances if the random bit for that step and
character is set. All texts share the same random bits, so walks over similar texts emit the same output,
diverge at an edit and then resynchronize. This maps a small edit distance to a small Hamming distance.

A fingerprint takes 64 bits from each of eight walks by reservoir sampling: at shared random steps, a sample
is overwritten with a one-bit hash of the character just emitted. Each sample thus comes from a uniformly
random step of the whole walk, the same step for texts of similar length, with no padding or truncation.

Near-duplicates are found by LSH banding: texts that agree on a 32-bit band are candidates, and their exact
edit distance is checked against a threshold that grows with their length.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.batches import apply_kernel, split_batches
from markbook.llm.buckets import (
    UnionFind,
    label_components,
    link_within_buckets,
    iter_tile_pairs,
)
from markbook.llm.rows import readable, row_key, materialize_lookup
from markbook.scratch import materialize

NUM_WALKS = 8
SAMPLES_PER_WALK = 64
BAND_BITS = 32
# Near-duplicates differ by at most `MAX_EDITS` edits or `MAX_EDIT_RATIO` of the longer length, whichever is greater.
MAX_EDITS = 16
MAX_EDIT_RATIO = 0.05

# Each step is vectorized over all texts in a chunk, so larger chunks are more efficient.
_CHUNK_BYTES = 64 << 20
_STEPS_PER_ROUND = 128
_ALPHABET_SIZE = 256
_END_SYMBOL = 0


def edit_fingerprint(text: Column, seed: int = 0) -> Column:
    """Compute the fingerprint of a whole text, as one bigint per walk.

    The result depends only on the text and the seed. Null and empty texts have an all-zero fingerprint.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * NUM_WALKS,
            fingerprint_texts(texts, seed).ravel(),
        )

    return apply_kernel(readable(text), lambda: kernel, "array<long>", _CHUNK_BYTES)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of steps where two fingerprints' walks agree: 1 for equal texts, near 0 if unrelated."""
    walk_distances = F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    hamming_distance = F.aggregate(
        walk_distances, F.lit(0), lambda acc, count: acc + count
    )
    return F.greatest(
        1 - 2 * hamming_distance / (NUM_WALKS * SAMPLES_PER_WALK), F.lit(0.0)
    )


def lsh_band_buckets(fingerprint: Column) -> Column:
    """Return one LSH bucket key per band of a fingerprint, combining the band's index and bits."""
    band_offsets = [
        (walk, shift)
        for walk in range(NUM_WALKS)
        for shift in range(0, SAMPLES_PER_WALK, BAND_BITS)
    ]
    return F.array(
        [
            F.shiftrightunsigned(fingerprint[walk], shift).bitwiseAND(
                (1 << BAND_BITS) - 1
            )
            + (band << BAND_BITS)
            for band, (walk, shift) in enumerate(band_offsets)
        ]
    )


def is_near_duplicate(
    left_fingerprint: Column,
    right_fingerprint: Column,
    left_text: Column,
    right_text: Column,
    max_edits: int = MAX_EDITS,
    edit_share: float = MAX_EDIT_RATIO,
) -> Column:
    """Check whether two fingerprints share an LSH band and their texts are within the edit distance threshold.

    The threshold is the greater of `max_edits` and `edit_share` times the length of the longer text.
    """
    texts = readable(left_text), readable(right_text)
    scaled_threshold = F.floor(F.greatest(*map(F.length, texts)) * edit_share).cast(
        "int"
    )
    # The cost of Levenshtein grows with the threshold, so try the fixed threshold first.
    within_threshold = (F.levenshtein(*texts, max_edits) >= 0) | (
        F.call_function("levenshtein", *texts, scaled_threshold) >= 0
    )
    return F.when(
        F.arrays_overlap(
            lsh_band_buckets(left_fingerprint), lsh_band_buckets(right_fingerprint)
        ),
        within_threshold,
    ).otherwise(False)


def group_by_edit_distance(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    chunk_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    edit_share: float = MAX_EDIT_RATIO,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate cluster.

    Clusters are connected components of the pairs satisfying `is_near_duplicate`, so no edge is a false positive.
    Recall drops as the edits become a larger fraction of the text. Identical texts are compared once, and only
    texts that share a band with another are assigned to tiles, each about twice `chunk_bytes`. A large bucket of
    texts that share a band but are not near-duplicates still costs one comparison per pair, spread over many tasks.

    Null and empty texts are treated as equal. Duplicate rows and ids are preserved. `component_id` is null only
    if every id in the cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    text = readable(text_col)
    keyed_docs = docs.select(
        F.col(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        text.alias("text"),
    )
    keyed_docs = keyed_docs.withColumn("node", F.xxhash64("text"))
    fingerprints = materialize(
        keyed_docs.withColumn("fingerprint", edit_fingerprint(F.col("text"))).drop(
            "text"
        ),
        "fingerprints",
    )
    distinct_nodes = fingerprints.select("node", "fingerprint").distinct()
    node_buckets = distinct_nodes.select(
        "node", F.explode(lsh_band_buckets(F.col("fingerprint"))).alias("bucket")
    )
    collisions = node_buckets.join(
        node_buckets.groupBy("bucket").count().filter("count > 1"),
        "bucket",
        "left_semi",
    )
    candidates = collisions.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets")
    )
    candidates = materialize_lookup(
        candidates, "banded-texts", entries=F.size("buckets")
    )
    candidate_texts = materialize(
        keyed_docs.select("node", "text").join(candidates, "node").distinct(),
        "candidate-texts",
    )
    members = candidate_texts.select(
        F.explode("buckets").alias("bucket"), "node", "text"
    )
    compare = partial(
        _union_near_duplicates, max_edits=max_edits, edit_share=edit_share
    )
    edges = link_within_buckets(
        members, compare, chunk_bytes, F.greatest(F.octet_length("text"), F.lit(4096))
    )
    return label_components(fingerprints, edges).select(
        "doc_id", "fingerprint", "component_id"
    )


def fingerprint_texts(texts: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a row of `NUM_WALKS` 64-bit words for each text.

    Texts are processed longest first so that finished ones can be dropped from the end of the batch.
    """
    symbols = np.concatenate(
        [encode_symbols(chunk.to_pylist()) for chunk in split_batches([texts])]
    )
    ends = np.flatnonzero(symbols == _END_SYMBOL)
    starts = np.append(0, ends[:-1] + 1)
    order = np.argsort(starts - ends)
    cursors = np.repeat(starts[order, None], NUM_WALKS, axis=1)
    walk_offsets = np.tile(
        np.arange(NUM_WALKS, dtype=np.uint16) * _ALPHABET_SIZE, (len(texts), 1)
    )
    samples = np.zeros((NUM_WALKS, SAMPLES_PER_WALK, len(texts)), np.uint8)
    sampler, step = ReservoirSampler(seed), 0
    while len(active_rows := np.flatnonzero(symbols[cursors].any(axis=1))):
        active_end = active_rows[-1] + 1
        cursors = cursors[:active_end]
        walk_offsets = walk_offsets[:active_end]
        for step_bits in generate_step_bits(seed, step // _STEPS_PER_ROUND):
            emitted = symbols.take(cursors)
            for walk, sample in sampler.due(step):
                np.copyto(
                    samples[walk, sample, :active_end],
                    emitted[:, walk],
                    where=emitted[:, walk] != _END_SYMBOL,
                )
            cursors += step_bits.take(emitted + walk_offsets)
            step += 1
    return hash_samples_to_bits(samples, seed)[np.argsort(order)]


def encode_symbols(texts: list[str]) -> np.ndarray:
    """Map code points to symbols in 1..255, appending `_END_SYMBOL` after each text."""
    code_points = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le"), "<u4")
    symbols = (code_points % (_ALPHABET_SIZE - 1) + 1).astype(np.uint8)
    symbols[np.cumsum([len(text) + 1 for text in texts]) - 1] = _END_SYMBOL
    return symbols


def generate_step_bits(seed: int, round_index: int) -> np.ndarray:
    """Generate one round of random bits, indexed by step, walk and symbol. Walks never advance past `_END_SYMBOL`."""
    step_bits = _random_bits(
        (seed, 0, round_index), (_STEPS_PER_ROUND, NUM_WALKS, _ALPHABET_SIZE)
    )
    step_bits[..., _END_SYMBOL] = 0
    return step_bits


def hash_samples_to_bits(samples: np.ndarray, seed: int) -> np.ndarray:
    """Hash symbols, indexed by walk, sample and text, to one bit each, and pack the bits by text and walk."""
    hashes = _random_bits((seed, 1), (NUM_WALKS, SAMPLES_PER_WALK, _ALPHABET_SIZE))
    hashes[..., _END_SYMBOL] = 0
    bits = np.take_along_axis(hashes, samples, axis=2).transpose(2, 0, 1)
    return np.packbits(bits).view("<i8").reshape(-1, NUM_WALKS)


class ReservoirSampler:
    """Schedule sample replacements: at each step, each sample is overwritten with probability 1 / (step + 1)."""

    def __init__(self, seed: int) -> None:
        self._random = np.random.PCG64([seed, 2])
        self._due = defaultdict(
            list, {0: list(np.ndindex(NUM_WALKS, SAMPLES_PER_WALK))}
        )

    def due(self, step: int) -> list[tuple[int, int]]:
        """Return the (walk, sample) pairs to overwrite at this step. Must be called in step order."""
        samples = self._due.pop(step, [])
        for sample in samples:
            self._due[(step + 1 << 64) // (self._random.random_raw() + 1)].append(
                sample
            )
        return samples


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most `max_edits`, using the furthest-reaching diagonal algorithm."""
    target_diagonal = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        remaining_edits = max_edits - edits
        for diagonal in range(
            max(-edits, target_diagonal - remaining_edits, -len(left)),
            min(edits, target_diagonal + remaining_edits, len(right)) + 1,
        ):
            row = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal - 1, -1),
                previous.get(diagonal + 1, -2) + 1,
            )
            row = min(row, len(left), len(right) - diagonal)
            furthest[diagonal] = row + _common_prefix_length(
                left, row, right, row + diagonal
            )
        if furthest.get(target_diagonal) == len(left):
            return True
    return False


def _common_prefix_length(
    left: str, left_start: int, right: str, right_start: int
) -> int:
    """Return the length of the common prefix from the given offsets, using galloping search."""
    prefix_length, stride = 0, 1
    while stride:
        segment = left[left_start + prefix_length : left_start + prefix_length + stride]
        if len(segment) == stride and right.startswith(
            segment, right_start + prefix_length
        ):
            prefix_length = prefix_length + stride
            stride = 2 * stride
        else:
            stride //= 2
    return prefix_length


def _union_near_duplicates(
    rows: pa.Table, forest: UnionFind, max_edits: int, edit_share: float
) -> None:
    """Union near-duplicate pairs in each tile, skipping those already connected or ruled out by character counts."""
    texts = rows["text"].to_pylist()
    symbol_counts = np.array(
        [
            np.bincount(encode_symbols([text]), minlength=_ALPHABET_SIZE)
            for text in texts
        ],
        np.int32,
    )
    symbol_counts = symbol_counts[:, symbol_counts.any(axis=0)]
    text_thresholds = np.array(
        [max(max_edits, int(len(text) * edit_share)) for text in texts]
    )
    for left, right in iter_tile_pairs(rows):
        pair_thresholds = np.maximum(text_thresholds[left], text_thresholds[right])
        count_diffs = symbol_counts[left] - symbol_counts[right]
        min_edits = (
            np.abs(count_diffs).sum(axis=1) + np.abs(count_diffs.sum(axis=1))
        ) // 2
        needs_check = (min_edits <= pair_thresholds) & (
            forest.roots(left) != forest.roots(right)
        )
        left = left[needs_check]
        right = right[needs_check]
        pairs = zip(left, right, pair_thresholds[needs_check].tolist(), strict=True)
        is_match = [
            is_within_edit_distance(texts[i], texts[j], threshold)
            for i, j, threshold in pairs
        ]
        forest.unite(left[is_match], right[is_match])


def _random_bits(seed_key: tuple[int, ...], shape: tuple[int, ...]) -> np.ndarray:
    words = np.random.PCG64(seed_key).random_raw(int(np.prod(shape)) // 64)
    return np.unpackbits(words.astype("<u8").view(np.uint8)).reshape(shape)
