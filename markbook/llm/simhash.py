"""Near-duplicate detection using SimHash and pigeonhole blocking (Charikar, 2002; Manku et al., 2007).

Each fingerprint is split into `max_distance + key_blocks` blocks. Two fingerprints within the distance
threshold differ in at most `max_distance` blocks, so they match on some combination of `key_blocks` blocks.
Distinct fingerprints are joined on every such combination, and candidate pairs are verified by Hamming
distance. There are no false negatives, and identical fingerprints are compared only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.llm.batches import apply_kernel
from markbook.llm.buckets import (
    UnionFind,
    label_components,
    link_within_buckets,
    iter_tile_pairs,
)
from markbook.llm.rows import or_empty, row_key, materialize_lookup
from markbook.scratch import materialize

HASH_SEED = 42
# Text chunk size, small enough that the per-bit counts of a chunk fit in 16 bits.
STRETCH_BYTES = 1 << 16

_GAP = re.compile(rb"\s|\Z")


@dataclass(frozen=True)
class SimHashOptions:
    """SimHash settings. `shingle_words` and `max_distance` affect the result; the rest only tune performance.

    Increasing `key_blocks` gives longer keys and fewer false candidates, but more rows per fingerprint: at
    distance 4, three blocks give 35 keys of 27 bits and four give 70 keys of 32 bits. A task compares at
    most about `2 * chunk_size` fingerprints pairwise.
    """

    shingle_words: int = 4
    max_distance: int = 4
    key_blocks: int = 3
    chunk_size: int = 1024


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles, including duplicates. Text with fewer than `shingle_words` words
    produces one shorter shingle. Null or blank text has fingerprint 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_of(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return apply_kernel(or_empty(text).cast("binary"), lambda: kernel, "long")


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Compute the `simhash` of a single text, tokenizing it in chunks to limit memory use."""
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hashes)
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Blank texts all have fingerprint 0 and share a group. Duplicate rows and ids are preserved, and rows
    are linked by text only. `component_id` is null only if every id in the group is null. Other columns
    are not read, and empty input produces empty output.
    """
    groups = _assign_duplicate_groups(docs, options, id_col, text_col)
    return groups.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    options: SimHashOptions = SimHashOptions(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each group from `near_duplicate_groups` to the row with the smallest id, keeping all columns.

    Ties are broken by row content. Only rows that share the same id and text need to be sorted.
    """
    groups = _assign_duplicate_groups(docs, options, id_col, text_col)
    canonical_keys = (
        groups.filter("row_key = first_key")
        .groupBy("first_key", "component_id")
        .count()
    )
    canonical_keys = materialize_lookup(canonical_keys, "group-firsts")
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        row_key(id_col, text_col).alias("key"),
    )
    is_canonical = (F.col("key") == F.col("first_key")) & F.col("id").eqNullSafe(
        F.col("component_id")
    )
    unique = keyed.join(canonical_keys.filter("count = 1"), is_canonical, "left_semi")
    duplicates = keyed.join(
        canonical_keys.filter("count > 1"), is_canonical, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", "id").orderBy(F.xxhash64(F.to_json("row")))
    )
    return unique.union(
        duplicates.withColumn("place", row_number).filter("place = 1").drop("place")
    ).select("row.*")


def hamming_links(
    fingerprints: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return edges between bigint `node` values, with the same connectivity as all pairs within `max_distance`."""
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in _key_masks(options)
    ]
    # Repartition explicitly: AQE would size partitions before each fingerprint is exploded into many rows.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = (
        fingerprints.select("node")
        .distinct()
        .repartition(num_partitions, F.xxhash64("node"))
    )
    bucketed = repartitioned.withColumn("bucket", F.explode(F.array(bucket_keys)))
    compare = partial(_union_similar_pairs, max_distance=options.max_distance)
    return link_within_buckets(bucketed, compare, options.chunk_size, F.lit(1))


def _assign_duplicate_groups(
    docs: DataFrame, options: SimHashOptions, id_col: str, text_col: str
) -> DataFrame:
    hashed = docs.select(
        F.col(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        simhash(F.col(text_col), options.shingle_words).alias("node"),
    )
    hashed = materialize(hashed, "simhashes")
    return label_components(hashed, hamming_links(hashed, options))


def _key_masks(options: SimHashOptions) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks."""
    num_blocks = options.max_distance + options.key_blocks
    block_masks = [
        (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, options.key_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _union_similar_pairs(rows: pa.Table, forest: UnionFind, max_distance: int) -> None:
    fingerprints = rows["node"].to_numpy().view(np.uint64)
    for left, right in iter_tile_pairs(rows):
        is_similar = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        forest.unite(left[is_similar], right[is_similar])


def _iter_shingle_chunks(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles per chunk, splitting at word boundaries and carrying trailing words into the next chunk."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        end = _GAP.search(text, start + STRETCH_BYTES).end()
        words += text[start:end].lower().split()
        start = end
        if len(words) >= length:
            yield map(
                b" ".join,
                zip(
                    *(islice(words, offset, None) for offset in range(length)),
                    strict=False,
                ),
            )
            words, has_full_shingle = words[len(words) - length + 1 :], True
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
