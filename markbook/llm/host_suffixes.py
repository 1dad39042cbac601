"""Count how many pages of a host repeat each block, using a sparse suffix array over the host's pages.

Each page is a token *stream*: the tag of each block followed by its words. In the suffix array of the
concatenated streams, a substring shared by several pages forms a *group* of adjacent suffixes.

The array is sparse and keeps only *anchors*: suffixes where the minimum of the first n tokens is in the first
or last position, with tags sorting lowest and words ordered by hash (closed syncmers; Edgar, 2021). Anchor
selection depends only on those n tokens. Every repeat of 2n - 2 tokens contains an anchor, and anchors cover
a repeat without gaps, except for at most n - 2 tokens at an end that is not a tag.

For a host of any size, the counts match those of a single suffix array over all its pages:

1. Partition the pages into slices of bounded size. Duplicate streams count only in their first slice.
2. In each slice, sort the suffixes, count the pages in each group, and key the group by a 64-bit hash.
3. Merge the partial counts by hash range. Even a template on every page adds only one entry per slice.
4. Return to each slice the totals that exceed its local counts.

A host that fits in one slice emits no partial counts, because its local counts are already the totals.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

# Each hash range holds roughly this many slices' worth of suffix groups.
SLICES_PER_RANGE = 4

_PAGE_COUNT_DTYPE = np.dtype([("name", "<u8"), ("pages", "<i8")])
# Hash key of the empty substring. Every page contains it, so its total is the host's page count.
_ALL_PAGES_KEY = np.uint64(0)
_STREAM_DIGEST_SCHEMA = pa.schema(
    {"host": pa.int64(), "slice": pa.int64(), "digest": pa.binary()}
)
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "range": pa.int64(),
        "slice": pa.int64(),
        "tallies": pa.binary(),
    }
)
_MERGED_COUNTS_SCHEMA = pa.schema({"slice": pa.int64(), "tallies": pa.binary()})


def pack_stream(blocks: Iterable[tuple[str, str]]) -> bytes:
    """Compress the tags and single-line texts of a page's blocks. Return empty bytes if there are none."""
    stream = "\n".join(f"<{tag}> {text}" for tag, text in blocks).encode()
    return stream and zstandard.compress(stream, 1)


def unpack_stream(stream: bytes) -> tuple[list[str], list[str]]:
    """Decompress a non-empty stream into its block tags and texts."""
    lines = [
        line[1:].split("> ", 1)
        for line in zstandard.decompress(stream).decode().split("\n")
    ]
    return [tag for tag, _ in lines], [text for _, text in lines]


def count_host_repeats(slices: GroupedData, length: int) -> DataFrame:
    """Return packed page counts (`tallies`) per `slice` for `length`-token substrings shared with other slices.

    `slices` holds pages grouped by `slice`. Each row has a packed `stream`, a `host` and the host's slice count
    (`slices`).
    """
    digests_df = slices.applyInArrow(
        _compute_stream_digests, "host long, slice long, digest binary"
    )
    row_number = F.row_number().over(
        Window.partitionBy("host", "digest").orderBy("slice")
    )
    duplicates_df = (
        digests_df.withColumn("place", row_number)
        .filter("place > 1")
        .select("slice", "digest")
    )
    partial_counts_df = slices.cogroup(duplicates_df.groupBy("slice")).applyInArrow(
        lambda pages, duplicates: _partition_counts_by_range(pages, duplicates, length),
        "host long, range long, slice long, tallies binary",
    )
    return partial_counts_df.groupBy("host", "range").applyInArrow(
        _merge_range_counts, "slice long, tallies binary"
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first `depth` tokens, and whether each prefix matches the previous one.

    Prefix doubling compares twice as many tokens in each round. Suffixes with equal prefixes stay in
    position order; a longer repeat appears as a chain of such matches.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[: max(len(keys) - step, 0)] += ranks[step:]
        order = np.argsort(keys, kind="stable")
        matches_previous = np.diff(keys[order], prepend=-1) == 0
        ranks[order] = np.cumsum(~matches_previous)
        prefix_length += step
        if prefix_length >= depth:
            return order, matches_previous


def find_anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """Flag the positions that start a window of `length` hashes with its minimum first or last."""
    window_min = hashes
    for offset in range(1, length):
        window_min = np.minimum(window_min, np.roll(hashes, -offset))
    return (hashes == window_min) | (np.roll(hashes, 1 - length) == window_min)


class SuffixGroups:
    """Groups of `chosen` suffixes that share their first `length` tokens without crossing a page boundary.

    `pages` gives the page index of each token and must be in ascending order.
    """

    def __init__(
        self, tokens: np.ndarray, pages: np.ndarray, length: int, chosen: np.ndarray
    ) -> None:
        order, matches_previous = build_suffix_array(tokens, length)
        fits_in_page = (
            np.searchsorted(pages, pages, side="right") - np.arange(len(pages))
            >= length
        )
        is_selected = (fits_in_page & chosen)[order]
        is_group_start = (
            np.diff(np.cumsum(~matches_previous)[is_selected], prepend=0) > 0
        )
        self._length, self._pages = length, pages
        self._starts = order[is_selected]
        self._run_of = np.cumsum(is_group_start) - 1
        self._opens_page = is_group_start | (
            np.diff(pages[self._starts], prepend=-1) != 0
        )
        self.first_starts = self._starts[is_group_start]

    def page_counts(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the distinct pages in each group, considering only those flagged in `page_mask`."""
        is_counted = self._opens_page & page_mask[self._pages[self._starts]]
        return np.bincount(self._run_of[is_counted], minlength=len(self.first_starts))

    def token_spread(self, counts: np.ndarray) -> np.ndarray:
        """Return the highest count among the groups covering each token, with a minimum of 1."""
        frequencies = np.ones(len(self._pages), np.int64)
        suffix_counts = counts[self._run_of]
        for offset in range(self._length):
            frequencies[self._starts + offset] = np.maximum(
                frequencies[self._starts + offset], suffix_counts
            )
        return frequencies


class SliceIndex:
    """Sparse suffix array over the distinct, non-empty streams of a slice."""

    def __init__(self, streams: Iterable[bytes], length: int) -> None:
        self._streams = list(dict.fromkeys(filter(None, streams)))
        blocks = pc.split_pattern(
            pa.array(map(zstandard.decompress, self._streams), pa.large_binary()), "\n"
        )
        words = pc.split_pattern(blocks.values, " ")
        self._block_counts = blocks.value_lengths().to_numpy()
        self._sizes = words.value_lengths().to_numpy()
        self._tag_places = self._sizes.cumsum() - self._sizes
        self._block_of = pc.list_parent_indices(words).to_numpy()
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy()
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )[tokens]
        anchor_hashes = hashes.copy()
        anchor_hashes[self._tag_places] = 0
        page_ids = pc.list_parent_indices(blocks).to_numpy()[self._block_of]
        self._runs = SuffixGroups(
            tokens, page_ids, length, find_anchors(anchor_hashes, length)
        )
        self._names = np.append(
            _hash_substrings(hashes, self._runs.first_starts, length), _ALL_PAGES_KEY
        )

    def tallies(self, excluded_digests: Collection[bytes] = ()) -> np.ndarray:
        """Return each group's hash (`name`) and page count (`pages`), skipping streams in `excluded_digests`."""
        page_mask = np.array(
            [_digest(stream) not in excluded_digests for stream in self._streams], bool
        )
        counts = np.append(self._runs.page_counts(page_mask), page_mask.sum())
        return np.asarray(
            np.rec.fromarrays([self._names, counts], _PAGE_COUNT_DTYPE),
            _PAGE_COUNT_DTYPE,
        )

    def block_spreads(
        self, totals: Iterable[bytes]
    ) -> tuple[dict[bytes, np.ndarray], int]:
        """Return the page frequency of each block, keyed by stream, and the host's page count.

        A block's page frequency is the highest page count reached by more than half of its words.
        `totals` holds this slice's packed counts from `count_host_repeats`.
        """
        counts = self.tallies()["pages"]
        hash_order = np.argsort(self._names)
        for total in map(_unpack_counts, totals):
            counts[
                hash_order[
                    np.searchsorted(self._names, total["name"], sorter=hash_order)
                ]
            ] = total["pages"]
        frequencies = self._runs.token_spread(counts)
        frequencies[self._tag_places] = 0
        base = frequencies.max(initial=0) + 1
        medians = (
            np.sort(self._block_of * base + frequencies)[
                self._tag_places + self._sizes // 2
            ]
            % base
        )
        medians_by_stream = np.split(medians, self._block_counts.cumsum())[:-1]
        return dict(zip(self._streams, medians_by_stream, strict=True)), int(counts[-1])


def _compute_stream_digests(pages: pa.Table) -> pa.Table:
    metadata = _get_slice_metadata(pages)
    streams = (
        set(filter(None, pages["stream"].to_pylist())) if metadata["slices"] > 1 else ()
    )
    return pa.Table.from_pylist(
        [{**metadata, "digest": _digest(stream)} for stream in streams],
        _STREAM_DIGEST_SCHEMA,
    )


def _partition_counts_by_range(
    pages: pa.Table, duplicates: pa.Table, length: int
) -> pa.Table:
    metadata = _get_slice_metadata(pages)
    if metadata["slices"] == 1:
        return _PARTIAL_COUNTS_SCHEMA.empty_table()
    counts = SliceIndex(pages["stream"].to_pylist(), length).tallies(
        set(duplicates["digest"].to_pylist())
    )
    counts = counts[np.argsort(counts["name"])]
    range_ids = (counts["name"] >> 32) * math.ceil(
        metadata["slices"] / SLICES_PER_RANGE
    ) >> 32
    ranges, range_starts = np.unique(range_ids, return_index=True)
    parts = zip(
        ranges.tolist(),
        map(_pack_counts, np.split(counts, range_starts[1:])),
        strict=True,
    )
    return pa.Table.from_pylist(
        [{**metadata, "range": range_id, "tallies": part} for range_id, part in parts],
        _PARTIAL_COUNTS_SCHEMA,
    )


def _merge_range_counts(sent: pa.Table) -> pa.Table:
    parts = [_unpack_counts(part) for part in sent["tallies"].to_pylist()]
    counts = np.concatenate(parts)
    _, group_ids = np.unique(counts["name"], return_inverse=True)
    totals = np.bincount(group_ids, counts["pages"])[group_ids]
    exceeds_local = totals > counts["pages"]
    counts["pages"] = totals
    offsets = np.cumsum([len(part) for part in parts])[:-1]
    updates = zip(
        sent["slice"].to_pylist(),
        np.split(counts, offsets),
        np.split(exceeds_local, offsets),
        strict=True,
    )
    rows = [
        {"slice": slice_id, "tallies": _pack_counts(part[mask])}
        for slice_id, part, mask in updates
        if mask.any()
    ]
    return pa.Table.from_pylist(rows, _MERGED_COUNTS_SCHEMA)


def _get_slice_metadata(pages: pa.Table) -> dict[str, int]:
    return {name: pages[name][0].as_py() for name in ("host", "slice", "slices")}


def _digest(stream: bytes) -> bytes:
    return xxhash.xxh64_digest(stream)


def _hash_substrings(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        combined = (combined ^ combined >> 29) * np.uint64(0x9E3779B97F4A7C15) + hashes[
            starts + offset
        ]
    return combined


def _pack_counts(tallies: np.ndarray) -> bytes:
    """Compress the counts, grouping bytes by significance so small counts and sorted hashes compress well."""
    return zstandard.compress(
        tallies.view(np.uint8).reshape(-1, _PAGE_COUNT_DTYPE.itemsize).T.tobytes(), 1
    )


def _unpack_counts(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _PAGE_COUNT_DTYPE.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), _PAGE_COUNT_DTYPE)
