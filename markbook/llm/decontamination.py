"""Detect benchmark contamination in documents with sliding-window SimHash, using only Spark SQL functions.

1. Compute the SimHash of the window starting at each word of a document, for every width that an item
   requires. Each item is indexed by all of its windows, at a width chosen so that any passage meeting the
   similarity threshold must contain at least one of them verbatim.
2. Split fingerprints into blocks. Two fingerprints within the Hamming radius differ by at most
   `radius // blocks` bits in some block. The index holds all such variants of the items' blocks, so an
   equi-join finds every fingerprint within the radius (multi-index hashing; Norouzi et al., 2012). Because
   common words make narrow windows look alike, a match must also have the same first and last word, as a
   verbatim window does.
3. Verify every item-length passage that contains a match, using the weighted Jaccard similarity between
   its word shingles and the item's.

Words are lowercased sequences of letters and digits. The result equals that of verifying every passage of every
document: an edited or truncated copy that meets the threshold is found at any offset.

Windows are never shuffled: the index is broadcast, match positions are materialized, and a second scan extracts
the passages. An index too large for one broadcast is split into shards, each of which needs its own scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.rows import MAX_BROADCAST_ROWS, or_empty, row_key, materialize_lookup
from markbook.scratch import materialize, materialize_and_measure

# Window widths in words, each about 25% larger than the previous one. Longer items use the largest width.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 16, 20, 25, 31, 39, 49, 63)


@dataclass(frozen=True)
class MatchOptions:
    """Similarity criteria and Hamming search settings for benchmark matching.

    By default an item needs up to 68 index rows (80 bytes each) per word; a `radius` below `blocks` needs only 4.
    `index_rows` sets how many index rows are broadcast at once and does not affect the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    blocks: int = 4
    index_rows: int = MAX_BROADCAST_ROWS


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    options: MatchOptions = MatchOptions(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best passage for each matching pair of document and benchmark item.

    The output has `doc_id`, `row_key`, `item_id`, `first_word` and `similarity`. `benchmark` must have `item_id`
    and `text`. A shingle shared by n distinct items has weight 1/n, which downweights common instructions.
    Items with identical words are deduplicated, keeping the smallest id. Null and empty texts, and items
    shorter than one shingle, never match. Duplicate rows count once, other columns are ignored, and the
    result is empty if either input is empty.
    """
    items = materialize(_build_weighted_items(benchmark, options), "benchmark-items")
    keyed_docs = docs.select(
        F.col(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        F.col(text_col).alias("text"),
    )
    regions = [
        materialize(_find_candidate_regions(matches), "hit-places")
        for matches in _find_window_matches(keyed_docs, items, options)
    ]
    return materialize(
        _verify_passages(
            _attach_region_words(keyed_docs, reduce(DataFrame.union, regions)),
            items,
            options,
        ),
        "passages",
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: MatchOptions = MatchOptions(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched `item_ids` and their highest `similarity` for each input row.

    Duplicate rows are preserved. Clean rows have empty `item_ids` and a similarity of 0. Rows with duplicate
    or null ids are evaluated independently.
    """
    return _match_rows_to_benchmark(docs, benchmark, options, id_col, text_col).select(
        "doc_id",
        F.isnotnull("similarity").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: MatchOptions = MatchOptions(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all input columns."""
    return (
        _match_rows_to_benchmark(docs, benchmark, options, id_col, text_col)
        .filter(F.isnull("similarity"))
        .select("row.*")
    )


def window_fingerprints(
    windows: DataFrame, max_width: int = WINDOW_WIDTHS[-1]
) -> DataFrame:
    """Replace `hashes` with a SimHash `fingerprint`: the bits set in over half of the `width` hashes from `start`.

    A binary adder tree counts all 64 bit positions in parallel. Each counter is bit-sliced into a list of bigints,
    one per binary digit. The tree takes 63 votes, so the most significant digit of the sum is the majority.
    Narrower windows are padded with votes that cancel out, and votes beyond `max_width` are constants. Unlike
    a loop over the array, this compiles to straight-line code.
    """
    passthrough_cols = [name for name in windows.columns if name != "hashes"]
    votes = [f"{-(i % 2)}L" for i in range(WINDOW_WIDTHS[-1])]
    votes[:max_width] = [
        f"coalesce(get(hashes, if({i} < width, start + {i}, -1)), {votes[i]})"
        for i in range(max_width)
    ]
    counters, votes = [[vote] for vote in votes[::2]], votes[1::2]
    while votes:
        sums, votes = (
            list(map(_add_binary_counters, counters[::2], counters[1::2], votes[::2])),
            votes[1::2],
        )
        counters = [
            [f"counter{n}_digit{position}" for position in range(len(digits))]
            for n, digits in enumerate(sums)
        ]
        named_digits = zip(chain(*sums), chain(*counters), strict=True)
        windows = windows.selectExpr(
            *passthrough_cols,
            "hashes",
            *(f"{digit} AS {name}" for digit, name in named_digits),
        )
    return windows.select(
        *passthrough_cols, F.col(counters[0][-1]).alias("fingerprint")
    )


def joins_within_radius(
    probes: DataFrame,
    indexed: DataFrame,
    options: MatchOptions,
    also_equal: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield one join per index shard, matching rows with equal `width` and `fingerprint`s within the Hamming radius.

    `also_equal` lists additional join keys. A pair appears once for each block it matches on.
    """
    if not 2 <= options.blocks <= 64:
        raise ValueError("A fingerprint is cut into 2 to 64 blocks.")
    block_bits = 64 // options.blocks
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(options.radius // options.blocks + 1)
        for bits in combinations(range(block_bits), num_flips)
    ]
    block_keys = [
        F.shiftleft(F.col("width").cast("long") * options.blocks + block, block_bits)
        + F.shiftrightunsigned("fingerprint", block * block_bits).bitwiseAND(
            (1 << block_bits) - 1
        )
        for block in range(options.blocks)
    ]
    index = (
        indexed.withColumn("block", F.explode(F.array(block_keys)))
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumns(
            {
                "block": F.col("block").bitwiseXOR(F.col("flip")),
                "indexed": F.col("fingerprint"),
            }
        )
        .drop("flip", "width", "fingerprint")
    )
    index, metrics = materialize_and_measure(index, "hamming-index", size=F.count("*"))
    num_shards = max(math.ceil(metrics["size"] / options.index_rows), 1)
    probe_blocks = probes.withColumn("block", F.explode(F.array(block_keys)))
    within_radius = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed"))) <= options.radius
    )
    for shard_id in range(num_shards):
        shard = index.filter(
            F.pmod(F.xxhash64(*index.columns), F.lit(num_shards)) == shard_id
        )
        yield probe_blocks.join(F.broadcast(shard), ["block", *also_equal]).filter(
            within_radius
        ).drop("block", "indexed")


def _match_rows_to_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    options: MatchOptions,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each input `row` with its `doc_id`, plus `item_ids` and `similarity` (both null for clean rows)."""
    matches = (
        find_benchmark_passages(docs, benchmark, options, id_col, text_col)
        .groupBy(F.col("doc_id").alias("found_id"), "row_key")
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    matches = materialize_lookup(
        matches, "benchmark-findings", entries=F.size("item_ids")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("key"),
    )
    join_condition = (F.col("key") == F.col("row_key")) & F.col("doc_id").eqNullSafe(
        F.col("found_id")
    )
    return keyed_docs.join(matches, join_condition, "left")


def _find_window_matches(
    docs: DataFrame, items: DataFrame, options: MatchOptions
) -> Iterator[DataFrame]:
    """Match document windows to item windows. `start` is the window's word offset, `length` the item's word count."""
    widths = (
        sorted(row.width for row in items.select("width").distinct().collect())
        or WINDOW_WIDTHS[-1:]
    )
    hashed_docs = docs.select("row_key", _hash_words(_tokenize("text"))).withColumn(
        "width", F.explode(F.lit(list(widths)))
    )
    hashed_items = items.select(
        "item_key",
        F.size("words").alias("length"),
        "width",
        _hash_words(F.col("words")),
    )
    # Prefilter on the first and last word to skip fingerprinting most windows. The modulo bounds the filter's size.
    slot = F.pmod("ends", F.lit(MAX_BROADCAST_ROWS))
    prefilter = F.broadcast(
        _sliding_windows(hashed_items).select(slot.alias("slot")).distinct()
    )
    probes = window_fingerprints(
        _sliding_windows(hashed_docs).join(
            prefilter, slot == F.col("slot"), "left_semi"
        ),
        widths[-1],
    )
    indexed = window_fingerprints(_sliding_windows(hashed_items), widths[-1])
    return joins_within_radius(
        probes, indexed.drop("start"), options, also_equal=["ends"]
    )


def _find_candidate_regions(matches: DataFrame) -> DataFrame:
    """Return the regions that may contain a match, each covering `length` passages from word offset `origin`.

    Origins are multiples of `length`. With a negative origin, passages start before the beginning of the document.
    """
    aligned_start = F.col("start") - F.col("start") % F.col("length")
    origins = F.explode(F.array(aligned_start - F.col("length"), aligned_start)).alias(
        "origin"
    )
    return matches.select("row_key", "item_key", "length", origins).distinct()


def _attach_region_words(docs: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each candidate region with the `words` covered by its passages."""
    regions_by_row = regions.groupBy("row_key").agg(
        F.collect_set(F.struct("item_key", "length", "origin")).alias("places")
    )
    first_word = F.greatest("origin", F.lit(0))
    return (
        docs.join(
            materialize_lookup(
                regions_by_row, "places-by-row", entries=F.size("places")
            ),
            "row_key",
        )
        .withColumn("words", _tokenize("text"))
        .select("doc_id", "row_key", "words", F.inline("places"))
        .withColumn(
            "words",
            F.slice(
                "words",
                first_word + 1,
                F.col("origin") + 2 * F.col("length") - 1 - first_word,
            ),
        )
    )


def _verify_passages(
    regions: DataFrame, items: DataFrame, options: MatchOptions
) -> DataFrame:
    """Return the best passages that meet the similarity threshold. Passages are clipped to the document bounds."""
    length, origin = F.col("length"), F.col("origin")

    def slice_to_passage(array_col: str, start: Column) -> Column:
        first_word = F.greatest(start, F.lit(0))
        num_ngrams = F.greatest(
            start + length - first_word - options.shingle_words + 1, F.lit(0)
        )
        return F.slice(
            array_col, first_word - F.greatest(origin, F.lit(0)) + 1, num_ngrams
        )

    def can_meet_threshold(start: Column) -> Column:
        """Check an upper bound on similarity: weights are at most 1, so the shared count bounds the shared weight."""
        return (
            F.size(F.array_remove(slice_to_passage("shared", start), False))
            / F.col("weight")
            >= options.min_similarity
        )

    has_min_overlap = (
        F.size(F.array_intersect("runs", F.map_keys("weights"))) / F.col("weight")
        >= options.min_similarity
    )
    shared_mask = F.transform(
        "runs", lambda ngram: F.isnotnull(F.col("weights")[ngram])
    )
    scored_passages = (
        regions.join(
            items.select("item_key", "item_id", "weights", "weight"), "item_key"
        )
        .withColumn("runs", _runs(F.col("words"), options.shingle_words))
        .withColumn("shared", F.explode(F.when(has_min_overlap, F.array(shared_mask))))
        .withColumn(
            "begin",
            F.explode(
                F.filter(F.sequence(origin, origin + length - 1), can_meet_threshold)
            ),
        )
        .withColumn("first_word", F.greatest("begin", F.lit(0)))
        .withColumn(
            "shingles", F.array_distinct(slice_to_passage("runs", F.col("begin")))
        )
        .withColumn(
            "similarity", _weighted_jaccard(F.col("shingles"), F.col("weights"))
        )
    )
    return _select_best_passages(scored_passages).filter(
        F.col("similarity") >= options.min_similarity
    )


def _select_best_passages(scored_passages: DataFrame) -> DataFrame:
    first_word = F.min_by(
        "first_word", F.struct(-F.col("similarity"), "first_word")
    ).alias("first_word")
    return scored_passages.groupBy("doc_id", "row_key", "item_id").agg(
        first_word, F.max("similarity").alias("similarity")
    )


def _build_weighted_items(benchmark: DataFrame, options: MatchOptions) -> DataFrame:
    """Return each distinct benchmark item with its `words`, window `width` and shingle `weights`."""
    items = (
        benchmark.groupBy(_tokenize("text").alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item_key", F.xxhash64("words"))
    )
    item_shingles = items.select(
        "item_key",
        F.explode(_shingles(F.col("words"), options.shingle_words)).alias("shingle"),
    )
    shingle_weights = item_shingles.groupBy("shingle").agg(
        (1 / F.count("*")).alias("weight")
    )
    entries = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    item_weights = (
        item_shingles.join(shingle_weights, "shingle")
        .groupBy("item_key")
        .agg(F.map_from_entries(entries).alias("weights"))
    )
    return (
        items.join(item_weights, "item_key")
        .withColumn("weight", _array_sum(F.map_values("weights")))
        .withColumn("unedited", _min_exact_match_words(options))
        .withColumn(
            "width",
            F.coalesce(
                *(
                    F.when(F.col("unedited") >= width, width)
                    for width in reversed(WINDOW_WIDTHS)
                )
            ),
        )
    )


def _min_exact_match_words(options: MatchOptions) -> Column:
    """Return the number of consecutive item words that any passage meeting the threshold must contain.

    A passage with similarity s and f shingles not in the item shares at least s * (weight + f) shingles with it, in
    at most f + 1 contiguous runs. The longest run is minimized at the largest possible f, weight * (1 - s) / s. If
    the overlap between two shingles repeats within the item, only one shingle is guaranteed, since a passage can
    skip between the repeats.
    """
    threshold = options.min_similarity
    overlap = options.shingle_words - 1
    weight = F.col("weight")
    min_run_length = F.ceil(
        F.round(
            F.try_divide(threshold * weight, (1 - threshold) * weight + threshold), 6
        )
    )
    has_unique_overlaps = (
        F.size(_shingles(F.col("words"), overlap)) == F.size("words") - overlap + 1
    )
    return F.greatest(F.when(has_unique_overlaps, min_run_length), F.lit(1)) + overlap


def _sliding_windows(df: DataFrame) -> DataFrame:
    """Return one row per window, with its `start` offset and `ends`, a hash of its first and last word."""
    last_start = F.size("hashes") - F.col("width")
    start = F.col("start")
    windows = df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return windows.withColumn(
        "ends",
        F.xxhash64(F.get("hashes", start), F.get("hashes", start + F.col("width") - 1)),
    )


def _add_binary_counters(
    left: Sequence[str], right: Sequence[str], carry: str
) -> list[str]:
    """Return SQL expressions for the digits of the sum of two counters and a carry-in, least significant first."""
    digits = []
    for a, b in zip(left, right, strict=True):
        digits.append(f"({a} ^ {b}) ^ {carry}")
        carry = f"(({a} & {b}) | (({a} ^ {b}) & {carry}))"
    return [*digits, carry]


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(or_empty(text_col)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word)).alias("hashes")


def _runs(words: Column, length: int) -> Column:
    ngrams = F.transform(
        words, lambda _, i: F.array_join(F.slice(words, i + 1, length), " ")
    )
    return F.slice(ngrams, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))


def _shingles(words: Column, length: int) -> Column:
    return F.array_distinct(_runs(words, length))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _weighted_jaccard(shingles: Column, weights: Column) -> Column:
    """Compute the weighted Jaccard similarity of a passage and an item. Shingles not in the item have weight 1."""
    intersection_weight = _array_sum(
        F.transform(
            F.array_intersect(F.map_keys(weights), shingles),
            lambda shingle: weights[shingle],
        )
    )
    return intersection_weight / (
        _array_sum(F.map_values(weights))
        + F.size(F.array_except(shingles, F.map_keys(weights)))
    )
