"""A distributed Bloom filter, stored as a table so that it scales to more keys than one machine can hold.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one row of eight
64-bit words and sets one bit in each. A lookup is therefore a single equi-join, which Spark
runs as a broadcast join when the materialized filter is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import all_of
from markbook.scratch import materialize

WORDS_PER_BLOCK = 8
# Sixteen bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32


@dataclass(frozen=True)
class BloomFilterTable:
    """A Bloom filter with `block_count` blocks, of which `blocks` stores only the non-empty ones."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> BloomFilterTable:
        """Build and materialize a Bloom filter over the `key` column."""
        block_count = df.count() // KEYS_PER_BLOCK + 1
        words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
        blocks = df.groupBy(_block(key, block_count).alias("_block")).agg(*words)
        return cls(materialize(blocks, "bloom-filter"), block_count)

    def screen(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a membership flag with no false negatives and rare false positives. Key types must match."""
        all_bits_set = all_of(
            F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()
        )
        return (
            df.withColumn("_block", _block(key, self.block_count))
            .join(self.blocks, "_block", "left")
            .select(
                *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
            )
        )


def _block(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), block_count)


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, using six bits of a second hash as the bit position."""
    second_hash = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("bigint")
    bits = [
        F.shiftright(second_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    ]
    return {
        f"_word_{word}": F.call_function("shiftleft", one, bit)
        for word, bit in enumerate(bits)
    }
