"""Exact bitmap index that classifies incoming rows by id before any row is shuffled.

Ids are packed into 64-bit words and blocks of `WORDS_PER_BLOCK` words. Only the blocks that resolve the most
rows are kept, which bounds the broadcast size. The result is correct for any ids, since rows in other blocks
stay unresolved. Sequential ids, even with wide gaps, produce dense blocks and leave few rows unresolved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.scratch import materialize_and_measure

WORD_BITS = 6
WORD_INDEX_BITS = 4
WORDS_PER_BLOCK = 1 << WORD_INDEX_BITS
# Minimum number of ids that a word must resolve to be worth broadcasting.
MIN_IDS_PER_WORD = 2
# Caps each bitmap at 64 MB, which covers 512 million ids.
MAX_BLOCKS = 500_000


@dataclass(frozen=True)
class IdBitmapIndex:
    """Index of incoming ids, with two bitmaps per `_block`.

    An id is `_fresh` if it occurs once and is not already stored, and `_settled` if it is fresh or stored.
    """

    blocks: DataFrame

    @classmethod
    def build(
        cls, incoming: DataFrame, stored: DataFrame, key: str
    ) -> IdBitmapIndex | None:
        """Build the index from both tables' bigint ids, shuffling only words. Return None if it resolves no ids."""
        word = word_index(F.col(key)).alias("word")
        mask = bit_mask(F.col(key))
        words = (
            incoming.select(word, mask.alias("offered"))
            .unionByName(
                stored.select(word, mask.alias("stored")), allowMissingColumns=True
            )
            .groupBy("word")
            .agg(
                F.count("offered").alias("row_count"),
                F.bit_or("offered").alias("offered"),
                F.bit_xor("offered").alias("odd"),
                F.zeroifnull(F.bit_or("stored")).alias("stored"),
            )
            # The equality holds only if no id occurs more than twice, so ids with an odd count occur exactly once.
            .withColumn(
                "_fresh",
                F.expr(
                    "if(row_count = 2 * bit_count(offered) - bit_count(odd), odd & ~stored, 0)"
                ),
            )
            .withColumn("_settled", F.expr("_fresh | (offered & stored)"))
        )
        blocks = (
            words.filter(F.bit_count("_settled") >= MIN_IDS_PER_WORD)
            .groupBy(F.shiftright("word", WORD_INDEX_BITS).alias("_block"))
            .agg(
                _collect_block_words("_fresh"),
                _collect_block_words("_settled"),
                F.sum(F.bit_count("_settled")).alias("_id_count"),
            )
            # Drop sparse blocks, whose bitmap would be larger than the ids themselves.
            .filter(F.col("_id_count") >= WORDS_PER_BLOCK)
        )
        blocks, metrics = materialize_and_measure(
            blocks, "id-screen", count=F.count("*")
        )
        if metrics["count"] > MAX_BLOCKS:
            ranked_blocks = blocks.select("_block", "_id_count").orderBy(
                F.desc("_id_count"), "_block"
            )
            blocks = blocks.join(ranked_blocks.limit(MAX_BLOCKS), "_block", "left_semi")
        return cls(blocks) if metrics["count"] else None

    def fresh(self, df: DataFrame, id_col: Column) -> DataFrame:
        """Return the incoming rows whose id is known to be unique and not already stored."""
        return self._flagged(df, id_col, "_fresh").filter("_fresh").drop("_fresh")

    def unsettled(self, df: DataFrame, id_col: Column) -> DataFrame:
        """Return the rows that still need a duplicate check, including those with a null id."""
        return (
            self._flagged(df, id_col, "_settled")
            .filter("NOT _settled")
            .drop("_settled")
        )

    def _flagged(self, df: DataFrame, id_col: Column, bitmap_col: str) -> DataFrame:
        bitmaps = F.broadcast(self.blocks.select("_block", bitmap_col))
        word = F.col(bitmap_col)[_place(word_index(id_col))]
        is_set = F.coalesce(word.bitwiseAND(bit_mask(id_col)) != 0, F.lit(False))
        joined = df.join(
            bitmaps,
            F.shiftright(id_col, WORD_BITS + WORD_INDEX_BITS) == F.col("_block"),
            "left",
        )
        return joined.select(*df.columns, is_set.alias(bitmap_col))


def word_index(id_col: Column) -> Column:
    """Return the index of the bitmap word that contains an id."""
    return F.shiftright(id_col, WORD_BITS)


def bit_mask(id_col: Column) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    bit_offset = id_col.bitwiseAND((1 << WORD_BITS) - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)


def _place(word: Column) -> Column:
    return word.bitwiseAND(WORDS_PER_BLOCK - 1).cast("int")


def _collect_block_words(bitmap_col: str) -> Column:
    """Return an aggregate that collects a block's words into an array indexed by offset."""
    words = [
        F.when(_place(F.col("word")) == offset, F.col(bitmap_col)).otherwise(0)
        for offset in range(WORDS_PER_BLOCK)
    ]
    return F.array(*map(F.bit_or, words)).alias(bitmap_col)
