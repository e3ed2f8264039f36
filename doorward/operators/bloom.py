"""A Bloom filter stored as a table, so that no task has to hold or merge the entire filter.

Each value sets one bit in each of the eight words of a single block (the blocked filter of Putze,
Sanders and Singler). Each block is a row: building is a grouped bitwise OR, and probing is an equi-join.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorward.schemas import Schema
from doorward.session import pin

_WORDS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)

FILTER_BLOCK_SCHEMA: Schema = {
    "block": "bigint",
    "blocks": "bigint",
    **dict.fromkeys(_WORDS, "bigint"),
}


def _block_index(value_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value_col), F.lit(num_blocks))


def _bit_masks(value_col: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from a separate six bits of a second hash."""
    value_hash = F.xxhash64(value_col, F.lit(1))
    offsets = [
        F.shiftright(value_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORDS))
    ]
    one = F.lit(1).cast("bigint")
    return {
        word: F.call_function("shiftleft", one, offset)
        for word, offset in zip(_WORDS, offsets)
    }


def build_filter(df: DataFrame, value_col: str, bits_per_value: int = 24) -> DataFrame:
    """Build a Bloom filter on a column. At 24 bits per value, the false positive rate is about 1 in 10,000."""
    distinct_df = pin(
        df.filter(F.col(value_col).isNotNull()).select(value_col).distinct()
    )
    num_blocks = math.ceil(distinct_df.count() * bits_per_value / _BLOCK_BITS) + 1
    return distinct_df.groupBy(_block_index(value_col, num_blocks).alias("block")).agg(
        F.lit(num_blocks).alias("blocks"),
        *[F.bit_or(mask).alias(word) for word, mask in _bit_masks(value_col).items()],
    )


def filter_definitely_absent(
    df: DataFrame, value_col: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose value is definitely not in the Bloom filter. Expects one row per value."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df
    bit_checks = [
        F.col(word).bitwiseAND(mask) != 0
        for word, mask in _bit_masks(value_col).items()
    ]
    might_contain = reduce(
        and_, bit_checks, F.col("block") == _block_index(value_col, first_block.blocks)
    )
    return df.join(bloom_filter, might_contain, "left_anti")
