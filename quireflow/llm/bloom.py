"""A blocked Bloom filter, built and probed using only column expressions.

A key sets one bit in each of the eight 64-bit words of a single block, so a probe reads one cache
line (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# The filter is broadcast, so cap it at 64 MiB. Further keys only raise the false positive rate.
MAX_BLOCKS = 1 << 20

_WORDS = [f"_word_{i}" for i in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``block_count`` blocks. Only non-empty blocks are stored in ``blocks``."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, key_count: int, max_blocks: int = MAX_BLOCKS
    ) -> Self:
        """Build a filter from the ``key`` column, sized for about ``key_count`` keys."""
        block_count = min(max(math.ceil(key_count * BITS_PER_KEY / 512), 1), max_blocks)
        words = [F.bit_or(mask).alias(word) for word, mask in _bits(key).items()]
        return cls(
            df.groupBy(_block(key, block_count).alias("_block")).agg(*words),
            block_count,
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose ``key`` is in the filter, plus false positives, without a shuffle."""
        is_set = [
            mask.bitwiseAND(F.col(word)) != 0 for word, mask in _bits(key).items()
        ]
        return (
            df.withColumn("_block", _block(key, self.block_count))
            .join(F.broadcast(self.blocks), "_block")
            .filter(reduce(and_, is_set))
            .drop("_block", *_WORDS)
        )


def _block(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bits(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
    second_hash = F.xxhash64(F.xxhash64(key))
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(len(_WORDS))
    ]
    return {
        word: F.call_function("shiftleft", one, position.cast("int"))
        for word, position in zip(_WORDS, positions)
    }
