"""Detect candidate duplicates with a bitmap filter, shuffling only key hashes for other rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quireflow.storage import workspace

# Maximum number of 64-bit words in the duplicate-key bitmap, so it can always be broadcast.
BITMAP_WORDS = 2**19


@contextmanager
def sift_repeats(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split ``rows`` into those with guaranteed unique keys and candidate duplicates.

    Candidates include every row with a duplicate key, plus false positives that hash to the same
    bit. The false positive rate grows as the bitmap fills. ``rows`` is scanned more than once.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = (
        rows.groupBy(key_hash.alias("draw")).count().filter(F.col("count") > 1)
    )
    bitmap = duplicate_hashes.groupBy(_word(F.col("draw")).alias("_word")).agg(
        F.bit_or(_bit_mask(F.col("draw"))).alias("_bits")
    )
    is_unique = (
        F.coalesce(F.col("_bits").bitwiseAND(_bit_mask(key_hash)), F.lit(0)) == 0
    )
    with workspace() as stage:
        joined = rows.join(
            F.broadcast(stage(bitmap)), _word(key_hash) == F.col("_word"), "left"
        )
        candidates = stage(joined.filter(~is_unique).select(*rows.columns))
        yield joined.filter(is_unique).select(*rows.columns), candidates


def _word(draw: Column) -> Column:
    return F.pmod(F.shiftright(draw, 6), F.lit(BITMAP_WORDS))


def _bit_mask(draw: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), draw.bitwiseAND(63).cast("int")
    )
