"""Bitmap pre-filter for deduplication, so only candidate duplicates are shuffled as full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.schema import quoted
from farelake.sources.scratch import checkpoint

# Maximum number of 64-bit words in the bitmap (one per row), regardless of input size.
SIEVE_WORDS = 1 << 19


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows guaranteed to be unique on `columns` and candidate duplicates.

    Eagerly shuffles one hash per row; each repeated hash sets a bit in a broadcast bitmap. False
    positives become more likely as the bitmap fills, so the candidates still need an exact
    comparison. `df` is evaluated more than once and must be deterministic.
    """
    key_hash = F.xxhash64(*map(quoted, columns))
    duplicate_hashes = df.groupBy(key_hash.alias("code")).count().where("count > 1")
    word_index, mask = _bitmap_position(F.col("code"))
    words = duplicate_hashes.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    bitmap = F.broadcast(checkpoint(words))

    word_index, mask = _bitmap_position(key_hash)
    is_candidate = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    return df.join(bitmap, is_candidate, "left_anti"), df.join(
        bitmap, is_candidate, "left_semi"
    )


def _bitmap_position(code: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a hash code."""
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(code, 64).cast("int")
    )
    return F.pmod(F.shiftright(code, 6), SIEVE_WORDS), mask
