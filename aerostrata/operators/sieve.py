"""Separate rows with definitely unique keys from possible duplicates, shuffling only the key hashes.

Uses a Bloom filter of the duplicate hashes, stored as 64-bit words. It has no false negatives. False positives
(about 1% with five million duplicated keys) add work but do not affect results.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.evaluation import once

# Caps the Bloom filter's row count regardless of input size, so it can always be broadcast.
_BITMAP_WORDS = 1 << 20


def build_duplicate_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter of the 64-bit ``key_hash`` values that occur in more than one row."""
    duplicates_df = df.groupBy(key_hash.alias("hash")).count().filter("count > 1")
    return duplicates_df.groupBy(_word(F.col("hash")).alias("_word")).agg(
        F.bit_or(_bits(F.col("hash"))).alias("_bits")
    )


def split_by_duplicate_filter(
    df: DataFrame, filter_df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with definitely unique keys and possible duplicates. Each result scans ``df``."""
    hashed_df = df.withColumn("_hash", once(key_hash)).withColumn(
        "_word", _word(F.col("_hash"))
    )
    joined_df = hashed_df.join(F.broadcast(filter_df), "_word", "left")
    is_match = (
        _bits(F.col("_hash")).bitwiseAND(F.bitwise_not(F.zeroifnull("_bits"))) == 0
    )
    return tuple(
        joined_df.filter(condition).drop("_hash", "_word", "_bits")
        for condition in (~is_match, is_match)
    )


def _word(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(_BITMAP_WORDS - 1)


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
