"""Sets of ids stored as tables of 64-bit words, so that they can be built and probed in parallel.

A bitmap is exact and takes one bit per id where ids are consecutive. A Bloom filter allows false
positives but stays small however sparse the ids are. No step needs a whole set on one machine:
Spark broadcasts the table while it is small and otherwise uses a shuffle join on the word index.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

IDS_PER_BITMAP_WORD = 64

# Four ids per word and six bits per id give a false positive rate of about 1 in 250.
BLOOM_IDS_PER_WORD = 4
BLOOM_NUM_HASHES = 6
BLOOM_MIN_WORDS = 1024


def build_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of ``key`` as ``word``, ``bits`` rows; an id's lowest six bits are its offset within its word."""
    return df.groupBy(shiftright(key, 6).alias("word")).agg(
        bit_or(_bit_mask(col(key))).alias("bits")
    )


def distinct_count(df: DataFrame, key: str) -> int:
    """Count distinct ids exactly, shuffling bitmap words instead of individual ids."""
    return build_bitmap(df, key).agg(F.sum(bit_count("bits"))).first()[0] or 0


def subtract_bitmaps(bitmap: DataFrame, other_bitmaps: DataFrame) -> DataFrame:
    """Remove from ``bitmap`` every id set in ``other_bitmaps``, which may hold the rows of several bitmaps."""
    merged = other_bitmaps.groupBy("word").agg(bit_or("bits").alias("known"))
    difference = bitmap.join(merged, "word", "left").selectExpr(
        "word", "bits & ~coalesce(known, 0) AS bits"
    )
    return difference.filter("bits != 0")


def filter_in_bitmap(df: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the bitmap."""
    return df.join(bitmap, _is_set(key), "left_semi")


def filter_not_in_bitmaps(df: DataFrame, key: str, bitmaps: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``bitmaps``, which may hold the rows of several bitmaps."""
    return df.join(bitmaps, _is_set(key), "left_anti")


def bloom_size_if_smaller(df: DataFrame, key: str) -> int | None:
    """Return the size in words of a Bloom filter for ``key``, or ``None`` if a bitmap would be no larger."""
    num_distinct, bitmap_words = df.agg(
        *map(approx_count_distinct, (key, shiftright(key, 6)))
    ).first()
    bloom_words = max(num_distinct // BLOOM_IDS_PER_WORD, BLOOM_MIN_WORDS)
    return bloom_words if bloom_words < bitmap_words else None


def build_bloom_filter(df: DataFrame, key: str, num_words: int) -> DataFrame:
    """Build a Bloom filter as ``word``, ``bits`` rows. Each id sets a few bits in one word; empty words are omitted."""
    return df.groupBy(_bloom_word_index(key, num_words).alias("word")).agg(
        bit_or(_bloom_mask(key)).alias("bits")
    )


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame, num_words: int
) -> DataFrame:
    """Return the rows whose ``key`` is definitely not in the Bloom filter; false positives are dropped."""
    missing_bits = _bloom_mask(key).bitwiseAND(bitwise_not(coalesce("bits", lit(0))))
    return (
        df.join(bloom_filter, _bloom_word_index(key, num_words) == col("word"), "left")
        .filter(missing_bits != 0)
        .select(df.columns)
    )


def _is_set(key: str) -> Column:
    return (shiftright(key, 6) == col("word")) & (
        _bit_mask(col(key)).bitwiseAND(col("bits")) != 0
    )


def _bloom_word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), num_words)


def _bloom_mask(key: str) -> Column:
    key_hash = xxhash64(lit(1), key)
    bits = (_bit_mask(shiftright(key_hash, 6 * i)) for i in range(BLOOM_NUM_HASHES))
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with a single bit set, at the offset given by the lowest six bits of ``value``."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
