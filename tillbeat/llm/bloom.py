"""A size-bounded broadcast Bloom filter for dropping non-matching rows before a join's shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    shiftrightunsigned,
)

from tillbeat.llm.tasks import ship_library

# Cap the filter at 32 MB. At the cap, more keys mean more false positives, which the join then drops.
MAX_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """A set of 64-bit hashes with false positives but no false negatives. Each 32-bit half of a hash sets one bit."""

    words: Broadcast

    @classmethod
    def of(cls, rows: DataFrame, hash_col: Column, bits_per_key: int) -> "BloomFilter":
        """Build a filter from a hash column. ``rows`` is scanned twice, so it should be materialized."""
        num_bits = min(
            max(1 << (bits_per_key * rows.count()).bit_length(), 64), MAX_BITS
        )
        hash_halves = rows.select(
            explode(array(hash_col, shiftrightunsigned(hash_col, 32))).alias("half")
        )
        bit_positions = hash_halves.select(
            col("half").bitwiseAND(num_bits - 1).cast("int").alias("place")
        )
        positions_by_word = bit_positions.groupBy(expr("place div 64 AS word"))
        nonzero_words = positions_by_word.agg(
            expr("bit_or(shiftleft(1L, place % 64)) AS bits")
        ).toArrow()
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        ship_library(rows.sparkSession)
        return cls(rows.sparkSession.sparkContext.broadcast(words))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the set."""
        words = self.words.value

        def is_bit_set(hash_half: np.ndarray) -> np.ndarray:
            bit_positions = hash_half.view(np.int64) & (64 * len(words) - 1)
            return words[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1

        mask = is_bit_set(hashes)
        mask[mask] = is_bit_set(hashes[mask] >> 32)
        return mask

    def admits_column(self, hash_col: Column) -> Column:
        """Apply ``admits`` as a column expression; only the hashes leave the JVM."""

        @arrow_udf("boolean")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.admits(hashes.to_numpy()))

        return might_contain(hash_col)
