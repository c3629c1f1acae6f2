"""Deterministically shuffle rows into equal-sized shards.

Rows are numbered in a fixed sort order, and a keyed Feistel network permutes the row numbers. The network's domain
size is a power of two, so it is reapplied to out-of-range outputs until they are in range (cycle walking: Black and
Rogaway, "Ciphers with arbitrary finite domains", 2002). No lookup table is needed: the seed and row count are enough
to compute both the permutation and its inverse.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, expr, length, lit

from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.numbering import document_order, assign_row_numbers
from tillbeat.llm.tasks import ship_library
from tillbeat.llm.words import mix64, random_keys

_KEY_COUNT = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of the integers from 0 to ``size - 1``, determined by ``seed``."""

    size: int
    seed: int = 0

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._forwards)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their original row numbers."""
        return self._walk(positions, self._backwards)

    def column(self, spark: SparkSession, row_number: Column) -> Column:
        """Return a column expression that applies ``position_of`` to ``row_number``."""
        ship_library(spark)

        @arrow_udf("bigint")
        def shuffled_position(row_numbers: pa.Array) -> pa.Array:
            return pa.array(self.position_of(row_numbers.to_numpy()))

        return shuffled_position(row_number)

    @property
    def _half_bits(self) -> int:
        """Bits per half-block. The domain is under ``4 * size``, so cycle walking averages under four iterations."""
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie between 0 and {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _forwards(self, values: np.ndarray) -> np.ndarray:
        bits = self._half_bits
        left, right = np.divmod(values, 1 << bits)
        for key in random_keys(self.seed, _KEY_COUNT):
            left, right = right, left ^ (mix64(right ^ key) >> (64 - bits))
        return left << bits | right

    def _backwards(self, values: np.ndarray) -> np.ndarray:
        bits = self._half_bits
        left, right = np.divmod(values, 1 << bits)
        for key in random_keys(self.seed, _KEY_COUNT)[::-1]:
            left, right = right ^ (mix64(left ^ key) >> (64 - bits)), left
        return left << bits | right


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order: Sequence[Column] | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` (index within the shard) columns, replacing any existing columns with those names.

    The row at shuffled position ``p`` goes to slot ``p // shards`` of shard ``p % shards``, so slots are contiguous
    from 0 and shard sizes differ by at most one row. Rows are numbered by ``order``, which defaults to ``doc_id``
    (nulls first) and text, and the result is independent of input partitioning. Ties, such as duplicate rows, get
    distinct positions in arbitrary order. Null, empty and long texts pass through unchanged, and empty input yields
    no rows.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    numbered_df, row_count = assign_row_numbers(
        df, order or document_order(), bulky=True
    )
    position = FeistelPermutation(row_count, seed).column(
        df.sparkSession, col("row_number")
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.withColumn("position", position).select(
        *input_cols,
        (col("position") % shards).cast("int").alias("shard"),
        expr(f"position div {shards} AS slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle, with the size and checksum of its text."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    sharded_df = assign_shards(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), shards, seed
    )
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
