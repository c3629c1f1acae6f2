"""Detect skewed keys and salt joins so that a hot key's rows do not all go to one task.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, which
is not the case when joining rows to an aggregate on the same key. The salted join has no such restriction.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

NUM_BUCKETS = 1 << 16
MAX_SPLITS = 4096
MIN_PIECE_ROWS = 1000
# A repartitioned row takes a few hundred bytes in hash tables and sorts, many times its size in the shuffle.
MAX_TASK_ROWS = 500_000
MIN_TASK_ROWS = 50_000


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_num_splits(spark: SparkSession) -> int:
    """Return the number of splits needed to spread a table evenly across the shuffle partitions."""
    return min(4 * _shuffle_partitions(spark), MAX_SPLITS)


def hash_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket for ``keys``; equal keys of the same types map to the same bucket."""
    return pmod(xxhash64(*keys), NUM_BUCKETS)


def find_largest_buckets(
    rows: DataFrame, keys: Sequence[str], n: int
) -> tuple[int, dict[int, int]]:
    """Return the total row count and the row counts of the ``n`` largest buckets, in descending order.

    A bucket has at least as many rows as any key in it, so every key with more than ``1 / n`` of
    the rows falls in a returned bucket. Each task shuffles at most one counter per bucket,
    regardless of key cardinality.
    """
    counts = rows.select(hash_bucket(keys).alias("bucket")).rollup("bucket").count()
    largest_buckets = dict(
        counts.orderBy(desc("count"), "bucket").limit(n + 1).collect()
    )
    return largest_buckets.pop(None, 0), largest_buckets


@dataclass(frozen=True)
class Crowding:
    """Skew statistics for a table: its row count and the number of splits each skewed bucket needs."""

    row_count: int
    pieces: dict[int, int]

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "Crowding":
        """Measure the skew of ``rows`` in one pass over the key columns."""
        num_splits = get_num_splits(rows.sparkSession)
        row_count, largest_buckets = find_largest_buckets(rows, keys, num_splits)
        target_size = max(row_count / num_splits, MIN_PIECE_ROWS)
        splits_by_bucket = {
            bucket: math.ceil(count / target_size)
            for bucket, count in largest_buckets.items()
            if count > target_size
        }
        return cls(row_count, splits_by_bucket)

    def is_crowded(self, keys: Sequence[str]) -> Column:
        """Return whether a row's ``keys`` hash to a skewed bucket."""
        return hash_bucket(keys).isin(list(self.pieces))

    def gathered(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition ``rows`` by ``keys`` so that all downstream per-key operations share one shuffle.

        Those operations hold a whole partition at once, so a large table's partition count is derived from
        its row count: AQE would coalesce partitions by compressed size, and never adds any.
        If any key is skewed, ``rows`` is returned unchanged and each operation pre-aggregates before its own shuffle.
        """
        if self.pieces:
            return rows
        if self.row_count <= MAX_TASK_ROWS:
            return rows.repartition(*keys)
        min_partitions = math.ceil(self.row_count / MAX_TASK_ROWS)
        max_partitions = self.row_count // MIN_TASK_ROWS
        return rows.repartition(
            max(
                min_partitions,
                min(_shuffle_partitions(rows.sparkSession), max_partitions),
            ),
            *keys,
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting skewed keys and replicating their ``lookup`` rows."""
        if not self.pieces:
            return rows.join(lookup, list(keys), how)
        splits_by_bucket = map_from_arrays(
            lit(list(self.pieces)), lit(list(self.pieces.values()))
        )
        num_salts = when(
            self.is_crowded(keys), splits_by_bucket[hash_bucket(keys).cast("int")]
        ).otherwise(1)
        # Hashing the contents spreads one partition's rows, and the partition ID spreads exact duplicates.
        # Neither depends on row order, so a retried task assigns the same salts.
        salted = rows.withColumn(
            "_piece", pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
        )
        replicated = lookup.withColumn(
            "_piece", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*keys, "_piece"], how).drop("_piece")


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with one row per key, salting skewed keys. ``rows`` is read twice, so it should be cheap."""
    return Crowding.measure(rows, keys).join(rows, lookup, keys, how)
