"""Totals at several grains in one table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct


def compute_subtotals(
    df: DataFrame, grains: Mapping[str, Sequence[str]], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` at each named grain, setting the rolled-up key columns to null.

    The ``grain`` column distinguishes a subtotal from a group with a null key. Unlike ``rollup``, a
    grain with no keys produces a row even for empty input. ``df`` should be pre-aggregated
    to the finest grain, since each of its rows is replicated once per grain.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))

    def build_grouping_key(name: str) -> Column:
        key_exprs = [
            (col(key) if key in grains[name] else lit(None)).alias(key) for key in keys
        ]
        return struct(lit(name).alias("grain"), *key_exprs)

    expanded = df.select(
        inline(array([build_grouping_key(name) for name in grains])), *sum_cols
    )
    for name in grains:
        if not grains[name]:
            zero_row = df.sparkSession.range(1).select(
                lit(name).alias("grain"), *[lit(0).alias(c) for c in sum_cols]
            )
            expanded = expanded.unionByName(zero_row, allowMissingColumns=True)
    return expanded.groupBy("grain", *keys).agg(
        *[F.sum(column).alias(column) for column in sum_cols]
    )
