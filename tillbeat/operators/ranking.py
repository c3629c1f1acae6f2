"""Top-N selections."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, rank, row_number

RankMethod = Literal["rank", "dense_rank"]


def validate_top_n(n: int) -> None:
    """Raise ``ValueError`` if ``n`` is less than 1."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_col: str, n: int, ties: RankMethod
) -> DataFrame:
    """Return each group's top rows by ``sort_col``, including ties, with ``rank`` and ``dense_rank`` added.

    With ``"rank"``, a row is kept if fewer than ``n`` rows are higher; with ``"dense_rank"``, if fewer
    than ``n`` distinct values are. Spark applies the limit in every task before the shuffle, so
    only rows that could still be in the top ``n`` are shuffled.
    """
    validate_top_n(n)
    window = Window.partitionBy(*group_cols).orderBy(desc(sort_col))
    ranks = {"rank": rank().over(window), "dense_rank": dense_rank().over(window)}
    return df.withColumns(ranks).filter(col(ties) <= n)


def top_n_overall(df: DataFrame, sort_col: str, n: int, tie_break: str) -> DataFrame:
    """Return the top ``n`` rows, ordered by ``sort_col`` descending, then ``tie_break`` ascending."""
    validate_top_n(n)
    return df.orderBy(desc(sort_col), tie_break).limit(n)


def limit_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_col: str, n: int, tie_break: str
) -> DataFrame:
    """Return up to ``n`` rows per group, numbered in ``place`` by highest ``sort_col``, then lowest ``tie_break``."""
    validate_top_n(n)
    window = Window.partitionBy(*group_cols).orderBy(desc(sort_col), tie_break)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= n)
