"""Merge spans of days or months into contiguous intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def merge_spans(
    spans: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: int,
    sums: Sequence[str],
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, summing the ``sums`` columns.

    ``start_col`` and ``end_col`` hold dates or month numbers. Identical spans are aggregated before the shuffle,
    so each key's window sort is bounded by the number of distinct date ranges rather than the input row count.
    """
    sum_exprs = [F.sum(column).alias(column) for column in sums]
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(key, start_col, end_col)
        .agg(*sum_exprs)
        .withColumn("_breaks", col(start_col) > previous_max_end + max_gap)
        .withColumn("_run", count_if("_breaks").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *sum_exprs
        )
        .drop("_run")
    )
