"""Global sorting and consecutive row numbering without a single-partition sort."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillbeat.llm.words import lengths_to_offsets
from tillbeat.sources.scratch import materialize

# monotonically_increasing_id stores a row's offset in its partition in this many low bits, and the partition id above.
_ROW_OFFSET_BITS = 33


def document_order() -> list[Column]:
    """Return the document sort keys: ``doc_id`` with nulls first, then a hash of the text as a tiebreaker."""
    return [col("doc_id"), xxhash64("text")]


def sort_globally(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort ascending within and across partitions, returning each row as a single struct column ``row``.

    Ties in ``order_by`` are broken by input partition id, so rows with equal keys can span many partitions.
    """
    sort_keys = [
        key.alias(f"key_{i}") for i, key in enumerate([*order_by, spark_partition_id()])
    ]
    keyed = df.select(struct("*").alias("row"), *sort_keys)
    return (
        keyed.repartitionByRange(*keyed.columns[1:])
        .sortWithinPartitions(*keyed.columns[1:])
        .select("row")
    )


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column], *, bulky: bool = False
) -> tuple[DataFrame, int]:
    """Return each ``row`` with its zero-based ``row_number`` in ``order_by`` order, and the total row count.

    Only the per-partition counts are collected to the driver, and only their prefix sums are broadcast.
    """
    sorted_df = materialize(
        sort_globally(df, order_by).withColumn("id", monotonically_increasing_id()),
        bulky=bulky,
    )
    with_partition_id = sorted_df.withColumn("part", shiftright("id", _ROW_OFFSET_BITS))
    counts = with_partition_id.groupBy("part").count().toArrow().sort_by("part")
    offsets = lengths_to_offsets(counts["count"].to_numpy())
    partition_offsets = df.sparkSession.createDataFrame(
        pa.table({"part": counts["part"], "base": offsets[:-1]})
    )
    row_number = col("base") + col("id") % (1 << _ROW_OFFSET_BITS)
    return with_partition_id.join(broadcast(partition_offsets), "part").select(
        "row", row_number.alias("row_number")
    ), int(offsets[-1])
