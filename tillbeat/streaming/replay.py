"""Backfill a stream from stored tables in several micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbeat.sources.scratch import cleaned_up, new_scratch_path
from tillbeat.sources.store import Store
from tillbeat.sources.tables import is_merged, read_table, table_path
from tillbeat.streaming.runner import Pace

NUM_BATCHES = 3
MIN_ROWS_PER_TASK = 50_000

StreamingJob = Callable[..., StreamingQuery]


def replay_tables(
    spark: SparkSession, job: StreamingJob, data_dir: str, **table_schemas: StructType
) -> Store:
    """Run ``job(spark, *inboxes, output_dir)`` over the named tables, reading the columns in each given schema.

    Tables are streamed in place. A merged table, or one with too few files for several batches, is copied first.
    """
    output_dir = new_scratch_path(spark, "stream")
    with cleaned_up():
        inboxes = []
        for name, schema in table_schemas.items():
            df = read_table(spark, data_dir, name).select(schema.names)
            in_place = len(df.inputFiles()) >= NUM_BATCHES and not is_merged(
                spark, data_dir, name
            )
            inboxes.append(
                table_path(data_dir, name)
                if in_place
                else _write_to_inbox(df, "parquet")
            )
        return _run_until_caught_up(spark, job, inboxes, output_dir)


def replay_text(job: StreamingJob, lines: DataFrame) -> Store:
    """Run ``job(spark, inbox, output_dir)`` over archived lines, unpacked into text files."""
    spark = lines.sparkSession
    output_dir = new_scratch_path(spark, "stream")
    with cleaned_up():
        return _run_until_caught_up(
            spark, job, [_write_to_inbox(lines.select("raw_line"), "text")], output_dir
        )


def replay_in_order(job: StreamingJob, df: DataFrame, order_col: str) -> Store:
    """Run ``job(spark, inbox, output_dir)`` over ``df``, with batches in ascending order of the numeric ``order_col``.

    The file source does not guarantee the order of pending files, so each slice is written after the previous finishes.
    """
    spark = df.sparkSession
    quantiles = [batch_index / NUM_BATCHES for batch_index in range(1, NUM_BATCHES)]
    row_count, boundaries = df.agg(
        count("*"), percentile_approx(order_col, quantiles, accuracy=100)
    ).first()
    slices = []
    for boundary in boundaries or []:
        slices.append(df.filter(col(order_col) < boundary))
        df = df.filter(col(order_col) >= boundary)

    output_dir = new_scratch_path(spark, "stream")
    with cleaned_up():
        inbox = new_scratch_path(spark, "inbox")
        for slice_index, slice_df in enumerate([*slices, df]):
            writer = slice_df.write.option(
                "maxRecordsPerFile", _rows_per_file(spark, row_count)
            )
            writer.parquet(f"{inbox}/slice-{slice_index}")
            job(spark, inbox, output_dir).awaitTermination()
    return Store(spark, output_dir)


def _rows_per_file(spark: SparkSession, row_count: int) -> int:
    """Return a row limit per file that yields at least one file per batch, and one per core for large batches."""
    rows_per_batch = math.ceil(row_count / NUM_BATCHES)
    return max(
        math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism),
        min(rows_per_batch, MIN_ROWS_PER_TASK),
    )


def _write_to_inbox(df: DataFrame, file_format: str) -> str:
    inbox = new_scratch_path(df.sparkSession, "inbox")
    df.write.save(
        inbox,
        file_format,
        maxRecordsPerFile=_rows_per_file(df.sparkSession, df.count()),
    )
    return inbox


def _run_until_caught_up(
    spark: SparkSession, job: StreamingJob, inboxes: list[str], output_dir: str
) -> Store:
    file_count = max(
        len(spark.read.text(inbox, recursiveFileLookup=True).inputFiles())
        for inbox in inboxes
    )
    files_per_batch = (
        math.ceil(file_count / NUM_BATCHES) if file_count > NUM_BATCHES + 1 else 1
    )
    job(
        spark, *inboxes, output_dir, pace=Pace(max_files=files_per_batch)
    ).awaitTermination()
    return Store(spark, output_dir)
