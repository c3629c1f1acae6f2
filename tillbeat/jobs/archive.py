"""Archive delivered text files in raw line tables so that any load can be traced and replayed.

No lines are parsed or dropped. Files are deduplicated by name and content digest: a redelivered file is skipped,
while new content under an existing name, such as a daily ``part-00000.txt``, is archived as a separate file.
"""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull, lit, xxhash64

from tillbeat.concurrency import run_concurrently
from tillbeat.sources.files import Files
from tillbeat.sources.layouts import ARCHIVED_LINES, LINES
from tillbeat.sources.scratch import WorkingTables, cleaned_up, new_scratch_path
from tillbeat.sources.tables import SCHEMAS, read_archived, read_tables, table_path
from tillbeat.sources.textfiles import (
    SPLIT_KEY,
    TextFiles,
    split_into_two_deliveries,
    compute_line_offsets,
    unpack,
)

LINE_TABLES = [name for name, schema in SCHEMAS.items() if schema == LINES]


def _get_unarchived_lines(
    files: TextFiles, archived: DataFrame, scratch: WorkingTables
) -> DataFrame:
    """Return the lines of unarchived files, continuing the line id sequence in file name and line order."""
    raw_lines = scratch.store(files.lines)
    offsets = scratch.store(compute_line_offsets(raw_lines.withColumn("lines", lit(1))))
    line_no = col("place") + col("shift")
    checksum = F.sum(xxhash64(line_no, "raw_line").cast("decimal(19,0)"))
    by_file = raw_lines.join(offsets, SPLIT_KEY).groupBy(
        *raw_lines.drop("piece", "place", "raw_line").columns
    )
    incoming_files = by_file.agg(
        count("*").alias("lines"),
        concat_ws(":", count("*"), checksum).alias("file_digest"),
    )
    incoming_files = scratch.store(files.named(incoming_files))

    archived_files = scratch.store(
        archived.groupBy("file_name", "file_digest").agg(
            F.max("line_id").alias("last_id")
        )
    )
    max_line_id, null_digest_count = archived_files.agg(
        F.max("last_id"), count_if(isnull("file_digest"))
    ).first()
    if null_digest_count and (
        conflict := incoming_files.join(
            archived_files.filter(isnull("file_digest")), "file_name", "left_semi"
        ).first()
    ):
        raise ValueError(
            f"{conflict.file_name} is in the table without a digest to tell a repeat from new content"
        )

    # The unpartitioned window sorts only one row per new file, a listing Spark already had to hold to read them.
    preceding_line_count = F.sum("lines").over(
        Window.orderBy("file_name", "file")
    ) - col("lines")
    new_files = incoming_files.join(
        archived_files, ["file_name", "file_digest"], "left_anti"
    )
    base_ids = new_files.withColumn("base", (max_line_id or 0) + preceding_line_count)
    numbered_lines = raw_lines.join(
        offsets.join(base_ids, "file"), SPLIT_KEY
    ).withColumn("line_no", line_no)
    return numbered_lines.withColumn("line_id", col("base") + col("line_no")).select(
        ARCHIVED_LINES.names
    )


def run_archive(
    spark: SparkSession, input_dir: str, data_dir: str, table: str
) -> DataFrame:
    """Recursively append a directory's text files to a line table, skipping files that are already archived."""
    if table not in LINE_TABLES:
        raise ValueError(f"{table!r} is not a line table")
    path = table_path(data_dir, table)
    delivery_id = uuid.uuid4().hex
    # Stage in an underscore-prefixed directory, which readers skip, so the delivery becomes visible atomically.
    with WorkingTables() as scratch:
        lines = _get_unarchived_lines(
            TextFiles.read(spark, input_dir),
            read_archived(spark, data_dir, table),
            scratch,
        )
        lines.write.parquet(f"{path}/_incoming-{delivery_id}")
    Files(spark, path).move(
        f"{path}/_incoming-{delivery_id}", f"{path}/delivery-{delivery_id}"
    )
    return spark.read.schema(ARCHIVED_LINES).parquet(f"{path}/delivery-{delivery_id}")


def run_delivery_archive(
    spark: SparkSession, delivery_dir: str, archive_dir: str
) -> DataFrame:
    """Archive a delivery with one subdirectory per line table, such as order_text, and return the full archive."""
    subdirs = [
        name
        for name in Files(spark, str(delivery_dir)).names_in(str(delivery_dir))
        if name[0] not in "._"
    ]
    if unknown_tables := sorted(set(subdirs) - set(LINE_TABLES)):
        raise ValueError(
            f"a delivery may hold only {', '.join(LINE_TABLES)}, and not {', '.join(unknown_tables)}"
        )
    run_concurrently(
        spark,
        *[
            partial(run_archive, spark, f"{delivery_dir}/{table}", archive_dir, table)
            for table in subdirs
        ],
    )
    tables = (
        read_archived(spark, archive_dir, name).withColumn("source_table", lit(name))
        for name in LINE_TABLES
    )
    return reduce(DataFrame.union, tables).select(
        "source_table", "file_name", "line_no", "raw_line"
    )


def archive_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all text files in two batches and return every line with its file name and line number."""
    archive_dir = new_scratch_path(spark, "archive")
    for delivery in split_into_two_deliveries(
        *read_tables(spark, data_dir, *LINE_TABLES)
    ):
        with cleaned_up():
            delivery_dir = new_scratch_path(spark, "delivery")
            unpack(
                *delivery, folders=[f"{delivery_dir}/{table}" for table in LINE_TABLES]
            )
            archived = run_delivery_archive(spark, delivery_dir, archive_dir)
    return archived
