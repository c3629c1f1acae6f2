"""Read deliveries, which arrive as folders of text files, and restore them from archived tables of lines.

Spark reads a large file in splits and does not expose line numbers. Each task does count the lines it reads, so a
line number can be derived from the position within the split and the line counts of the file's preceding splits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    url_decode,
    when,
    xxhash64,
)

from tillbeat.concurrency import run_concurrently
from tillbeat.operators.ordered import Bands
from tillbeat.sources.files import Files
from tillbeat.sources.scratch import cleaned_up, is_small, new_scratch_path

BYTE_ORDER_MARK = "\ufeff"
SPLIT_KEY = ["file", "piece"]

_OFFSET_BITS = 48


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_path``, ``file`` (path hash), ``piece`` (split offset) and ``raw_line``; batch or streaming."""
    return text_df.select(
        "_metadata.file_path",
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("piece"),
        col("value").alias("raw_line"),
    )


@dataclass(frozen=True)
class TextFiles:
    """A ``scan`` of the text files at ``path``. For files written by ``unpack``, ``names`` holds the original names."""

    path: str
    scan: DataFrame
    names: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TextFiles":
        """Read a UTF-8 text file, or all files in a folder recursively."""
        path = str(path)
        if not Files(spark, path).exists(f"{path}/_names"):
            return cls(path, as_lines(spark.read.text(path, recursiveFileLookup=True)))
        text_df = spark.read.text(f"{path}/files")
        if "file" not in text_df.columns:
            return cls(path, as_lines(text_df))
        split_id = shiftleft(col("band").cast("bigint"), _OFFSET_BITS) + col(
            "_metadata.file_block_start"
        )
        scan = text_df.select(
            col("file").cast("bigint"),
            split_id.alias("piece"),
            col("value").alias("raw_line"),
        )
        return cls(
            path,
            scan,
            spark.read.schema("file bigint, file_name string").parquet(
                f"{path}/_names/table"
            ),
        )

    @property
    def lines(self) -> DataFrame:
        """All lines, including blank ones, with a ``place`` id that is consecutive within each split."""
        return self.scan.withColumn("place", monotonically_increasing_id())

    def named(self, df: DataFrame) -> DataFrame:
        """Add the original ``file_name``; a file in a subfolder gets its path relative to the delivery folder."""
        if self.names is not None:
            return df.join(self.names, "file")
        depth = Files(df.sparkSession, self.path).depth(self.path)
        path = url_decode(
            replace(
                regexp_replace("file_path", r"^\w+:(//[^/]*)?/", ""),
                lit("+"),
                lit("%2B"),
            )
        )
        relative_path = regexp_replace(path, f"^([^/]*/){{0,{depth}}}", "")
        return df.withColumn("file_name", relative_path)


def compute_line_offsets(line_counts: DataFrame) -> DataFrame:
    """Compute each split's offset (``shift``) from a line's ``place`` to its 1-based line number in the file.

    Each row of ``line_counts`` describes a group of lines in one split: their count (``lines``) and first ``place``.
    """
    line_counts = line_counts.coalesce(1) if is_small(line_counts) else line_counts
    splits = line_counts.groupBy(*SPLIT_KEY).agg(
        F.sum("lines").alias("lines"), F.min("place").alias("place")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("piece")
    ) - col("lines")
    return splits.select(
        *SPLIT_KEY, (preceding_lines + 1 - col("place")).alias("shift")
    )


def unpack(*line_tables: DataFrame, folders: list[str] | None = None) -> list[str]:
    """Restore text files from archived lines, by default into a new scratch folder per table."""
    spark = line_tables[0].sparkSession
    folders = folders or [new_scratch_path(spark, "delivery") for _ in line_tables]
    write_tasks = (
        partial(write, *args)
        for args in zip(line_tables, folders)
        for write in (_write_text, _write_names)
    )
    run_concurrently(spark, *write_tasks)
    return folders


def split_into_two_deliveries(*line_tables: DataFrame) -> list[list[DataFrame]]:
    """Split the tables into two deliveries by file name hash, so that some files arrive out of line id order."""
    in_first_delivery = xxhash64("file_name") < 0
    return [
        [lines.filter(in_first_delivery == is_first) for lines in line_tables]
        for is_first in (True, False)
    ]


def run_on_archived(
    job: Callable[..., DataFrame], *line_tables: DataFrame
) -> DataFrame:
    """Run ``job(spark, *input_dirs, output_dir)`` on the unpacked lines, publishing to a new scratch folder."""
    spark = line_tables[0].sparkSession
    output_dir = new_scratch_path(spark, job.__name__)
    with cleaned_up():
        return job(spark, *unpack(*line_tables), output_dir)


def _write_text(lines: DataFrame, folder: str) -> None:
    """Write each file's lines in order, range-partitioning very large files into several bands."""
    order_col = "line_id"
    if is_small(lines):
        banded = lines.coalesce(1).withColumn("_band", lit(0))
    else:
        banded = Bands.where_crowded(lines, ["file_name"], order_col).with_band(lines)
    keyed_lines = banded.selectExpr(
        "xxhash64(file_name) AS file", "_band AS band", order_col, "raw_line"
    )
    # Readers strip a byte order mark at the start of a file, so prepend an extra one if the first line starts with one.
    is_first = (
        row_number().over(Window.partitionBy("file", "band").orderBy(order_col)) == 1
    )
    bom_prefix = when(
        is_first & col("raw_line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    text_df = keyed_lines.withColumn(
        "raw_line", concat(bom_prefix, "raw_line")
    ).sortWithinPartitions("file", "band", order_col)
    text_df.drop(order_col).write.partitionBy("file", "band").text(f"{folder}/files")


def _write_names(lines: DataFrame, folder: str) -> None:
    """Write the original file names to a lookup table, since not every name is valid on every file system."""
    names = (
        lines.select("file_name").distinct().withColumn("file", xxhash64("file_name"))
    )
    names.write.parquet(f"{folder}/_names/table")
