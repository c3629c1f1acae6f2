"""Atomic publishing of a job's output tables as plain Parquet or text folders.

Every write goes to a new folder. A commit then adds a small versioned manifest that lists the folders
which make up each table::

    <output>/_commits/00000002.json
    <output>/orders/00000001-5f0c1e2a/month=202101/part-....parquet
    <output>/orders/00000002-9b7d44c0/month=202102/part-....parquet

Readers use the latest commit, so they never see partial output, and a run that stops before committing has
no effect. Existing files are never overwritten or deleted. An output folder supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    year,
)
from pyspark.sql.types import StructType

from tillbeat.sources.files import Files
from tillbeat.sources.layouts import BOOLEAN, LONG, build_schema
from tillbeat.sources.revisions import REMOVED, REVISION, resolve_revisions

ID_RANGE_BITS = 20
ID_SHARDS = 256
MAX_ROWS_PER_FILE = 10_000_000
MAX_FOLDERS_PER_PARTITION = 32
# Opening a folder costs as much as reading this many bytes, so compaction rounds smaller folders up to this size.
MIN_FOLDER_BYTES = 16 << 10


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column name (``label``) and the expression for its value.

    Rows in a partition with different ``lane`` values may be written by different tasks. Files are sorted by ``order``.
    """

    label: str
    value: Callable[[], Column]
    lane: Callable[[], Column] = lambda: lit(0)
    order: tuple[str, ...] = ()


def by_month(column: str = "month_key") -> Partitioning:
    """Partition by ``yyyyMM``. Null, empty and malformed keys go to the ``other`` partition.

    The source column stays in the data files, because a partition path cannot distinguish null from empty.
    """
    return Partitioning(
        "month",
        lambda: when(col(column).rlike(r"\A\d{6}\z"), col(column)).otherwise("other"),
    )


def by_year(column: str) -> Partitioning:
    """Partition by the year of a non-null date column."""
    return Partitioning("year", lambda: year(column).cast("string"))


def by_id(column: str) -> Partitioning:
    """Partition by ranges of about a million consecutive ids, assigned round-robin to a fixed number of shards.

    Ids issued together are co-located, so an update to recent records touches few partitions. Each
    range is split into eight sub-ranges (``lane``), so that such an update is still written in parallel.
    """
    return Partitioning(
        "shard",
        value=lambda: pmod(shiftright(column, ID_RANGE_BITS), ID_SHARDS).cast("string"),
        lane=lambda: pmod(shiftright(column, ID_RANGE_BITS - 3), 8),
        order=(column,),
    )


@dataclass(frozen=True)
class Table:
    """The definition of an output table.

    If ``revised_by`` names a key column, appends act as upserts: new rows for a key replace all its earlier rows.
    """

    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    format: str = "parquet"
    revised_by: str | None = None

    @property
    def file_schema(self) -> StructType:
        """The schema of the table's data files, including any revision metadata columns."""
        return (
            build_schema(self.schema, **{REVISION: LONG, REMOVED: BOOLEAN})
            if self.revised_by
            else self.schema
        )

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values in ``df``, or None (the whole table) if the table is unpartitioned."""
        if self.partitioning is None:
            return None
        return [
            row[0] for row in df.select(self.partitioning.value()).distinct().collect()
        ]


class Store:
    """A snapshot of an output folder at its latest commit, plus this instance's uncommitted writes.

    ``marks`` holds small metadata values committed atomically with the tables, such as the last processed batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = Files(spark, self.folder)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._files.read_text(self._commit_file(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, list[str]] = manifest.get("tables", {})
        self.marks: dict = manifest.get("marks", {})
        self._revisions = count((self.version + 1) << 20)

    def as_committed(self) -> "Store":
        """Return a new store at the latest commit, excluding uncommitted writes."""
        return Store(self.spark, self.folder)

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's data paths, optionally limited to the given partitions."""
        return [f"{self.folder}/{folder}" for folder in self._listed(table, partitions)]

    def listing(self) -> dict[str, list[str]]:
        """Return the data paths of every table, for readers that don't use this library."""
        return {
            name: [f"{self.folder}/{folder}" for folder in folders]
            for name, folders in self._tables.items()
        }

    def superseded(self) -> list[str]:
        """Return the folders that no table references, which are safe to delete once no job is reading or writing."""
        unreferenced = []
        for name, folders in self._tables.items():
            referenced = set(folders)
            for write_folder in self._children(name):
                partitions = [
                    folder
                    for folder in self._children(write_folder)
                    if _partition_value(folder)
                ]
                if referenced.isdisjoint([write_folder, *partitions]):
                    unreferenced.append(write_folder)
                else:
                    unreferenced += [
                        folder for folder in partitions if folder not in referenced
                    ]
        return [f"{self.folder}/{folder}" for folder in unreferenced]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes. A table that was never written is empty."""
        folders = self._listed(table, partitions)
        if table.revised_by is None:
            return self._load(table, folders)
        base_folders = {
            _partition_value(folder): folder for folder in reversed(folders)
        }
        update_folders = [
            folder
            for folder in folders
            if folder != base_folders[_partition_value(folder)]
        ]
        updates = self._load(table, update_folders) if update_folders else None
        return resolve_revisions(
            self._load(table, base_folders.values()), updates, table.revised_by
        ).select(table.schema.names)

    def read_in_order(self, table: Table) -> DataFrame:
        """Read a table that was written sorted, preserving its row order."""
        position = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        return (
            self.read(table)
            .withColumn("_position", position)
            .orderBy("_position")
            .drop("_position")
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table, and return them read back from storage.

        Partitions with too many folders have their newest ones compacted, so that a stream can append indefinitely.
        """
        new_folders = self._write(
            table, df.withColumn(REVISION, lit(next(self._revisions)))
        )
        self._tables[table.name] = self._listed(table) + new_folders
        folder_counts = Counter(map(_partition_value, self._listed(table)))
        fragmented = [
            partition
            for partition, num_folders in folder_counts.items()
            if num_folders > MAX_FOLDERS_PER_PARTITION
        ]
        self._compact(table, fragmented)
        return self._load(table, new_folders)

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        retained = [
            folder
            for folder in self._tables.get(table.name, [])
            if not _matches_partitions(folder, partitions)
        ]
        self._tables[table.name] = retained + self._write(table, df)

    def commit(self, **marks: object) -> None:
        """Publish all pending writes atomically. Fails if another writer has committed in the meantime."""
        self.marks |= marks
        manifest_json = json.dumps(
            {"tables": self._tables, "marks": self.marks}, indent=1
        )
        self._files.create_text(self._commit_file(self.version + 1), manifest_json)
        self.version += 1

    def _listed(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            folder
            for folder in self._tables.get(table.name, [])
            if _matches_partitions(folder, partitions)
        ]

    def _compact(self, table: Table, partitions: list[str]) -> None:
        """Compact a folder with newer ones once their total size reaches its own, to limit write amplification."""
        partitions_to_rewrite, folders_to_merge = [], []
        for partition in partitions:
            folders = self._listed(table, [partition])
            sizes = [
                max(self._files.size(f"{self.folder}/{folder}"), MIN_FOLDER_BYTES)
                for folder in folders
            ]
            candidate_starts = (
                i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])
            )
            if start := next(candidate_starts, len(sizes) - 2):
                folders_to_merge += folders[start:]
            else:
                partitions_to_rewrite.append(partition)
        if partitions_to_rewrite:
            self.replace(
                table, self.read(table, partitions_to_rewrite), partitions_to_rewrite
            )
        if folders_to_merge:
            compacted = self._write(table, self._load(table, folders_to_merge))
            replaced = set(folders_to_merge)
            self._tables[table.name] = [
                folder for folder in self._listed(table) if folder not in replaced
            ] + compacted

    def _load(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], table.file_schema).limit(0)
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(table.file_schema).format(table.format).load(paths)
        )

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        folder = f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{folder}"
        df = df.to(table.file_schema)
        if table.partitioning is None:
            df.write.save(path, table.format, maxRecordsPerFile=MAX_ROWS_PER_FILE)
            return [folder]
        partition_col = table.partitioning.label
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        keyed_df = df.withColumns(
            {
                partition_col: table.partitioning.value(),
                "_lane": table.partitioning.lane(),
            }
        )
        df = keyed_df.hint("rebalance", partition_col, "_lane").drop("_lane")
        df = df.sortWithinPartitions(partition_col, *table.partitioning.order)
        df.write.save(
            path,
            table.format,
            partitionBy=partition_col,
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
        )
        return [child for child in self._children(folder) if _partition_value(child)]

    def _children(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._files.names_in(f"{self.folder}/{folder}")
        ]

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing a long history. Versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _matches_partitions(folder: str, partitions: Collection[str] | None) -> bool:
    return partitions is None or _partition_value(folder) in partitions
