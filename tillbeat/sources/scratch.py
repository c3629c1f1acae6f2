"""Working folders inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbeat.sources.files import Files

SMALL_BYTES = 4 << 20
LARGE_ROW_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

_scoped_folders: ContextVar[dict[str, SparkSession] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It may be left unconfigured only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbeat-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    folder = (
        f"{get_scratch_root(spark).rstrip('/')}/tillbeat/{label}-{uuid.uuid4().hex}"
    )
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders[folder] = spark
    return folder


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, *, bulky: bool = False
) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table, and return a DataFrame that reads it.

    The result survives executor loss, has no lineage, and gives the optimizer accurate size statistics. It
    is bound to ``spark`` if given, otherwise to the session of ``rows``. Set ``bulky`` for tables with large
    values, to write small, highly compressed row groups and release the upstream shuffle files.
    """
    spark = spark or rows.sparkSession
    return _stored(rows, spark, new_scratch_path(spark, "step"), bulky)


def _stored(
    rows: DataFrame, spark: SparkSession, folder: str, bulky: bool
) -> DataFrame:
    rows.write.options(**(LARGE_ROW_WRITE_OPTIONS if bulky else {})).parquet(folder)
    if bulky:
        # Spark removes shuffle files only after the plan that produced them has been garbage collected.
        spark._jvm.System.gc()
    return spark.read.schema(rows.schema).parquet(folder)


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is small enough that a single task is faster than a shuffle."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= SMALL_BYTES
    )


class WorkingTables:
    """Context manager that tracks a computation's intermediate tables and deletes the remaining ones on exit.

    If the data size is known, set ``max_tasks`` to coalesce writes and avoid many small files after a wide shuffle.
    """

    def __init__(self, max_tasks: int | None = None):
        self.max_tasks = max_tasks
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "WorkingTables":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._folders)

    def store(self, rows: DataFrame, *, bulky: bool = False) -> DataFrame:
        """Like ``materialize``, but track the table for cleanup, so the final result must not depend on it."""
        folder = new_scratch_path(rows.sparkSession, "step")
        table = _stored(
            rows.coalesce(self.max_tasks) if self.max_tasks else rows,
            rows.sparkSession,
            folder,
            bulky,
        )
        self._folders[table] = folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a stored table from cleanup, so it remains readable after the ``with`` block."""
        self._folders.pop(table, None)
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete stored tables immediately. Untracked DataFrames are ignored."""
        for table in tables:
            if folder := self._folders.pop(table, None):
                Files(table.sparkSession, folder).remove_folder(folder)


@contextmanager
def cleaned_up() -> Iterator[None]:
    """On exit from the block or decorated function, delete only the scratch folders created inside it."""
    tracked_folders: dict[str, SparkSession] = {}
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder, spark in tracked_folders.items():
            Files(spark, folder).remove_folder(folder)
