"""Run the library's NumPy transforms inside Spark tasks, on batch slices of bounded size."""

import ctypes
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillbeat.sources.files import Files
from tillbeat.sources.scratch import get_scratch_root

# Bounds task memory, since array operations use tens of bytes per byte of input text.
SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_GLIBC = ctypes.CDLL(None) if platform.libc_ver()[0] == "glibc" else None

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, shipping the library first so that executors can import it."""

    def process_partition(batches: Batches) -> Batches:
        yield from transform(batches)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(
        process_partition,
        schema if isinstance(schema, str) else from_arrow_schema(schema),
    )


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks, and their allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if _GLIBC:
        _GLIBC.malloc_trim(0)


def map_slices(
    df: DataFrame,
    column: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | pa.Schema,
) -> DataFrame:
    """Apply ``transform`` to slices of ``df`` that each contain about ``SLICE_BYTES`` of ``column`` data."""
    return map_batches(
        df, lambda batches: map(transform, slice_batches(batches, column)), schema
    )


def slice_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Yield non-empty slices with about ``SLICE_BYTES`` of ``column`` data, in row order. Values are never split."""
    for batch in batches:
        for start, end in slice_bounds(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        ):
            yield batch.slice(start, end - start)


def slice_bounds(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Return consecutive ``(start, end)`` index ranges over ``sizes`` that each sum to about ``SLICE_BYTES``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors once per SparkContext, so it need not be installed on them."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            pending = [("tillbeat", files("tillbeat"))]
            while pending:
                name, entry = pending.pop()
                if entry.is_dir():
                    pending += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        path = f"{get_scratch_root(spark).rstrip('/')}/tillbeat/library-{uuid.uuid4().hex}.zip"
        hadoop_fs = Files(spark, path)
        hadoop_fs.create_bytes(path, zip_buffer.getvalue())
        context.addPyFile(hadoop_fs.qualified(path))
        _shipped_contexts.add(context)
