"""Run streaming queries that apply each micro-batch to the published tables exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillbeat.sources import scratch
from tillbeat.sources.store import Store
from tillbeat.sources.textfiles import as_lines

ApplyBatch = Callable[[Store, DataFrame], None]

# Keep state that grows with the data and is never evicted on disk (RocksDB) rather than on the heap.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each shuffle partition has a state store that commits on every batch, so cap the partition count for small state.
MAX_SMALL_STATE_PARTITIONS = 32


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Without an ``interval`` (such as ``"5 minutes"``), the stream processes all available input and then stops.
    ``max_files`` limits the number of files per micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType, trigger_config: Pace
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a folder or its subfolders."""
    return (
        _create_stream_reader(spark, trigger_config).schema(schema).parquet(str(inbox))
    )


def read_text_stream(
    spark: SparkSession, inbox: str, trigger_config: Pace
) -> DataFrame:
    """Stream lines from the text files that arrive in a folder or its subfolders."""
    return as_lines(_create_stream_reader(spark, trigger_config).text(str(inbox)))


def publish_batches(
    stream: DataFrame, output_dir: str, apply_batch: ApplyBatch, trigger_config: Pace
) -> StreamingQuery:
    """Start a stream that calls ``apply_batch`` to write each micro-batch's changes to the store in ``output_dir``.

    The batch id is committed together with those writes. On restart, Spark replays the last
    unfinished batch; if it was already committed, it is skipped.
    """

    @scratch.cleaned_up()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _apply_batch_once(batch_df, batch_id, output_dir, apply_batch)

    return _start_query(stream, "append", process_batch, output_dir, trigger_config)


def publish_updates(
    spark: SparkSession,
    build_aggregation: Callable[[SparkSession], DataFrame],
    output_dir: str,
    apply_batch: ApplyBatch,
    trigger_config: Pace,
    *,
    state_grows: bool,
) -> StreamingQuery:
    """Like ``publish_batches``, for a streaming aggregation: ``apply_batch`` receives the groups each batch updated.

    The state store needs its own config, so ``build_aggregation`` builds the stream in a copy of the caller's session.
    """

    @scratch.cleaned_up()
    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Evaluating a batch advances the state, so materialize it exactly once, even if it is then skipped.
        # Continue in the caller's session, because adaptive query execution is disabled in the streaming session.
        _apply_batch_once(
            scratch.materialize(updates, spark), batch_id, output_dir, apply_batch
        )

    capped_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SMALL_STATE_PARTITIONS
    )
    config = (
        LARGE_STATE_CONFIG
        if state_grows
        else {"spark.sql.shuffle.partitions": str(capped_partitions)}
    )
    return _start_query(
        build_aggregation(_create_session_with_config(spark, config)),
        "update",
        process_batch,
        output_dir,
        trigger_config,
    )


def _create_stream_reader(
    spark: SparkSession, trigger_config: Pace
) -> DataStreamReader:
    # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger_config.max_files)
        if trigger_config.max_files
        else reader
    )


def _apply_batch_once(
    batch_df: DataFrame, batch_id: int, output_dir: str, apply_batch: ApplyBatch
) -> None:
    store = Store(batch_df.sparkSession, output_dir)
    last_batch_id = store.marks.get("batch_id", -1)
    if batch_id == last_batch_id:
        return
    if batch_id != last_batch_id + 1:
        raise RuntimeError(
            f"{output_dir} holds batch {last_batch_id}, but its checkpoint is at batch {batch_id}"
        )
    apply_batch(store, batch_df)
    store.commit(batch_id=batch_id)


def _start_query(
    stream: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: Pace,
) -> StreamingQuery:
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger_kwargs)
    )
    return writer.option("checkpointLocation", f"{output_dir}/_checkpoint").start()


def _create_session_with_config(
    spark: SparkSession, config: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    caller_overrides = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in [*caller_overrides, *config.items()]:
        session.conf.set(key, value)
    return session
