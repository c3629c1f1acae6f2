"""Apply changes to stored tables, reading and rewriting only the affected partitions.

The changes are read more than once, so pass DataFrames that are materialized or cheap to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, when

from tillbeat.sources.revisions import REMOVED
from tillbeat.sources.store import Store, Table


def lookup_by_key(
    store: Store, table: Table, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose ``key`` appears in ``lookup_keys``, from a table sharded by that key.

    Only the matching shards are read. Their files are sorted, so Parquet skips data outside the requested key ranges.
    """
    if not store.folders(table):
        return store.read(table)
    ranges = (
        lookup_keys.groupBy(table.partitioning.value())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    predicate = (
        " OR ".join(
            f"{key} >= {min_key} AND {key} <= {max_key}"
            for _, min_key, max_key in ranges
        )
        or "false"
    )
    candidates = store.read(table, [shard for shard, *_ in ranges]).filter(predicate)
    return candidates.join(lookup_keys.select(key).distinct(), key, "left_semi")


def append_revisions(
    store: Store, table: Table, revisions: DataFrame, removed: Column
) -> None:
    """Append ``revisions`` that supersede rows with the same key; rows matching ``removed`` are tombstones."""
    store.append(table, revisions.withColumn(REMOVED, when(removed, True)))


def upsert(
    store: Store,
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    instead_of: DataFrame | None = None,
) -> None:
    """Upsert ``updates`` into ``table``, matching on ``keys`` with null-safe equality.

    If ``instead_of`` is given, its keys select the rows to delete and must include all keys in ``updates``.
    """
    to_delete = updates if instead_of is None else instead_of
    partitions = table.partitions_of(to_delete)
    if partitions == []:
        return
    delete_keys = to_delete.select([col(key).alias(f"_{key}") for key in keys])
    unchanged = store.read(table, partitions).join(
        delete_keys, [equal_null(key, f"_{key}") for key in keys], "left_anti"
    )
    store.replace(
        table, unchanged.unionByName(updates.select(unchanged.columns)), partitions
    )


def add_to_totals(
    store: Store, table: Table, deltas: DataFrame, keys: Sequence[str], count_col: str
) -> list[str] | None:
    """Add ``deltas`` to a table of totals grouped by ``keys`` and return the rewritten partitions.

    All non-key columns are summed. Groups whose ``count_col`` drops to zero are deleted.
    """
    partitions = table.partitions_of(deltas)
    if partitions != []:
        sum_exprs = [
            F.sum(column).alias(column)
            for column in table.schema.names
            if column not in keys
        ]
        totals = (
            store.read(table, partitions)
            .unionByName(deltas.select(table.schema.names))
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        store.replace(table, totals.filter(col(count_col) != 0), partitions)
    return partitions


def append_to_log(
    store: Store, log: Table, df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Append ``df``, evaluating it once; return the appended rows and the committed rows with a matching ``key``."""
    appended = store.append(log, df)
    return appended, lookup_by_key(store.as_committed(), log, appended, key)
