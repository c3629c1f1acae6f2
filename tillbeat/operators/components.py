"""Connected components by iterative graph contraction.

Each iteration merges every node into the lowest-hash node reachable within one chunk of edges, then
rewrites the edges to connect the merged groups. Even if a node reaches only its neighbours, reseeding
the hash in each iteration removes a constant fraction of the nodes on average, so a path graph takes a
logarithmic number of iterations over a shrinking edge set (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Traversing whole chunks avoids most of those iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tillbeat.operators.skew import Crowding
from tillbeat.sources.scratch import WorkingTables, materialize


def connected_components(edges: DataFrame, chunk_links: int = 500_000) -> DataFrame:
    """Return ``node``, ``component`` labels for the undirected ``edges`` (``node``, ``other``).

    Nodes are 64-bit integers, and ``component`` is one of the component's nodes. Nodes without an
    edge to another node are omitted. Each task holds about ``chunk_links`` edges in memory at a time.
    """
    with WorkingTables() as working_tables:
        return materialize(component_labels(edges, working_tables, chunk_links))


def with_component(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``key`` and materialise the result; an isolated node is its own component."""
    with WorkingTables() as working_tables:
        labels = component_labels(edges, working_tables).withColumnRenamed("node", key)
        return materialize(
            df.join(labels, key, "left").withColumn(
                "component", coalesce("component", key)
            )
        )


def component_labels(
    edges: DataFrame, working_tables: WorkingTables, chunk_links: int = 500_000
) -> DataFrame:
    """Return the result of ``connected_components`` as a lazy plan that reads from ``working_tables``."""
    edges = working_tables.store(_normalize_edges(edges))
    iterations: list[tuple[DataFrame, Crowding]] = []
    while edges.count() > chunk_links:
        seed = len(iterations)
        local_roots = _find_local_roots(edges, seed, chunk_links)
        leaders = working_tables.store(
            local_roots.groupBy("node").agg(
                min_by("reached", _hash_node("reached", seed)).alias("leader")
            )
        )
        # A node is a hot key if it has a high degree or is the leader of many nodes; measure skew once for both kinds of join.
        node_occurrences = edges.union(leaders).select(
            explode(array("node", "other")).alias("node")
        )
        key_skew = Crowding.measure(node_occurrences, ["node"])
        one_end_mapped = key_skew.join(edges, leaders, ["node"]).selectExpr(
            "other AS node", "leader AS other"
        )
        both_ends_mapped = key_skew.join(one_end_mapped, leaders, ["node"]).selectExpr(
            "leader AS node", "other"
        )
        contracted = working_tables.store(_normalize_edges(both_ends_mapped))
        working_tables.discard(edges)
        edges = contracted
        iterations.append((leaders, key_skew))

    # The remaining edges fit in one chunk, so each local root identifies a whole component.
    labels = _find_local_roots(
        edges.coalesce(1), len(iterations), chunk_links
    ).withColumnRenamed("reached", "component")
    for leaders, key_skew in reversed(iterations):
        joined = key_skew.join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return ordered.filter("node != other").distinct()


def _hash_node(column: str, seed: int) -> Column:
    """Hash a node id. The hash is one-to-one on 64-bit integers, so it uniquely identifies the node."""
    return xxhash64(lit(seed), column)


def _find_local_roots(edges: DataFrame, seed: int, chunk_links: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash node reachable (``reached``) within each chunk of edges."""

    def union_find(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Index the chunk's nodes by hash, then attach each edge's higher root to its lower root until convergence."""
        src, dst, src_hash, dst_hash = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        _, first_indices, endpoints = np.unique(
            np.append(src_hash, dst_hash), return_index=True, return_inverse=True
        )
        nodes = np.append(src, dst)[first_indices]
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(first_indices))
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch([nodes, nodes[roots]], names=["node", "reached"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= chunk_links:
                yield union_find(chunk)
                chunk, buffered_rows = [], 0
        if buffered_rows:
            yield union_find(chunk)

    with_hashes = edges.withColumns(
        {f"{endpoint}_hash": _hash_node(endpoint, seed) for endpoint in edges.columns}
    )
    return with_hashes.mapInArrow(process_partition, "node bigint, reached bigint")
