"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree labels a set with a string of MinHash digits. Two sets with Jaccard similarity ``s`` match on a digit with
probability ``s``, so similar sets have labels with a long common prefix. A tree is stored as its labels in sorted
order, where each subtree is a contiguous range of rows. A *region* is a subtree at depth ``ROOT_DEPTH``. It is split
digit by digit until its leaves are small, so dense regions are searched at a greater depth than sparse ones.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, concat, posexplode

from tillbeat.llm.tasks import Batches, map_batches
from tillbeat.llm.words import (
    Words,
    hash_strings,
    mix64,
    lengths_to_offsets,
    random_keys,
    ngram_hashes,
)

# A signature has one 64-bit value of ``ROOT_DEPTH`` digits per tree. A tree's label is its own value followed by
# the next tree's, so the regions of different trees are independent and deeper digits need no extra hashing.
ROOT_DEPTH = 5
DIGIT_BITS = 12

_SEARCH_RESULT_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "depth": pa.int32(), "region": pa.int64()}
)


def required_tree_count(similarity: float, miss_probability: float) -> int:
    """Return the tree count at which sets of this similarity share no region with at most ``miss_probability``."""
    return (
        math.ceil(math.log(miss_probability) / math.log1p(-(similarity**ROOT_DEPTH)))
        if similarity < 1
        else 1
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, after ASCII lowercasing.

    A text shorter than ``shingle_words`` has a single shingle of all its words, and a text without words has none.
    """
    words = Words.split(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    shingle_hashes = ngram_hashes(word_hashes, shingle_words)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return ngram_hashes(word_hashes[start:end], max(end - start, 1))
        sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        build_shingle_set(*bounds)
        for bounds in pairwise(lengths_to_offsets(words.per_text()).tolist())
    ]


def compute_signatures(sets: list[np.ndarray], num_trees: int) -> np.ndarray:
    """Return a MinHash signature of ``num_trees`` values for each set. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    shingles = np.concatenate(sets).astype(np.uint32)
    # The shingles are already hashed, so multiplying by an odd number acts as a new random permutation.
    multipliers = random_keys(0, num_trees * ROOT_DEPTH).astype(np.uint32) | 1
    permuted = np.empty_like(shingles)
    minhashes = np.array(
        [
            np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
    )
    digits = (mix64(minhashes.astype(np.uint64)) >> (64 - DIGIT_BITS)).astype(np.int64)
    signatures = np.zeros((len(sets), num_trees), np.int64)
    for digit in digits.reshape(ROOT_DEPTH, num_trees, len(starts)):
        signatures[sizes > 0] = signatures[sizes > 0] << DIGIT_BITS | digit.T
    return signatures


def search_forest(nodes: DataFrame, leaf_size: int, min_percent: int) -> DataFrame:
    """Search the forest of ``nodes`` (``node``, ``size``, ``signature``) for candidate pairs and split regions.

    A row with ``other`` set is a candidate pair whose labels share ``depth`` digits: two nodes in the same leaf, or
    adjacent in the same region. Pairs whose sizes rule out ``min_percent`` similarity are pruned. A row with ``region``
    set marks a node in a region that had to be split, so not all pairs in that region are candidates.

    Range partitioning balances the tasks even when one region contains most of the nodes. The few nodes at a partition
    boundary are not paired with their neighbours in the next partition, so they effectively have one tree fewer.
    """
    rotated_signature = concat(
        F.slice("signature", 2, F.size("signature")), F.slice("signature", 1, 1)
    )
    labels = arrays_zip(col("signature").alias("head"), rotated_signature.alias("tail"))
    labelled = nodes.select("node", "size", posexplode(labels).alias("tree", "label"))
    entries = labelled.select("tree", "label.*", "size", "node")
    trees = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    return map_batches(
        trees, partial(_scan_batches, leaf_size, min_percent), _SEARCH_RESULT_SCHEMA
    )


def _scan_batches(leaf_size: int, min_percent: int, batches: Batches) -> Batches:
    """Search each batch with the last rows of the previous one, so results may be duplicated but are never lost."""
    carryover = np.empty((5, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        yield from _search_batch(columns, leaf_size, min_percent)
        carryover = columns[:, -leaf_size:]


def _search_batch(columns: np.ndarray, leaf_size: int, min_percent: int) -> Batches:
    tree, head, tail, size, node = columns
    tail_xor = tail[:-1] ^ tail[1:]
    tail_lcp = sum(tail_xor >> (DIGIT_BITS * digit) == 0 for digit in range(ROOT_DEPTH))
    adjacent_lcp = np.where(
        (tree[:-1] == tree[1:]) & (head[:-1] == head[1:]), ROOT_DEPTH + tail_lcp, 0
    )
    # In sorted order, the longest common prefix (LCP) of two rows is the minimum LCP of the adjacent rows between them.
    lcp_by_distance = {1: adjacent_lcp}
    for distance in range(2, leaf_size + 1):
        lcp_by_distance[distance] = np.minimum(
            lcp_by_distance[distance - 1][:-1], adjacent_lcp[distance - 1 :]
        )

    # A row's leaf is one digit deeper than its longest prefix shared by more than ``leaf_size`` rows.
    overflow_depth = lcp_by_distance.pop(leaf_size)
    leaf_depth = np.full(len(node), ROOT_DEPTH)
    for offset in range(leaf_size + 1):
        depth_view = leaf_depth[offset : offset + len(overflow_depth)]
        np.maximum(depth_view, overflow_depth + 1, out=depth_view)

    pairs = []
    for distance, lcp in lcp_by_distance.items():
        left_idx = np.flatnonzero(
            lcp >= (ROOT_DEPTH if distance == 1 else leaf_depth[: len(lcp)])
        )
        sizes = np.sort([size[left_idx], size[left_idx + distance]], axis=0)
        left_idx = left_idx[100 * sizes[0] >= min_percent * sizes[1]]
        pairs.append(
            [
                *np.sort([node[left_idx], node[left_idx + distance]], axis=0),
                lcp[left_idx],
            ]
        )
    min_node, max_node, depth = np.hstack(pairs)
    yield pa.record_batch(
        [min_node, max_node, depth, pa.nulls(len(depth), pa.int64())],
        schema=_SEARCH_RESULT_SCHEMA,
    )

    is_split = leaf_depth > ROOT_DEPTH
    region = mix64(head[is_split].astype(np.uint64)).view(np.int64) ^ tree[is_split]
    null_columns = [
        pa.nulls(len(region), _SEARCH_RESULT_SCHEMA.field(name).type)
        for name in ("other", "depth")
    ]
    yield pa.record_batch(
        [node[is_split], *null_columns, region], schema=_SEARCH_RESULT_SCHEMA
    )
