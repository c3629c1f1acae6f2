"""Group the exact and near duplicates in a corpus, and keep one document per group.

1. One pass computes a fingerprint and a MinHash signature of each text's set of word shingles. Documents with the
   same set collapse into one node, so exact duplicates add no further cost.
2. The LSH forest generates candidate pairs by longest common prefix.
3. A second pass builds full shingle sets for only the nodes involved, and candidates are verified against them.
4. If a forest region was too dense to emit all its pairs and still spans several components, an exact similarity join
   resolves its nodes. An edge is thus missed only if its endpoints share no region in any tree, regardless of skew.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from tillbeat.llm.bloom import BloomFilter
from tillbeat.llm.corpus import (
    DOC_KEY_TYPE,
    select_key_and_text,
    build_doc_key,
    read_corpus,
)
from tillbeat.llm.dropping import exclude_documents
from tillbeat.llm.linking import ConnectedComponents
from tillbeat.llm.lsh_forest import (
    search_forest,
    compute_shingle_sets,
    compute_signatures,
    required_tree_count,
)
from tillbeat.llm.tasks import map_slices
from tillbeat.operators.skew import skew_join
from tillbeat.sources.scratch import WorkingTables, materialize

DOCUMENTS_PER_TASK = 5_000

_SKETCH_SCHEMA = (
    f"identity {DOC_KEY_TYPE}, size bigint, fingerprint binary, signature array<bigint>"
)
_SET_SCHEMA = "node bigint, size bigint, shingles array<bigint>"


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings. Documents match if their shingle sets' Jaccard similarity is at least ``min_percent``.

    The forest uses enough trees (31 by default) that a pair exactly at the threshold is missed with a probability
    of at most ``miss_probability``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 5e-6
    leaf_size: int = 8

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.leaf_size < 2
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"not a usable setting: {self}")
        if not 50 <= self.min_percent <= 100:
            raise ValueError(
                f"min_percent must lie between 50 and 100, not {self.min_percent}"
            )


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is its own id.
    Null texts and texts without words have no shingles and match nothing. Null ids sort last, so ``component_id`` is
    null only if the component has no other id. Rows that share an id are each grouped by their own text, and duplicate
    rows get identical results. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    doc_id = col("identity.doc_id")
    representative_id = col("keeper.doc_id")
    return _select_representatives(docs, similarity).select(
        doc_id,
        col("size").alias("n_shingles"),
        representative_id.alias("component_id"),
        doc_id.eqNullSafe(representative_id).alias("kept"),
    )


def deduplicate_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the row with the smallest id in each duplicate group, unchanged and only once even if it is repeated."""
    key_counts = (
        _select_representatives(docs, similarity)
        .groupBy("identity", expr("identity = keeper AS kept"))
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    keyed_docs = docs.select(
        struct("*").alias("row"), build_doc_key(docs).alias("identity")
    )
    repeated_docs = keyed_docs.join(repeated_keys, "identity", "left_semi")
    return unique_docs.union(
        repeated_docs.groupBy("identity")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _select_representatives(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize each row's ``identity``, shingle set ``size`` and group representative (``keeper``)."""
    texts = select_key_and_text(docs)
    min_doc_key = min_by("identity", struct(isnull("identity.doc_id"), "identity"))
    with WorkingTables() as scratch:
        sketches = scratch.store(
            map_slices(
                texts,
                "text",
                partial(_compute_sketch_batch, similarity),
                _SKETCH_SCHEMA,
            )
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        scratch.max_tasks = max(2 * parallelism, sketches.count() // DOCUMENTS_PER_TASK)
        sketch_aggs = (any_value(name).alias(name) for name in ("size", "signature"))
        by_fingerprint = sketches.filter("size > 0").groupBy("fingerprint")
        by_fingerprint = by_fingerprint.agg(
            min_doc_key.alias("identity"), count("*").alias("copies"), *sketch_aggs
        )
        nodes = scratch.store(
            by_fingerprint.withColumn("node", monotonically_increasing_id()), bulky=True
        )

        labelled_nodes = nodes.join(
            _find_components(nodes, texts, similarity, scratch), "node", "left"
        )
        duplicate_nodes = labelled_nodes.filter("component IS NOT NULL OR copies > 1")
        members = scratch.store(
            duplicate_nodes.selectExpr(
                "fingerprint", "identity", "coalesce(component, node) AS group"
            )
        )
        with_representative = skew_join(
            members,
            members.groupBy("group").agg(min_doc_key.alias("keeper")),
            ["group"],
        )
        representatives = with_representative.select("fingerprint", "keeper")
        assignments = skew_join(
            sketches.drop("signature"), representatives, ["fingerprint"], "left"
        )
        return materialize(
            assignments.select(
                "identity", "size", coalesce("keeper", "identity").alias("keeper")
            )
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, scratch: WorkingTables
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one near duplicate."""
    search_results = scratch.store(
        search_forest(nodes, similarity.leaf_size, similarity.min_percent), bulky=True
    )
    pairs = search_results.filter("other IS NOT NULL")
    dense_region_nodes = search_results.filter("region IS NOT NULL").select(
        "node", "region"
    )
    candidates = scratch.store(
        pairs.groupBy("node", "other").agg(F.sum("depth").alias("closeness"))
    )

    candidate_nodes = search_results.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    candidate_keys = scratch.store(
        nodes.select("node", "identity").join(candidate_nodes, "node", "left_semi")
    )
    bloom = BloomFilter.of(candidate_keys, xxhash64("identity"), bits_per_key=16)
    prefiltered_texts = texts.filter(bloom.admits_column(xxhash64("identity")))
    candidate_texts = (
        prefiltered_texts.join(candidate_keys, "identity")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    sets = map_slices(
        candidate_texts,
        "text",
        partial(_compute_shingle_batch, similarity),
        _SET_SCHEMA,
    )
    components = ConnectedComponents(
        scratch.store(sets, bulky=True), similarity.min_percent, scratch
    )
    components.settle_candidates(candidates)

    by_region = components.labelled(dense_region_nodes).groupBy("region")
    unresolved_regions = by_region.agg(
        expr("min(group) < max(group) AS divided")
    ).filter("divided")
    unresolved_nodes = scratch.store(
        skew_join(dense_region_nodes, unresolved_regions, ["region"], "left_semi")
        .select("node")
        .distinct()
    )
    if not unresolved_nodes.isEmpty():
        components.settle_among(unresolved_nodes)
    return components.labels


def _compute_sketch_batch(
    similarity: Similarity, rows: pa.RecordBatch
) -> pa.RecordBatch:
    sets = compute_shingle_sets(rows["text"], similarity.shingle_words)
    num_trees = required_tree_count(
        similarity.min_percent / 100, similarity.miss_probability
    )
    return pa.record_batch(
        {
            "identity": rows["identity"],
            "size": [len(shingles) for shingles in sets],
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": list(compute_signatures(sets, num_trees)),
        }
    )


def _compute_shingle_batch(
    similarity: Similarity, rows: pa.RecordBatch
) -> pa.RecordBatch:
    sets = [
        shingles.view(np.int64)
        for shingles in compute_shingle_sets(rows["text"], similarity.shingle_words)
    ]
    return pa.record_batch(
        {
            "node": rows["node"],
            "size": [len(shingles) for shingles in sets],
            "shingles": sets,
        }
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, min_percent: int = 80
) -> DataFrame:
    """Return each document's group of exact and near duplicates, and whether deduplication keeps the document."""
    return group_near_duplicates(
        read_corpus(spark, data_dir, "documents"),
        Similarity(shingle_words, min_percent),
    )
