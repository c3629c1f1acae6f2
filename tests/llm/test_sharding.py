import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import row_multiset, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, with_conflicting_columns
from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.numbering import document_order, sort_globally
from tillbeat.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    shuffled_shards,
    write_shards,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    positions = permutation.position_of(np.arange(size))
    assert (
        sorted(positions) == permutation.row_at(positions).tolist() == list(range(size))
    )


def test_permutation_supports_random_access_in_huge_range():
    permutation = FeistelPermutation(5 * 10**18)
    indices = [0, 1, 5 * 10**18 - 1]
    assert permutation.row_at(permutation.position_of(indices)).tolist() == indices
    with pytest.raises(ValueError):
        permutation.position_of([-1])


def test_positions_are_uncorrelated_across_neighbours_and_seeds():
    indices = np.arange(50_000)
    first, second = (
        FeistelPermutation(len(indices), seed).position_of(indices) for seed in (0, 1)
    )
    assert all(
        abs(np.corrcoef(first, other)[0, 1]) < 0.02
        for other in (indices, second, np.roll(first, 1))
    )


def test_sample_shard_assignments_match_permutation(scattered, sample_dir):
    rows = sorted(
        collect_rows(
            read_corpus(scattered, sample_dir, "documents").select(
                "doc_id", col("text").cast("binary")
            )
        )
    )
    positions = FeistelPermutation(len(rows)).position_of(np.arange(len(rows)))
    assert sorted(collect_rows(shuffled_shards(scattered, sample_dir))) == [
        (
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "rows",
            position % 8,
            position // 8,
            None,
        )
        for (doc_id, text), position in zip(rows, positions)
    ]


def test_edge_case_rows_get_unique_slots_independent_of_input_layout(spark, scattered):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS[::-1]),
        (None, "a"),
        (None, "b"),
        *[(3, "same")] * 40,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(scattered, rows).repartition(4)
    )
    sharded_df = assign_shards(docs_df, 3)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assignments = collect_rows(sharded_df.select("doc_id", "text", "shard", "slot"))
    assert row_multiset([row[:2] for row in assignments]) == row_multiset(rows)
    assert sorted(3 * slot + shard for *_, shard, slot in assignments) == list(
        range(len(rows))
    )
    assert row_multiset(
        assign_shards(make_documents_df(spark, rows[::-1]), 3)
    ) == row_multiset(assignments)


def test_global_sort_spreads_identical_rows_across_partitions(scattered):
    duplicates_df = scattered.range(5000, numPartitions=10).selectExpr(
        "1 AS doc_id", "'same' AS text"
    )
    counts_df = (
        sort_globally(duplicates_df, document_order())
        .groupBy(spark_partition_id())
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] <= 1500


def test_written_shards_are_sorted_by_slot(scattered, output_dir):
    write_shards(
        assign_shards(make_documents_df(scattered, ["text"] * 101), 2), output_dir
    )
    for shard, row_count in enumerate((51, 50)):
        files = sorted(Path(output_dir, f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(row_count))


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    assert collect_rows(assign_shards(make_documents_df(spark, []), 8)) == []
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(make_documents_df(spark, []), 0)
