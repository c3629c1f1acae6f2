"""Test near-duplicate grouping against a brute-force pairwise comparison. All texts are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import row_multiset, make_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.linking import ConnectedComponents
from tillbeat.llm.lsh_forest import (
    ROOT_DEPTH,
    search_forest,
    compute_shingle_sets,
    compute_signatures,
    required_tree_count,
)
from tillbeat.llm.near_duplicates import (
    Similarity,
    group_near_duplicates,
    deduplicate_documents,
    near_duplicate_groups,
)
from tillbeat.sources.scratch import WorkingTables


def shingles(text, shingle_size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def find_connected_components(shingle_sets, min_percent=80):
    parent = {node: node for node in shingle_sets}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    return {node: find_root(node) for node in shingle_sets}


def brute_force_groups(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in find_connected_components(shingle_sets).items()
    ]


def apply_random_edits(text, edit_count, rng):
    words = text.split()
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert row_multiset(near_duplicate_groups(spark, sample_dir)) == row_multiset(
        brute_force_groups(rows, 4)
    )


def test_edit_chains_clusters_shared_passages_and_edge_cases_match_brute_force(
    scattered,
):
    rng = random.Random(3)
    edit_chain = [prose(1, 200)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 4, rng))
    cluster = [
        apply_random_edits(prose(2, 150), rng.randint(2, 6), rng) for _ in range(250)
    ]
    shared_passage_texts = [
        f"{prose(3, 100)} {prose(100 + n, rng.randint(14, 40) if n else 1)}"
        for n in range(250)
    ]
    threshold_texts = [
        " ".join(prose(4, 200).split()[:word_count]) for word_count in (83, 103, 129)
    ]
    long_texts = [prose(5, 60_000), apply_random_edits(prose(5, 60_000), 500, rng)]
    texts = [
        *edit_chain,
        *cluster,
        *shared_passage_texts,
        *threshold_texts,
        *long_texts,
        *[prose(6)] * 200,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -100))
    groups_df = group_near_duplicates(
        make_documents_df(scattered, rows).repartition(3), Similarity(shingle_words=4)
    )
    assert row_multiset(groups_df) == row_multiset(brute_force_groups(rows, 4))


def test_exact_search_finds_all_connected_components_without_lsh(spark):
    rng = random.Random(8)
    shingle_sets = {
        node: set(rng.sample(range(26), rng.randint(12, 18))) for node in range(300)
    }
    shingles_df = make_df(
        spark,
        [(n, len(s), sorted(s)) for n, s in shingle_sets.items()],
        "node bigint, size bigint, shingles array<bigint>",
    )
    expected = find_connected_components(shingle_sets, 75)
    candidate_pairs_df = make_df(
        spark,
        [(a, b, 0) for a, b in combinations(range(120), 2)],
        "node bigint, other bigint, closeness int",
    )
    with WorkingTables() as working_tables:
        components = ConnectedComponents(
            working_tables.store(shingles_df), 75, working_tables
        )
        components.settle_candidates(candidate_pairs_df.filter("node + other < 45"))
        components.settle_among(shingles_df.select("node"))
        actual = dict(collect_rows(components.labelled(shingles_df.select("node"))))
    assert 20 < len(set(expected.values())) < 280
    assert (
        len({(actual[node], expected[node]) for node in shingle_sets})
        == len(set(actual.values()))
        == len(set(expected.values()))
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, prose(1)),
        (7, prose(1)),
        (7, prose(1)),
        (7, prose(2)),
        (9, prose(2)),
        (None, prose(3)),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [
        (None, 7, False),
        *[(7, 7, True)] * 3,
        (9, 7, False),
        (None, None, True),
        (4, 4, True),
        (5, 5, True),
    ]
    assert row_multiset(group_near_duplicates(docs).drop("n_shingles")) == row_multiset(
        expected
    )
    deduplicated_df = deduplicate_documents(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        [(7, prose(1)), (7, prose(2)), (None, prose(3)), (4, None), (5, None)]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no rows", "no words"])
def test_empty_or_blank_input_has_no_duplicates(spark, texts):
    assert sorted(
        collect_rows(group_near_duplicates(make_documents_df(spark, texts)))
    ) == [(n, 0, n, True) for n in range(len(texts))]


def test_signature_collision_rate_at_threshold_matches_theory():
    texts = [prose(seed, 104) for seed in range(400)]
    truncated_texts = [" ".join(text.split()[:84]) for text in texts]
    tree_count = required_tree_count(0.8, 5e-6)
    collisions = np.equal(
        *(
            compute_signatures(compute_shingle_sets(pa.array(batch), 5), tree_count)
            for batch in (texts, truncated_texts)
        )
    ).sum(axis=1)
    collision_prob = 0.8**ROOT_DEPTH
    assert collisions.mean() == pytest.approx(tree_count * collision_prob, rel=0.05)
    assert collisions.var() == pytest.approx(
        tree_count * collision_prob * (1 - collision_prob), rel=0.25
    )


def test_oversized_bucket_is_searched_deeper_to_limit_candidate_pairs(spark):
    rng = np.random.default_rng(1)
    large_bucket = [(node, 10, [1, int(rng.integers(2**60))]) for node in range(1000)]
    small_bucket = [
        (node, 10, [2, int(rng.integers(2**60))]) for node in range(1000, 1004)
    ]
    result_df = search_forest(
        make_df(
            spark,
            large_bucket + small_bucket,
            "node bigint, size bigint, signature array<bigint>",
        ),
        8,
        80,
    )
    rows = collect_rows(result_df)
    pairs = {row[:2] for row in rows if row[1] is not None}
    assert set(combinations(range(1000, 1004), 2)) <= pairs and len(pairs) < 1200
    assert {row[0] for row in rows if row[3] is not None} == set(range(1000))


@pytest.mark.parametrize(
    "setting", [{"shingle_words": 0}, {"min_percent": 101}, {"leaf_size": 1}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        Similarity(**setting)
