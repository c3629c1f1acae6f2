"""Round-trip tests for sequence packing. All texts are synthetic."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tests.helpers import row_multiset, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    token_ids,
    with_conflicting_columns,
)
from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.packing import (
    PackingSettings,
    build_balanced_schedule,
    pack_sequences,
    packed_pieces,
    build_piece_report,
    plan_sequences,
)

SMALL_SETTINGS = PackingSettings(
    tiers=(32, 64, 256), step_tokens=512, min_piece=4, pool_bytes=20_000
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(strategies.lists(strategies.integers(1, 700), max_size=60))
def test_plan_uses_each_token_once_and_fills_all_but_last_sequence(lengths):
    plan = list(plan_sequences(lengths, SMALL_SETTINGS))
    pieces = [piece for _, pieces in plan for piece in pieces]
    packed_positions = sorted(
        (piece.document, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert packed_positions == [
        (doc_index, position)
        for doc_index, length in enumerate(lengths)
        for position in range(length)
    ]
    padding_lengths = [
        tier - sum(piece.length for piece in pieces) for tier, pieces in plan
    ]
    assert (
        not any(padding_lengths[:-1])
        and all(padding >= 0 for padding in padding_lengths)
        and all(piece.length > 0 for piece in pieces)
    )


def test_fills_long_sequence_from_shorter_tiers_and_packs_remaining_documents_by_tier():
    plan = plan_sequences([200, 40, 16, 64, 20, 12], SMALL_SETTINGS)
    assert [(tier, [piece.length for piece in pieces]) for tier, pieces in plan] == [
        (256, [200, 40, 16]),
        (64, [64]),
        (32, [20, 12]),
    ]


def test_packs_sample_losslessly_with_minimal_padding_and_few_splits(spark, sample_dir):
    texts = collect_rows(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    tokens_by_doc = {
        doc_id: np.array(token_ids(text, 1), "<u4") for doc_id, text in texts
    }
    pieces = packed_pieces(spark, sample_dir).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        sorted_pieces = pieces.sort_values([group_col, offset_col])
        assert (
            sorted_pieces.groupby(group_col).length.cumsum() - sorted_pieces.length
            == sorted_pieces[offset_col]
        ).all()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sequences = pieces.groupby("sequence_id").agg({"length": "sum", "tier": "first"})
    assert (
        set(sequences.tier) == {256, 512, 1024, 2048}
        and (sequences.length != sequences.tier).sum() <= 1
    )
    assert (
        pieces[pieces.doc_tokens <= 2048].groupby("doc_id").size() == 1
    ).mean() > 0.85


def test_edge_case_rows_round_trip_regardless_of_order_and_partitioning(
    spark, scattered
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(prose(n, n) for n in range(120))]),
        (None, "no id"),
        *[(500, "twice")] * 2,
    ]
    sequences = pack_sequences(
        with_conflicting_columns(
            make_documents_df(scattered, rows[::-1]).repartition(3)
        ),
        SMALL_SETTINGS,
    )
    unpacked_tokens = Counter()
    for sequence in sequences.collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.n_tokens <= sequence.tier
        for piece in sequence.pieces:
            unpacked_tokens.update(
                (piece.doc_id, piece.start + n, ids[piece.offset + n])
                for n in range(piece.length)
            )
    assert unpacked_tokens == Counter(
        (doc_id, *entry)
        for doc_id, text in rows
        for entry in enumerate(token_ids(text, 1))
    )
    baseline_sequences = pack_sequences(make_documents_df(spark, rows), SMALL_SETTINGS)
    assert row_multiset(baseline_sequences.drop("pieces")) == row_multiset(
        sequences.drop("pieces")
    )


def test_each_step_has_single_tier_and_similar_attention_costs(scattered):
    sequences = scattered.range(203).selectExpr(
        "id AS sequence_id",
        "array(32L, 64L, 256L)[id % 3] AS tier",
        "id * 7919 % 1009 AS attention_cost",
    )
    steps = defaultdict(list)
    for row in (
        sequences.join(
            build_balanced_schedule(sequences, SMALL_SETTINGS), "sequence_id"
        )
        .orderBy("step", "step_slot")
        .collect()
    ):
        assert row.step_slot == len(steps[row.step])
        steps[row.step].append((row.tier, row.attention_cost))
    assert list(steps) == list(range(len(steps)))
    assert sum(sorted(steps.values()), []) == sorted(
        collect_rows(sequences.drop("sequence_id"))
    )
    assert all(len({tier for tier, _ in batch}) == 1 for batch in steps.values())
    assert (
        sum(
            len(batch) * batch[0][0] != SMALL_SETTINGS.step_tokens
            for batch in steps.values()
        )
        <= 3
    )
    assert list(steps.values()) != sorted(steps.values())


def test_distributes_duplicate_rows_across_pools(spark):
    duplicates_df = spark.range(6000, numPartitions=8).selectExpr(
        "1 AS doc_id", "'again' AS text"
    )
    sequences = pack_sequences(duplicates_df, SMALL_SETTINGS)
    assert sequences.selectExpr(
        "count(DISTINCT shiftright(sequence_id, 32)) > 3", "sum(n_tokens)"
    ).first() == (True, 12_000)


def test_empty_input_produces_no_pieces(spark):
    sequences = pack_sequences(make_documents_df(spark, []))
    assert (
        collect_rows(build_piece_report(sequences, build_balanced_schedule(sequences)))
        == []
    )


@pytest.mark.parametrize(
    "setting", [{"tiers": ()}, {"tiers": (64, 32)}, {"step_tokens": 100}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        PackingSettings(**setting)
