"""Integration tests for the corpus pipeline stages. The injected documents are synthetic."""

import pytest

import corpus_pipeline
from tests.helpers import row_multiset, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    token_ids,
    with_conflicting_columns,
)
from tillbeat.llm.corpus import read_corpus
from tillbeat.sources.scratch import materialize


def test_each_stage_drops_only_its_target_rows(spark, sample_dir):
    benchmark_item = read_corpus(spark, sample_dir, "benchmark").first().text
    clean = [
        (1, prose(1, 200)),
        (2, prose(2, 5000)),
        (3, prose(3, 90)),
        (None, prose(4, 120)),
    ]
    low_quality = [
        (10, None),
        (11, ""),
        (12, "again and " * 50),
        (13, prose(5, 200).replace(" ", "### ")),
    ]
    duplicates = [
        (20, prose(1, 200)),
        (21, prose(2, 5000) + " the end"),
        (3, prose(3, 90)),
    ]
    contaminated = [(30, f"{prose(6, 100)} {benchmark_item} {prose(7, 100)}")]
    docs = with_conflicting_columns(
        make_documents_df(spark, low_quality + duplicates + contaminated + clean)
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(
        filters,
        (clean + contaminated + duplicates, clean + contaminated, clean),
        strict=True,
    ):
        filtered_df = materialize(stage(spark, docs, sample_dir))
        assert filtered_df.dtypes == docs.dtypes and row_multiset(
            filtered_df.select("doc_id", "text")
        ) == row_multiset(expected_rows)
        docs = filtered_df
    token_counts_df = pack(spark, docs, sample_dir).groupBy("doc_id").sum("length")
    assert row_multiset(token_counts_df) == row_multiset(
        [(doc_id, len(token_ids(text, 1))) for doc_id, text in clean]
    )


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_empty_input_produces_empty_output(spark, sample_dir, stage):
    assert (
        collect_rows(
            stage(
                spark, read_corpus(spark, sample_dir, "documents").limit(0), sample_dir
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("stage", "surviving"),
    [
        (
            corpus_pipeline.drop_near_duplicates,
            [None, 0, 1, 2, 3, *range(5, len(EDGE_CASE_TEXTS))],
        ),
        (
            corpus_pipeline.drop_benchmark_leaks,
            [None, *range(len(EDGE_CASE_TEXTS))] * 2,
        ),
    ],
)
def test_downstream_filters_handle_rows_that_fail_quality_rules(
    spark, sample_dir, stage, surviving
):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, None), *enumerate(EDGE_CASE_TEXTS)] * 2)
    )
    assert row_multiset(
        stage(spark, docs, sample_dir).select("doc_id")
    ) == row_multiset(list(zip(surviving)))


def test_end_to_end_run_packs_most_documents_without_duplicates_or_leaks(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        collect_rows(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    )
    packed_texts = [
        texts[doc_id]
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, data_dir).select("doc_id").distinct()
        )
    ]
    assert len(set(packed_texts)) == len(packed_texts) > 0.7 * len(texts)
    assert not any(
        item in text
        for _, item in collect_rows(read_corpus(spark, data_dir, "benchmark"))
        for text in packed_texts
    )
