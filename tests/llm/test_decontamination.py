"""Tests for benchmark decontamination. The questions and documents are synthetic."""

from unittest import mock

import pyarrow as pa
import pytest

from tests.helpers import row_multiset, make_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbeat.llm import bloom
from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.decontamination import benchmark_leaks, find_leaks, drop_contaminated
from tillbeat.llm.templates import LITERAL, NAME, NUMBER, UNIT, build_templates

QUESTION_TEMPLATE = (
    "{} walks {} {} to visit {}, and she pays {} for the ride home. If {} leaves {} later than {}, "
    "how far has {} gone when they meet?"
)
ITEM = QUESTION_TEMPLATE.format(
    "Ana", 5, "km", "Ben", "$12.50", "Ben", "20 minutes", "Ana", "Ana"
)
SHORT_ITEM = "Which river flows past the old mill?"


def make_benchmark_df(spark, *rows):
    return make_df(spark, rows, "item_id bigint, text string")


def test_template_slots_are_typed_and_can_span_multiple_words():
    masked, plain = build_templates(
        pa.array(["Mary Ann walks twenty-five miles", "The tax: 1,200.5% of 3."])
    )
    assert masked.kind.tolist() == [
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        NUMBER,
    ]
    assert masked.end_word.tolist() == [2, 3, 5, 6, 1, 2, 3, 4, 5, 6]
    assert plain.kind.tolist()[:5] == [LITERAL, LITERAL, LITERAL, NUMBER, UNIT]


def test_finds_all_sample_leaks_without_false_positives(spark, sample_dir):
    texts = collect_rows(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    items = collect_rows(read_corpus(spark, sample_dir, "benchmark"))
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    assert (
        row_multiset(benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"))
        == row_multiset(expected)
        and len(expected) > 10
    )


@pytest.mark.parametrize(
    "filter_bits", [64, bloom.MAX_BITS], ids=["saturated filter", "usual filter"]
)
def test_flags_reparameterised_items_only_when_substitutions_are_consistent(
    scattered, filter_bits
):
    cases = {
        ITEM: False,
        ITEM.upper(): False,
        ITEM.lower().replace(" ", "\n  ").replace(",", " —"): False,
        ITEM.replace("ride home", "long ride back home"): False,
        " ".join(ITEM.split()[:15]): False,
        QUESTION_TEMPLATE.format(
            "Mary Jo",
            "twelve",
            "miles",
            "Raj",
            "€7",
            "Raj",
            "3 hours",
            "Mary Jo",
            "Mary Jo",
        ): True,
        QUESTION_TEMPLATE.format(
            "Ben", 9, "km", "Ana", "$1", "Ana", "20 minutes", "Ben", "Ben"
        ).replace("she", "he"): True,
        QUESTION_TEMPLATE.format(
            "Kim", 8, "m", "Lee", "£2", "Max", "4 days", "Noa", "Oli"
        ): None,
        " ".join(ITEM.split()[:10]): None,
        " ".join(reversed(ITEM.split())): None,
        SHORT_ITEM.lower(): False,
        SHORT_ITEM.replace("old", "new"): None,
        "1 km 2 km 3 km 4 km 5 km 6 km 7 km 8 km": None,
    }
    texts = [f"{prose(n)} {text} {prose(-n - 100)}" for n, text in enumerate(cases)]
    benchmark_df = make_benchmark_df(
        scattered,
        (1, ITEM),
        (2, SHORT_ITEM),
        (3, "9 m 8 m 7 m 6 m 5 m 4 m 3 m 2 m"),
        (4, "to visit"),
    )
    with mock.patch.object(bloom, "MAX_BITS", filter_bits):
        leaks = find_leaks(make_documents_df(scattered, texts), benchmark_df).select(
            "doc_id", "reparameterised"
        )
    assert sorted(collect_rows(leaks)) == [
        (n, reparameterised)
        for n, reparameterised in enumerate(cases.values())
        if reparameterised is not None
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1)),
        (50, prose(2)),
        *[(51, prose(3))] * 2,
    ]
    contaminated_rows = [
        (None, ITEM),
        (50, f"{prose(4, 300_000)} {ITEM}"),
        *[(52, f"{ITEM} " * 200)] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows)
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(spark, (None, ITEM), (None, ITEM), (1, None), (2, ""))
    )
    assert row_multiset(
        find_leaks(docs, benchmark_df).select("doc_id", "item_id")
    ) == row_multiset([(None, None), (50, None), (52, None)])
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert decontaminated_df.dtypes == docs.dtypes and row_multiset(
        decontaminated_df.select("doc_id", "text")
    ) == row_multiset(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_rows(
            find_leaks(
                make_documents_df(spark, []), make_benchmark_df(spark, (1, ITEM))
            )
        )
        == []
    )
    assert (
        collect_rows(
            find_leaks(
                make_documents_df(spark, [None, "?"]),
                make_benchmark_df(spark, (1, ITEM)),
            )
        )
        == []
    )
    assert collect_rows(
        drop_contaminated(make_documents_df(spark, [ITEM]), make_benchmark_df(spark))
    ) == [(0, ITEM)]
