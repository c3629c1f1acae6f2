"""Test quality statistics against a Python reference and boosted trees on held-out labels. All texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.helpers import row_multiset, make_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbeat.llm.boosting import BoostingSettings, fit_boosted_trees
from tillbeat.llm.corpus import bounded_sample, read_corpus
from tillbeat.llm.quality import (
    BASE_COUNTS,
    fit_quality_model,
    score_quality,
    filter_by_quality,
    quality_verdicts,
    compute_text_counts,
)

FRAGMENTS = ["a ", "a ", "a\n", "b\r\n", *"é#\n \x0b\xa0🙂"]


def expected_base_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def expected_base_verdict(doc_id, text):
    counts = expected_base_counts(text or "")
    return doc_id, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return [
        read_corpus(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(corpus):
    docs_df, labels_df = corpus
    return fit_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=1500
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_text_counts_match_python_reference(texts):
    counts = compute_text_counts(pa.array(["cut off", *texts]).slice(1))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == [
        expected_base_counts(text) for text in texts
    ]


def test_sample_verdicts_match_python_reference(spark, sample_dir):
    verdicts = collect_rows(quality_verdicts(spark, sample_dir))
    rows = collect_rows(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert row_multiset([row[:7] for row in verdicts]) == row_multiset(
        [expected_base_verdict(*row) for row in rows]
    )
    assert {row[6:8] for row in verdicts} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_model_predicts_held_out_labels(corpus, model):
    docs_df, labels_df = corpus
    scored_df = (
        score_quality(docs_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        collect_rows(
            scored_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.03


def test_scoring_and_filtering_agree_on_edge_cases(scattered, model):
    boundary_texts = [
        f"{prose(1, 40)} a b c d e a b c d e",
        f"{prose(1, 39)} a b c d e a b c d e",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, prose(2, 300_000)]),
        (None, prose(3)),
        *[(99, prose(4))] * 2,
    ]
    docs_df = with_conflicting_columns(make_documents_df(scattered, rows))
    verdicts = collect_rows(score_quality(docs_df, model))
    assert row_multiset([row[:7] for row in verdicts]) == row_multiset(
        [expected_base_verdict(*row) for row in rows]
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        row_multiset(filtered_df.select("doc_id"))
        == row_multiset([row[:1] for row in verdicts if row[7]])
        >= row_multiset([(None,), (99,), (99,)])
    )


def test_only_base_rules_apply_without_labels(spark):
    docs_df = make_documents_df(spark, [prose(1), "short"])
    model = fit_quality_model(
        docs_df,
        make_df(spark, [(None, 0), (0, None), (5, 0)], "doc_id bigint, quality int"),
    )
    assert collect_rows(filter_by_quality(docs_df, model).select("doc_id")) == [(0,)]
    assert (
        collect_rows(score_quality(docs_df.limit(0), model))
        == collect_rows(filter_by_quality(docs_df.limit(0), model))
        == []
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        row_multiset(bounded_sample(spark.range(20_000, numPartitions=n), "id", 50))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and samples[0].total() == 50


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (3000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(9 * features).sum(axis=1)
    labels = signal + rng.normal(size=3000) * 0.3 > 0

    def prediction_deltas(model, feature_index):
        grid = np.repeat(rng.uniform(-2, 2, (200, 1, 3)), 80, axis=1)
        grid[:, :, feature_index] = np.linspace(-2, 2, 80)
        return np.diff(model.probability(grid.reshape(-1, 3)).reshape(200, 80))

    model = fit_boosted_trees(
        features, labels, [1, -1, 0], BoostingSettings(trees=30, depth=5)
    )
    assert (
        prediction_deltas(model, 0).min() >= -1e-12
        and prediction_deltas(model, 0).max() > 0
    )
    assert (
        prediction_deltas(model, 1).max() <= 1e-12
        and prediction_deltas(model, 1).min() < 0
    )
    assert prediction_deltas(model, 2).min() < 0 < prediction_deltas(model, 2).max()


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 2))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = fit_boosted_trees(features[:2000], labels[:2000], [0, 0])
    assert ((model.probability(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.98
