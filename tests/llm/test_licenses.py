"""Test LSH license scanning against a brute-force search. The text around the notices and the edits are synthetic."""

import random
import re
from unittest import mock

import pytest

from tests.helpers import row_multiset, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tillbeat.llm.licenses import ScanSettings, license_matches, scan_licenses
from tillbeat.sources import scratch


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def containment(template, text):
    template_shingles = shingles(template)
    text_shingles = shingles(text)
    stride = 2 * len(template_shingles)
    windows = (
        text_shingles[start : start + 2 * stride]
        for start in range(0, len(text_shingles), stride)
    )
    return max(
        (len(set(template_shingles) & set(window)) for window in windows), default=0
    ) / len(set(template_shingles))


def test_finds_sample_license_notices_without_python_plan_operators(spark, sample_dir):
    license_by_notice = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    texts = collect_rows(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, license_id)
        for doc_id, text in texts
        for notice, license_id in license_by_notice.items()
        if notice in text
    ]
    with mock.patch.object(scratch, "_stored", wraps=scratch._stored) as store_spy:
        assert row_multiset(
            license_matches(spark, sample_dir).select("doc_id", "license")
        ) == row_multiset(expected)
    plans = [
        call.args[0]._jdf.queryExecution().executedPlan().toString()
        for call in store_spy.call_args_list
    ]
    assert (
        len(expected) > 20
        and plans
        and not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))
    )


def test_distinguishes_each_template_from_related_licenses(spark):
    texts = [
        f"{prose(n, n)}\n{template.text.upper()}\n{prose(n, 7)}"
        for n, template in enumerate(COMMON_LICENSES)
    ]
    matches_df = scan_licenses(make_documents_df(spark, texts)).select(
        "doc_id", "license", "containment", "first_word"
    )
    assert sorted(collect_rows(matches_df)) == [
        (n, template.license, 1.0, n) for n, template in enumerate(COMMON_LICENSES)
    ]


def test_lsh_matches_brute_force_on_edited_licenses(scattered):
    rng = random.Random(2)
    templates = [
        LicenseTemplate(f"L{n}", f"F{n}", "test", prose(n, n))
        for n in (3, 4, 7, 12, 22, 50, 200)
    ]
    texts = []
    for index in range(400):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, 1 + len(words) // 9)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["changed"] * rng.randint(
                0, 2
            )
        distractor = " ".join(templates[-1].text.split()[index % 150 :][:9])
        texts.append(
            f"{prose(1000 + index, index % 17)} {distractor} {' '.join(words)} {distractor}"
        )
    scores = [
        (n, template.license, containment(template.text, text))
        for n, text in enumerate(texts)
        for template in templates
    ]
    matches_df = scan_licenses(make_documents_df(scattered, texts), templates).select(
        "doc_id", "license", "containment"
    )
    assert row_multiset(matches_df) == row_multiset(
        [score for score in scores if score[2] >= 0.8]
    )
    assert (
        sum(0.8 <= score[2] < 0.9 for score in scores) > 20
        and sum(0.6 < score[2] < 0.8 for score in scores) > 20
    )


def test_handles_edge_case_rows(spark):
    dual_license_text = f"GNU General Public License v2 {prose(1, 200_000)} GNU General Public License v3"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "all rights\nreserved"),
        *[(50, "CC BY 4.0 " * 3000)] * 2,
        (50, dual_license_text),
    ]
    matches_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).select("doc_id", "license")
    assert row_multiset(matches_df) == row_multiset(
        [
            (None, "LicenseRef-All-Rights-Reserved"),
            (50, "CC-BY-4.0"),
            (50, "GPL-2.0"),
            (50, "GPL-3.0"),
        ]
    )
    assert collect_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_computes_rows_per_band_and_rejects_invalid_configuration(spark):
    settings = ScanSettings()
    assert [settings.band_rows(shingle_count) for shingle_count in (1, 10, 500)] == [
        1,
        2,
        4,
    ]
    with pytest.raises(ValueError, match="too few"):
        ScanSettings(bands=16).band_rows(1)
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("L", "F", "test", "two words")],
        )
