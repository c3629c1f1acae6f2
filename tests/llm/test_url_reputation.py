"""Test URL rules and host reputation. All hosts and their outcomes are synthetic."""

import numpy as np
import pytest

from tests.helpers import row_multiset, make_df, collect_rows
from tests.llm.texts import make_pages_df, with_conflicting_columns
from tillbeat.llm.url_reputation import (
    CRAWL_RULES,
    beta_quantile,
    fit_reputation,
    classify_urls,
    get_labelled_outcomes,
    url_verdicts,
)


def make_outcomes_df(spark, host_counts):
    """Build one outcome row per page from a mapping of host to ``(good, bad)`` page counts."""
    rows = [
        (f"http://{host}/", n < good)
        for host, (good, bad) in host_counts.items()
        for n in range(good + bad)
    ]
    return make_df(spark, rows, "url string, good boolean")


def score_hosts(spark, reputation, hosts):
    pages_df = make_pages_df(spark, [(0, f"http://{host}/") for host in hosts])
    return {row.host: row for row in classify_urls(pages_df, reputation).collect()}


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/1?x=/a#b": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "http://xwww.example.com/en/x": (
            "xwww.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/fr/://b/\n": ("net", "/fr/://b/\n", "net/fr/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "http://a.net/es/"
        + "x" * 100_000: ("a.net", "/es/" + "x" * 100_000, "net/es/", "block"),
        **dict.fromkeys(("example.net/es/", "", None), ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(None, url) for url in cases] * 2)
    )
    reputation = fit_reputation(
        make_df(
            spark, [(None, False), ("http://a.net/", None)], "url string, good boolean"
        )
    )
    classified_df = classify_urls(pages_df, reputation, CRAWL_RULES)
    assert row_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == row_multiset([*cases.values()] * 2)
    assert set(
        collect_rows(classified_df.select("page_id", "good_share", "basis"))
    ) == {(None, 0.5, "crawl")}
    assert collect_rows(classify_urls(pages_df.limit(0), reputation)) == []


def test_hosts_with_few_observations_shrink_to_domain_prior(scattered):
    host_counts = {
        f"h{n}.good{d}.org": (16 + n % 5, 4 - n % 5)
        for d in range(6)
        for n in range(10)
    }
    host_counts |= {f"h{n}.farm.co.uk": (n % 3, 20 - n % 3) for n in range(10)}
    host_counts |= {f"h{n}.shop{d}.co.uk": (18, 2) for d in range(3) for n in range(5)}
    host_counts |= {
        "unlucky.good0.org": (0, 1),
        "rotten.good1.org": (2, 60),
        "lucky.farm.co.uk": (1, 0),
    }
    expected = {
        "unlucky.good0.org": ("allow", "hostname"),
        "rotten.good1.org": ("block", "hostname"),
        "me@rotten.good1.org.:8080": ("block", "hostname"),
        "new.good1.org": ("allow", "domain"),
        "new.farm.co.uk": ("block", "domain"),
        "new.other.co.uk": ("allow", "suffix"),
        "192.0.2.1": ("allow", "crawl"),
    }
    scores = score_hosts(
        scattered,
        fit_reputation(make_outcomes_df(scattered, host_counts)),
        [*expected, "lucky.farm.co.uk"],
    )
    assert {
        host: (scores[host].verdict, scores[host].basis) for host in expected
    } == expected
    assert (
        scores["lucky.farm.co.uk"].good_share
        < 0.5
        < scores["unlucky.good0.org"].good_share
    )


def test_fit_recovers_simulated_hierarchical_model(spark):
    rng = np.random.default_rng(4)
    true_rates = {}
    host_counts = {}
    for domain in range(200):
        domain_rate = rng.beta(3.5, 1.5)
        for host_index in range(12):
            host, page_count = f"h{host_index}.d{domain}.org", int(rng.integers(1, 15))
            true_rates[host] = rng.beta(12 * domain_rate, 12 * (1 - domain_rate))
            good_count = int(rng.binomial(page_count, true_rates[host]))
            host_counts[host] = good_count, page_count - good_count
    reputation = fit_reputation(make_outcomes_df(spark, host_counts))
    assert reputation.prior_strengths["hostname"] == pytest.approx(12, rel=0.35)
    assert reputation.prior_strengths["domain"] == pytest.approx(5, rel=0.35)

    scores = score_hosts(spark, reputation, true_rates)
    shrinkage_mse = np.mean(
        [(scores[host].good_share - rate) ** 2 for host, rate in true_rates.items()]
    )
    raw_mse = np.mean(
        [
            (host_counts[host][0] / sum(host_counts[host]) - rate) ** 2
            for host, rate in true_rates.items()
        ]
    )
    assert shrinkage_mse < 0.4 * raw_mse
    assert np.mean(
        [rate <= scores[host].good_share_bound for host, rate in true_rates.items()]
    ) == pytest.approx(0.95, abs=0.025)


@pytest.mark.parametrize(
    ("good", "bad"),
    [(1, 1), (0.5, 8), (2, 10), (30, 70), (20, 1), (4e6, 6e6), (0.1, 0.4), (0.01, 3)],
)
def test_beta_quantile_matches_monte_carlo_estimate(good, bad):
    (bound,) = beta_quantile(np.array([good]), np.array([bad]), 0.95)
    assert bound == pytest.approx(
        np.quantile(np.random.default_rng(0).beta(good, bad, 400_000), 0.95), abs=0.002
    )


def test_pages_inherit_document_labels(spark):
    urls = [
        "http://a/en/1.html",
        "http://a/2/?x=3",
        "http://a/3#top",
        "http://a/4",
        "http://a/5",
        "http://a/" + "9" * 30,
        None,
    ]
    labels_df = make_df(
        spark,
        [(1, 1, 0), (2, 1, 1), (3, 1, None), (3, 0, 0), (4, None, 0)],
        "doc_id bigint, quality int, toxic int",
    )
    outcomes_df = get_labelled_outcomes(
        make_pages_df(spark, [(0, url) for url in urls]), labels_df
    )
    assert dict(collect_rows(outcomes_df)) == {
        urls[0]: True,
        urls[1]: False,
        urls[2]: False,
    }


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir).toPandas()
    assert sorted(verdicts.page_id) == list(range(250))
    assert set(verdicts.verdict) == {"allow", "block"} and "hostname" in set(
        verdicts.basis
    )
