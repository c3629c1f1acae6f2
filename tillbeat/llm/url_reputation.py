"""Filter pages by host reputation, with manual rules taking precedence.

Most hosts have few or no labelled pages, so their observed share of good pages is unreliable. A hierarchical
beta-binomial model shrinks each host's share towards its registered domain, each domain towards its suffix, and each
suffix towards the whole crawl. The variance at each level is estimated from all outcomes by the method of moments
(empirical Bayes). A host is blocked only if its posterior upper bound is below the threshold, so a single bad page
doesn't block a host, while a new host on a consistently bad domain is blocked from its first page.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.tasks import ship_library
from tillbeat.operators.skew import Crowding, skew_join
from tillbeat.sources.scratch import WorkingTables, materialize


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


CRAWL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Common two-label public suffixes. For any other hostname, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "org.au",
    "org.uk",
)

LEVELS = ("hostname", "domain", "suffix")

# Prior strength is a pseudo-count of pages. The default applies when a level has no siblings to compare.
MIN_STRENGTH = 0.5
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_url_path(url: Column) -> Column:
    """Extract the URL path without its query or fragment; empty if there is no host."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _normalize_hostname(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host share one reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_domain_and_suffix(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Derive ``domain`` and ``suffix`` from ``hostname``. An IP address is its own domain and has an empty suffix."""
    last_one, last_two, last_three = (
        substring_index("hostname", ".", -num_labels) for num_labels in (1, 2, 3)
    )
    is_ip = col("hostname").rlike(r"^([0-9.]+|\[.*)\z")
    is_compound = last_two.isin(list(compound_suffixes))
    return hosts.withColumns(
        {
            "domain": when(is_ip, col("hostname"))
            .when(is_compound, last_three)
            .otherwise(last_two),
            "suffix": when(is_ip, "").when(is_compound, last_two).otherwise(last_one),
        }
    )


@dataclass(frozen=True)
class ReputationModel:
    """Beta distributions (``mean``, ``strength``) over each host's share of good pages.

    ``beliefs`` maps each level to a table keyed by that level: posteriors for labelled hosts, and for each domain or
    suffix the prior for an unlabelled host under it. ``unknown`` is the prior for a host under an unlabelled suffix.
    """

    beliefs: dict[str, DataFrame]
    unknown: tuple[float, float]
    prior_strengths: dict[str, float]
    compound_suffixes: Sequence[str]

    def of_hosts(self, hosts: DataFrame) -> DataFrame:
        """Look up the most specific available ``belief`` for each ``hostname``. Hostnames must be distinct."""
        hierarchy = _with_domain_and_suffix(hosts, self.compound_suffixes)
        joined = hierarchy.join(
            self.beliefs["hostname"].withColumnRenamed("belief", "by_hostname"),
            "hostname",
            "left",
        )
        for level in LEVELS[1:]:
            priors = self.beliefs[level].withColumnRenamed("belief", f"by_{level}")
            joined = Crowding.measure(hierarchy, [level]).join(
                joined, priors, [level], "left"
            )
        fallback = _beta_params_struct(*map(lit, self.unknown), "crawl")
        return joined.select(
            "hostname",
            coalesce(*(f"by_{level}" for level in LEVELS), fallback).alias("belief"),
        )


def _beta_params_struct(mean: Column, strength: Column, basis: str) -> Column:
    return struct(
        mean.alias("mean"), strength.alias("strength"), lit(basis).alias("basis")
    )


def fit_reputation(
    outcomes: DataFrame, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> ReputationModel:
    """Fit the reputation model on all ``outcomes``, each with a ``url`` and a boolean ``good`` label.

    Rows without a host or a label are ignored, and duplicate rows each count. With no outcomes, every host gets a weak
    prior with mean 0.5.
    """
    labelled = outcomes.select(
        _normalize_hostname(extract_host(col("url"))).alias("hostname"),
        col("good").cast("int"),
    )
    by_host = labelled.filter("hostname != '' AND good IS NOT NULL").groupBy("hostname")
    host_stats = by_host.agg(
        count("*").cast("double").alias("pages"), avg("good").alias("rate")
    )

    with WorkingTables() as scratch:
        # Bottom-up pass. A child's pages inform its parent only to the extent that children resemble their parent, so
        # a host's effective sample size is capped at its prior strength plus one, regardless of its page count.
        evidence, strengths, groups = (
            {},
            {},
            _with_domain_and_suffix(host_stats, compound_suffixes),
        )
        for depth, level in enumerate(LEVELS):
            groups, ancestors = scratch.store(groups), LEVELS[depth + 1 :]
            strength = strengths[level] = _estimate_prior_strength(groups, ancestors)
            evidence[level] = groups.withColumn(
                "weight", col("pages") * (strength + 1) / (col("pages") + strength)
            )
            pooled_aggs = F.sum("weight").alias("pages"), expr(
                "sum(weight * rate) / sum(weight) AS rate"
            )
            groups = evidence[level].groupBy(*ancestors).agg(*pooled_aggs)
        effective_pages, good_rate = (value or 0.0 for value in groups.first())
        crawl_total = effective_pages + 2
        crawl_good = effective_pages * good_rate + 1

        # Top-down pass. A child's prior is its parent's posterior minus the child's weight, to avoid double counting.
        beliefs, parents = {}, None
        for depth, level in reversed(list(enumerate(LEVELS))):
            if parents is None:
                with_parent = evidence[level].withColumns(
                    {"parent_good": lit(crawl_good), "parent_total": lit(crawl_total)}
                )
            else:
                with_parent = skew_join(evidence[level], parents, [LEVELS[depth + 1]])
            prior_mean = expr("(parent_good - weight * rate) / (parent_total - weight)")
            good, total = (
                expr("pages * rate") + strengths[level] * prior_mean,
                col("pages") + strengths[level],
            )
            posterior = materialize(
                with_parent.select(level, good.alias("good"), total.alias("total"))
            )
            parents = posterior.toDF(level, "parent_good", "parent_total")
            strength = _propagate_strength(
                col("total"), [strengths[lower] for lower in LEVELS[:depth]]
            )
            beliefs[level] = posterior.select(
                level,
                _beta_params_struct(expr("good / total"), strength, level).alias(
                    "belief"
                ),
            )
    fallback = crawl_good / crawl_total, _propagate_strength(
        crawl_total, list(strengths.values())
    )
    return ReputationModel(beliefs, fallback, strengths, compound_suffixes)


def _estimate_prior_strength(groups: DataFrame, ancestors: Sequence[str]) -> float:
    """Estimate the beta prior's strength from the overdispersion of sibling rates (method of moments)."""
    sibling_stats = groups.groupBy(*ancestors).agg(
        expr("count(*) - 1 AS freedom"),
        expr("sum(pages * rate) / sum(pages) AS mean"),
        expr(
            "sum(pages * rate * rate) - pow(sum(pages * rate), 2) / sum(pages) AS spread"
        ),
        expr("sum(pages) - sum(pages * pages) / sum(pages) AS reach"),
    )
    excess_var, max_excess_var = (
        sibling_stats.filter("freedom > 0")
        .selectExpr(
            "sum(spread - mean * (1 - mean) * freedom)",
            "sum(mean * (1 - mean) * (reach - freedom))",
        )
        .first()
    )
    if not max_excess_var or max_excess_var < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(max_excess_var / excess_var - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess_var > 0
        else MAX_STRENGTH
    )


def _propagate_strength(
    strength: float | Column, prior_strengths: Sequence[float]
) -> float | Column:
    """Propagate a group's posterior strength through the lower-level priors to an unseen descendant."""
    for prior_strength in prior_strengths:
        strength = strength * prior_strength / (strength + prior_strength + 1)
    return strength


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate the ``probability`` quantile of each Beta(alpha, beta) to about three decimal places.

    The log-odds density is unimodal for all parameters. It is integrated on a grid that is dense around the mode and
    widens exponentially, which handles both narrow posteriors and those concentrated at 0 or 1.
    """
    alpha, beta = alpha[:, None], beta[:, None]
    edges = np.log(alpha / beta) + np.minimum(
        np.sqrt(1 / alpha + 1 / beta), 1
    ) * np.sinh(np.linspace(-12, 12, 601))
    midpoints = (edges[:, :-1] + edges[:, 1:]) / 2
    widths = np.diff(edges)
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * widths
    remaining_mass = probability * masses.sum(axis=1, keepdims=True) - (
        masses.cumsum(axis=1) - masses
    )
    log_odds = edges[:, 0] + (
        widths * np.clip(remaining_mass / np.maximum(masses, 1e-100), 0, 1)
    ).sum(axis=1)
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _with_upper_bound(hosts: DataFrame, confidence: float) -> DataFrame:
    ship_library(hosts.sparkSession)

    @arrow_udf("double")
    def upper_bound(means: pa.Array, strengths: pa.Array) -> pa.Array:
        mean = np.clip(means.to_numpy(), 1e-9, 1 - 1e-9)
        strength = strengths.to_numpy()
        chunks = np.array_split(
            np.stack([mean, 1 - mean]) * strength, len(mean) // 1000 + 1, axis=1
        )
        return pa.array(
            np.concatenate([beta_quantile(*chunk, confidence) for chunk in chunks])
        )

    return hosts.withColumn("bound", upper_bound("belief.mean", "belief.strength"))


def classify_urls(
    pages: DataFrame,
    model: ReputationModel,
    rules: Sequence[Rule] = (),
    min_good_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Classify every row of ``pages`` as allowed or blocked, including duplicates and rows with a null id.

    The output columns are ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``good_share``,
    ``good_share_bound`` and ``basis`` (the level they were estimated at). Among matching ``rules``, the longest host
    plus path wins, with ties going to the first listed. If none matches, ``rule`` is null and the page is blocked when
    the bound is below ``min_good_share``. A URL that is null or lacks ``://`` gets an empty host and path and is
    treated as an unknown host. URLs may be of any length, other columns are ignored, and empty input returns no rows.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError(
            f"confidence must be at least 0.5 and below 1, not {confidence}"
        )
    urls = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_url_path(col("url")).alias("path"),
    )
    urls = urls.withColumn("hostname", _normalize_hostname(col("host")))
    with WorkingTables() as scratch:
        hosts = model.of_hosts(scratch.store(urls.select("hostname").distinct()))
        host_scores = materialize(_with_upper_bound(hosts, confidence))

    rule_match = _longest_matching_rule(rules)
    bound = col("bound")
    return skew_join(urls, host_scores, ["hostname"]).select(
        "page_id",
        "host",
        "path",
        rule_match["rule"].alias("rule"),
        coalesce(
            rule_match["verdict"],
            when(bound < min_good_share, "block").otherwise("allow"),
        ).alias("verdict"),
        col("belief.mean").alias("good_share"),
        bound.alias("good_share_bound"),
        "belief.basis",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        matches = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            matches,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def get_labelled_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return outcomes for pages whose path ends in the id of a labelled document, such as ``/en/4033.html``.

    A page is good if none of the document's labels marks it as low quality or toxic. Inconclusive labels are ignored.
    """
    doc_id = regexp_extract(
        extract_url_path(col("url")), r"/([0-9]{1,18})(\.[a-z]+)?/?\z", 1
    ).try_cast("bigint")
    labels_by_doc = labels.filter("quality IS NOT NULL OR toxic = 1").groupBy("doc_id")
    outcomes = labels_by_doc.agg(
        expr("every(quality <=> 1 AND NOT toxic <=> 1) AS good")
    )
    return skew_join(
        pages.select("url", doc_id.alias("doc_id")).dropna(), outcomes, ["doc_id"]
    ).select("url", "good")


def url_verdicts(
    spark: SparkSession, data_dir: str, min_good_share: float = 0.5
) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the crawl rules, falling back to host reputation."""
    pages = read_corpus(spark, data_dir, "pages")
    model = fit_reputation(
        get_labelled_outcomes(pages, read_corpus(spark, data_dir, "labels"))
    )
    return classify_urls(pages, model, CRAWL_RULES, min_good_share)
