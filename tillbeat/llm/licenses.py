"""Detect license notices anywhere in a document, using only DataFrame functions.

A notice is a tiny part of its document, so whole-text similarity is not useful. Documents are therefore split into
overlapping windows of word shingles, and templates into chunks of the same length. MinHash LSH on the windows
retrieves candidate templates with a similar chunk. Candidates are then verified by exact containment: the fraction
of the template's shingles found within one span of the document.

Two optimizations leave the results unchanged. Shingles that occur in no template are dropped, which can only raise a
window's similarity to a chunk and empties nearly all windows. Bands are computed once per distinct window content.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    lit,
    lower,
    map_from_arrays,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbeat.llm.corpus import select_key_and_text, read_corpus
from tillbeat.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tillbeat.operators.skew import skew_join
from tillbeat.sources.scratch import WorkingTables, materialize

SHINGLE_WORDS = 3
WINDOW = 8
STRIDE = WINDOW // 2
MAX_BAND_ROWS = 4

# Up to this total template size, the shingles take a few tens of megabytes and are broadcast; above it, shuffled.
MAX_BROADCAST_CHARS = 5_000_000


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings. A template matches where a document contains at least ``min_percent`` of its shingles.

    If word substitutions, insertions or deletions reduce a notice to that threshold, LSH with this many ``bands``
    misses it with a probability of at most ``miss_probability``.
    """

    min_percent: int = 80
    bands: int = 128
    miss_probability: float = 1e-6

    def worst_similarity(self, num_shingles: int) -> float:
        """Return a lower bound on the similarity of the closest chunk-window pair for a matching template.

        Each edit removes at least two shingles, which bounds the number of edits and guarantees a long intact run.
        At least one window has a large overlap with that run, and at least one chunk contains the same overlap.
        """
        min_matched = math.ceil(num_shingles * self.min_percent / 100)
        run_length = math.ceil(
            min_matched / ((num_shingles - min_matched) // (SHINGLE_WORDS - 1) + 1)
        )
        overlap = min(run_length, WINDOW, math.ceil((run_length + WINDOW - STRIDE) / 2))
        return overlap / (WINDOW + min(num_shingles, WINDOW) - overlap)

    def band_rows(self, num_shingles: int) -> int:
        """Return the most MinHash values per band that satisfy ``miss_probability``, to minimize false positives."""
        similarity = self.worst_similarity(num_shingles)
        for rows_per_band in range(MAX_BAND_ROWS, 0, -1):
            if (1 - similarity**rows_per_band) ** self.bands <= self.miss_probability:
                return rows_per_band
        raise ValueError(
            f"{self.bands} bands are too few for a template of {num_shingles} shingles"
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per document and detected license.

    The columns are ``doc_id``, ``license``, ``category``, the ``containment`` of the best-matching template, and the
    zero-based ``first_word`` and ``last_word`` of that match. Words are case-insensitive runs of letters and digits.
    When licenses in the same family match the same passage, only the highest-scoring one is reported, including
    ties. Null and empty texts have no matches. Null ids are preserved, and duplicate rows are reported once. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    with WorkingTables() as scratch:
        catalog = scratch.store(
            _build_template_catalog(docs.sparkSession, templates, settings)
        )
        vocabulary = catalog.select(explode("shingles").alias("shingle")).distinct()
        if sum(len(template.text) for template in templates) <= MAX_BROADCAST_CHARS:
            vocabulary = broadcast(vocabulary)
        doc_shingles = scratch.store(
            _explode_shingles(select_key_and_text(docs)).join(
                vocabulary, "shingle", "left_semi"
            )
        )

        candidates = scratch.store(
            _find_candidates(doc_shingles, catalog, settings, scratch)
        )
        return materialize(
            _select_best_matches(
                _verify_candidates(candidates, doc_shingles, catalog, settings)
            )
        )


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per shingle, replacing it with the ``position`` and ``shingle`` hash."""
    keys = [name for name in df.columns if name != "text"]
    tokenized = df.select(
        *keys, array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "").alias("words")
    )
    num_shingles = greatest(size("words") - (SHINGLE_WORDS - 1), lit(0))
    ngrams = arrays_zip(
        *(F.slice("words", 1 + offset, num_shingles) for offset in range(SHINGLE_WORDS))
    )
    exploded = tokenized.select(*keys, posexplode(ngrams).alias("position", "run"))
    return exploded.select(*keys, "position", xxhash64("run").alias("shingle"))


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    """Return the indexed templates with their ordered ``shingles``, distinct count (``size``) and ``band_rows``."""
    templates_json = lit(json.dumps([template._asdict() for template in templates]))
    parsed = from_json(
        templates_json,
        "array<struct<license: string, family: string, category: string, text: string>>",
    )
    indexed = spark.range(1, numPartitions=1).select(
        posexplode(parsed).alias("template", "entry")
    )
    by_template = _explode_shingles(indexed.select("template", "entry.*")).groupBy(
        "template", "license", "family", "category"
    )
    by_position = sort_array(collect_list(struct("position", "shingle")))
    catalog = by_template.agg(by_position["shingle"].alias("shingles"))

    length_counts = dict(catalog.groupBy(size("shingles")).count().collect())
    if not templates or sum(length_counts.values()) < len(templates):
        raise ValueError(
            f"there must be templates, and each needs at least {SHINGLE_WORDS} words"
        )
    band_rows_by_length = map_from_arrays(
        lit(list(length_counts)),
        lit([settings.band_rows(length) for length in length_counts]),
    )
    return catalog.withColumns(
        {
            "size": size(array_distinct("shingles")),
            "band_rows": band_rows_by_length[size("shingles")],
        }
    )


def _overlapping_windows(stride: Column | int) -> Column:
    """Explode to the indices of the two sliding windows of length ``2 * stride`` that contain ``position``."""
    last_window = floor(col("position") / stride)
    return explode(array(last_window - 1, last_window))


def _with_bands(sets: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return one row per ``members`` set and LSH band, where ``band`` is a hash of ``band_rows`` MinHash values."""

    def compute_minhash(band_row: int) -> Column:
        permuted = transform(
            "members", lambda member: xxhash64(member, "number", lit(band_row))
        )
        return when(col("band_rows") > band_row, array_min(permuted))

    exploded = sets.withColumn("number", explode(sequence(lit(1), lit(settings.bands))))
    return exploded.withColumn(
        "band", xxhash64(*map(compute_minhash, range(MAX_BAND_ROWS)))
    )


def _find_candidates(
    doc_shingles: DataFrame,
    catalog: DataFrame,
    settings: ScanSettings,
    scratch: WorkingTables,
) -> DataFrame:
    """Return the (``identity``, ``template``) pairs where a window and a template chunk collide in an LSH band."""
    by_window = doc_shingles.withColumn("window", _overlapping_windows(STRIDE)).groupBy(
        "identity", "window"
    )
    windows = by_window.agg(sort_array(collect_set("shingle")).alias("members"))
    windows = scratch.store(
        windows.select("identity", "members", xxhash64("members").alias("content"))
    )
    band_sizes = sorted(
        band_size for (band_size,) in catalog.select("band_rows").distinct().collect()
    )
    distinct_windows = (
        windows.select("content", "members")
        .distinct()
        .withColumn("band_rows", explode(lit(band_sizes)))
    )

    starts = sequence(lit(1), greatest(size("shingles") - (WINDOW - 1), lit(1)))
    slices = transform(starts, lambda start: F.slice("shingles", start, WINDOW))
    chunks = catalog.withColumn("members", explode(slices))
    template_bands = _with_bands(chunks, settings).select("band", "template").distinct()

    window_bands = _with_bands(distinct_windows, settings).select("band", "content")
    collisions = scratch.store(
        window_bands.join(template_bands, "band")
        .select("content", "template")
        .distinct()
    )
    return (
        skew_join(windows.drop("members"), collisions, ["content"])
        .select("identity", "template")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame,
    doc_shingles: DataFrame,
    catalog: DataFrame,
    settings: ScanSettings,
) -> DataFrame:
    """Return each candidate's best-matching span, if it meets the containment threshold.

    Spans are sized so that any notice up to twice the template's length fits within one of them.
    """
    group_cols = ["identity", "template", "license", "family", "category", "size"]
    expected_shingles = skew_join(candidates, catalog, ["template"]).select(
        *group_cols,
        size("shingles").alias("length"),
        explode(array_distinct("shingles")).alias("shingle"),
    )
    matched_shingles = doc_shingles.join(
        expected_shingles, ["identity", "shingle"]
    ).withColumn("stretch", _overlapping_windows(2 * col("length")))
    spans = matched_shingles.groupBy(*group_cols, "stretch").agg(
        size(collect_set("shingle")).alias("found"),
        F.min("position").alias("first_word"),
        (F.max("position") + (SHINGLE_WORDS - 1)).alias("last_word"),
    )
    matching_spans = spans.filter(
        100 * col("found") >= settings.min_percent * col("size")
    )
    best_span = max_by(
        struct("found", "first_word", "last_word"), struct("found", -col("stretch"))
    )
    return (
        matching_spans.groupBy(*group_cols)
        .agg(best_span.alias("best"))
        .select(*group_cols, "best.*")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Drop matches outranked by another in the same document. A document has at most one match per template."""

    def outranks(other: Column, match: Column) -> Column:
        overlaps = (other.first_word <= match.last_word) & (
            match.first_word <= other.last_word
        )
        scores_higher = other.evidence > match.evidence
        wins_tiebreak = (other.evidence == match.evidence) & (
            other.template < match.template
        )
        return when(
            other.license == match.license, scores_higher | wins_tiebreak
        ).otherwise((other.family == match.family) & overlaps & scores_higher)

    # Score as matched minus missing shingles, so that neither a long template nor a subset of it wins unfairly.
    scored = matches.withColumns(
        {
            "evidence": 2 * col("found") - col("size"),
            "containment": expr("found / size"),
        }
    )
    matches_by_doc = scored.groupBy("identity").agg(
        collect_list(struct(*scored.columns[1:])).alias("matches")
    )
    best_matches = F.filter(
        "matches",
        lambda match: ~exists("matches", lambda other: outranks(other, match)),
    )
    return matches_by_doc.select("identity.doc_id", inline(best_matches)).select(
        "doc_id", "license", "category", "containment", "first_word", "last_word"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices and mentions found in the documents, with their category and containment."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))
