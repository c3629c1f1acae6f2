"""Document quality scoring: two heuristic rules, then boosted trees over document-level text statistics.

The statistics are language-independent. The trees have monotonic constraints on low-quality signals, so more symbols,
uppercase words or repetition can never raise a score, however few or noisy the labels are.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tillbeat.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from tillbeat.llm.corpus import (
    bounded_sample,
    select_id_and_text,
    read_corpus,
    sanitize_text,
)
from tillbeat.llm.tasks import map_slices, slice_batches, ship_library
from tillbeat.llm.words import (
    Words,
    strings_to_buffers,
    mix64,
    lengths_to_offsets,
    ngram_hashes,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is (numerator count, denominator count or None, monotonic constraint on the score).
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_symbols", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_upper_words", "n_words", -1),
    ("n_letterless_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
)

_VERDICT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(BASE_COUNTS, pa.int64()),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "score": pa.float64(),
    }
)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the heuristic rules and model features."""
    words = Words.split(texts)
    vocab_bytes, vocab_offsets = strings_to_buffers(words.vocabulary)

    def sum_per_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return words.per_text(np.asarray(vocab_values)[words.ids])

    def count_chars(chars: bytes) -> np.ndarray:
        return sum_per_text(
            np.diff(
                lengths_to_offsets(np.isin(np.arange(256), list(chars))[vocab_bytes])[
                    vocab_offsets
                ]
            )
        )

    text_word_keys = words.owner << 32 | words.ids
    return {
        "n_words": words.per_text(),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": count_chars(SYMBOLS),
        "n_stops": count_chars(b".,;:"),
        "n_digits": count_chars(b"0123456789"),
        "n_exclamations": count_chars(b"!?"),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
        "n_distinct_words": _count_distinct_per_text(words),
        "n_doubled_words": words.per_text(np.diff(text_word_keys, prepend=-1) == 0),
        "n_repeat_words": words.per_text(
            _in_repeated_window(words, mix64(text_word_keys.astype(np.uint64) + 1))
        ),
        **_count_lines(texts),
    }


def _count_distinct_per_text(words: Words) -> np.ndarray:
    sorted_keys = np.sort(words.owner << 32 | words.ids)
    return np.bincount(
        sorted_keys[np.diff(sorted_keys, prepend=-1) != 0] >> 32,
        minlength=words.text_count,
    )


def _in_repeated_window(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of words in n-grams that repeat within their text; ``hashes`` must differ across texts."""
    starts = words.run_starts(REPEAT_WINDOW)
    window_hashes = ngram_hashes(hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(raw_lines.flatten())).to_numpy() > 0
    )
    lines = Words.chosen(
        raw_lines.flatten(),
        pc.list_parent_indices(raw_lines).to_numpy(),
        has_word,
        len(texts),
    )
    return {
        "n_lines": lines.per_text(),
        "n_dup_lines": lines.per_text() - _count_distinct_per_text(lines),
    }


def compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build the feature matrix, with one row per text and one column per entry in ``FEATURES``."""
    return np.column_stack(
        [
            counts[name] / (np.maximum(counts[denom], 1) if denom else 1)
            for name, denom, _ in FEATURES
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train on a hash-based sample of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labels containing nulls are ignored, and conflicting labels count as separate examples. With no labels, every text
    scores 0.5, which meets the default threshold. Only statistics of the sampled documents leave the executors.
    """
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), (col("quality").cast("int") > 0).alias("good")
    ).dropna()
    sampled_labels = bounded_sample(valid_labels.distinct(), "doc_id", max_examples)
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    features_df = map_slices(
        labelled_docs,
        "text",
        _build_training_examples,
        "doc_id bigint, good boolean, features array<double>",
    )
    examples = (
        features_df.distinct()
        .orderBy(xxhash64("doc_id", "good", "features"))
        .limit(max_examples)
        .toArrow()
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_boosted_trees(
        features,
        examples["good"].to_numpy(),
        [direction for *_, direction in FEATURES],
        settings,
    )


def _build_training_examples(rows: pa.RecordBatch) -> pa.RecordBatch:
    features = pa.array(list(compute_features(compute_text_counts(rows["text"]))))
    return pa.record_batch(
        {"doc_id": rows["doc_id"], "good": rows["good"], "features": features}
    )


def _compute_verdicts(
    model: BoostedTrees, min_score: float, texts: pa.Array
) -> dict[str, np.ndarray]:
    counts = compute_text_counts(texts)
    failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    score = model.probability(compute_features(counts))
    verdict = {
        "base_failed": failed,
        "kept": ~failed & (score >= min_score),
        "score": score,
    }
    return {name: counts[name] for name in BASE_COUNTS} | verdict


def score_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Score every row of ``docs``, including duplicates and rows with a null id, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. The output has one row per input row, with ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any 5-gram that occurs more than once in the text;
    - ``base_failed``: fewer than 10 words (including null or empty text), or more than 20% in repeated 5-grams;
    - ``score``, the predicted probability of good quality, and ``kept``: passes both rules and meets ``min_score``.

    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    score_texts = partial(_compute_verdicts, model, min_score)

    def score_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": rows["doc_id"], **score_texts(rows["text"])}, _VERDICT_SCHEMA
        )

    return map_slices(select_id_and_text(docs), "text", score_batch, _VERDICT_SCHEMA)


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``, unchanged and without a shuffle."""
    ship_library(docs.sparkSession)

    @arrow_udf("boolean")
    def passes_quality_checks(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        keep_masks = [
            _compute_verdicts(model, min_score, batch["text"])["kept"]
            for batch in batches
        ]
        return pa.chunked_array(keep_masks, pa.bool_()).combine_chunks()

    return docs.filter(passes_quality_checks(sanitize_text()))


def train_model_from_corpus(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality model on the labelled documents in ``data_dir``."""
    return fit_quality_model(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "labels"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Return each document's statistics, predicted quality score and ``kept`` flag."""
    return score_quality(
        read_corpus(spark, data_dir, "documents"),
        train_model_from_corpus(spark, data_dir),
        min_score,
    )
