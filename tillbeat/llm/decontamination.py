"""Detect benchmark contamination in a corpus, including copies with different numbers, names or units.

Items and documents are normalized to templates, whose token windows are joined by hash. A size-bounded Bloom filter
removes nearly all corpus windows before the join. Windows that match at the same offset form an alignment, whose slot
values must be consistent: a value repeated in the item must map to a repeated value in the document, and distinct
names must stay distinct. This separates a reparameterised question from a different question with the same wording.
For an inconsistent alignment, only verbatim windows count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tillbeat.llm.bloom import BloomFilter
from tillbeat.llm.corpus import DOC_KEY_TYPE, select_key_and_text, read_corpus
from tillbeat.llm.dropping import exclude_documents
from tillbeat.llm.tasks import Batches, map_batches, slice_batches
from tillbeat.llm.templates import NAME, NUMBER, UNIT, Template, build_templates
from tillbeat.operators.skew import skew_join
from tillbeat.sources.scratch import WorkingTables, materialize

# The corpus has far more windows than the benchmark, so the Bloom filter needs a very low false positive rate.
FILTER_BITS_PER_WINDOW = 256

_WINDOW_SCHEMA = f"""
    identity {DOC_KEY_TYPE}, hash bigint, masks_names boolean, position bigint, first_word bigint, end_word bigint,
    text_words bigint, kinds array<tinyint>, values array<bigint>
"""


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds. An item has leaked if matching windows cover ``min_words`` or ``min_share`` of its words.

    A window has ``window`` tokens, at least ``min_literals`` of which are not placeholders. A shorter item forms a
    single window. Items under ``min_item_tokens`` are skipped as indistinguishable from ordinary text. An alignment is
    consistent if at most ``max_conflict_share`` of its slots conflict, which allows for numbers repeating by chance.
    """

    window: int = 8
    min_literals: int = 3
    min_item_tokens: int = 5
    min_words: int = 13
    min_share: float = 0.7
    max_conflict_share: float = 0.2


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that has leaked into it.

    The output has ``doc_id``, ``item_id``, the item's total, matched and verbatim word counts (``item_words``,
    ``matched_words``, ``verbatim_words``), the number of ``changed_slots`` and a ``reparameterised`` flag. Null and
    empty texts on either side never match. Null ids are preserved, and duplicate rows in either table are reported
    once. Texts are never truncated, extra columns are ignored, and the result is empty if either input is empty.
    """
    return _compute_leaks(docs, benchmark, rule).select(
        "identity.doc_id",
        col("item.doc_id").alias("item_id"),
        "item_words",
        "matched_words",
        "verbatim_words",
        "changed_slots",
        expr("verbatim_words < matched_words AS reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged. Each row is evaluated on its own text."""
    return exclude_documents(docs, _compute_leaks(docs, benchmark, rule))


def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    items = select_key_and_text(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    all_widths = range(min(rule.min_item_tokens, rule.window), rule.window + 1)
    with WorkingTables() as scratch:
        item_windows = scratch.store(
            _extract_windows(
                items, all_widths, rule, partial(_is_item_window, rule.window)
            )
        )
        widths = sorted(
            width
            for (width,) in item_windows.select(size("kinds")).distinct().collect()
        )
        bloom = BloomFilter.of(item_windows, col("hash"), FILTER_BITS_PER_WINDOW)
        doc_windows = _extract_windows(
            select_key_and_text(docs),
            widths,
            rule,
            lambda hashes, *_: bloom.admits(hashes),
        )
        doc_windows = scratch.store(
            doc_windows.select("identity", "hash", "masks_names", "position", "values")
        )
        renames = {
            "identity": "item",
            "position": "item_position",
            "text_words": "item_words",
            "values": "item_values",
        }
        matches = skew_join(
            doc_windows,
            item_windows.withColumnsRenamed(renames),
            ["hash", "masks_names"],
        )
        return materialize(
            _compute_coverage(_aggregate_alignments(matches, rule), rule)
        )


def _extract_windows(
    df: DataFrame,
    widths: Sequence[int],
    rule: MatchRule,
    predicate: Callable[..., np.ndarray],
) -> DataFrame:
    """Extract template windows of the given widths that satisfy ``predicate(hashes, template, width, starts)``."""

    def build_batch(
        batch: pa.RecordBatch, template: Template, width: int
    ) -> pa.RecordBatch:
        starts, hashes = template.windows(width, rule.min_literals)
        mask = predicate(hashes, template, width, starts)
        starts, hashes = starts[mask], hashes[mask]
        row_indices = template.owner[starts]
        token_indices = (starts[:, None] + np.arange(width)).ravel()
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
        return pa.record_batch(
            {
                "identity": batch["identity"].take(row_indices),
                "hash": hashes.view(np.int64),
                "masks_names": np.full(len(starts), template.masks_names),
                "position": starts - np.searchsorted(template.owner, row_indices),
                "first_word": template.first_word[starts],
                "end_word": template.end_word[starts + width - 1],
                "text_words": template.text_words[row_indices],
                "kinds": pa.ListArray.from_arrays(
                    offsets, template.kind[token_indices]
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, template.value[token_indices].view(np.int64)
                ),
            }
        )

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            yield from (
                build_batch(batch, template, width)
                for template in build_templates(batch["text"])
                for width in widths
            )

    return map_batches(df, process_batches, _WINDOW_SCHEMA)


def _is_item_window(
    full_width: int, _: np.ndarray, template: Template, width: int, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that are full width or cover an entire item."""
    return (width == full_width) | (
        np.bincount(template.owner)[template.owner[starts]] == width
    )


def _aggregate_alignments(matches: DataFrame, rule: MatchRule) -> DataFrame:
    """Compute the ``matched`` and ``verbatim`` item word positions and the ``changed`` slot count per alignment.

    An alignment has at most one window per item token, so the collected arrays are bounded by the item's length.
    """

    def build_slot(kind: Column, index: Column) -> Column:
        values = col("item_values")[index].alias("asked"), col("values")[index].alias(
            "given"
        )
        return struct(
            (col("item_position") + index).alias("place"), kind.alias("kind"), *values
        )

    def get_word_positions(windows: Column) -> Column:
        return _union_arrays(
            transform(
                windows, lambda window: sequence(window.first_word, window.end_word - 1)
            )
        )

    def count_distinct(slots: Column, *fields: str) -> Column:
        slot_values = transform(
            slots, lambda slot: struct(slot.kind, *(slot[name] for name in fields))
        )
        return size(array_distinct(slot_values))

    window = struct(
        "first_word",
        "end_word",
        (col("values") == col("item_values")).alias("verbatim"),
        F.filter(
            transform("kinds", build_slot),
            lambda slot: slot.kind.isin(NUMBER, NAME, UNIT),
        ).alias("slots"),
    )
    offset = col("position") - col("item_position")
    grouped = matches.groupBy("identity", "item", "item_words", "masks_names", offset)
    alignments = grouped.agg(collect_set(window).alias("windows")).withColumn(
        "slots", _union_arrays(col("windows.slots"))
    )

    slots = col("slots")
    name_slots = F.filter("slots", lambda slot: slot.kind == NAME)
    value_conflicts = count_distinct(slots, "asked", "given") - count_distinct(
        slots, "asked"
    )
    name_collisions = count_distinct(name_slots, "asked", "given") - count_distinct(
        name_slots, "given"
    )
    is_consistent = value_conflicts + name_collisions <= rule.max_conflict_share * size(
        slots
    )
    verbatim_windows = F.filter("windows", lambda window: window.verbatim)
    changed_slots = F.filter(slots, lambda slot: slot.asked != slot.given)
    return alignments.select(
        "identity",
        "item",
        "item_words",
        get_word_positions(
            when(is_consistent, col("windows")).otherwise(verbatim_windows)
        ).alias("matched"),
        get_word_positions(verbatim_windows).alias("verbatim"),
        when(is_consistent, size(changed_slots)).otherwise(0).alias("changed"),
    )


def _compute_coverage(alignments: DataFrame, rule: MatchRule) -> DataFrame:
    """Aggregate coverage per document and item, keeping the pairs that meet the match threshold.

    A pair can have several alignments, since every inserted or deleted word starts a new one.
    """
    coverage = alignments.groupBy("identity", "item", "item_words").agg(
        size(_union_arrays(collect_set("matched")))
        .cast("bigint")
        .alias("matched_words"),
        size(_union_arrays(collect_set("verbatim")))
        .cast("bigint")
        .alias("verbatim_words"),
        F.max("changed").cast("bigint").alias("changed_slots"),
    )
    threshold = least(lit(rule.min_words), rule.min_share * col("item_words"))
    leaks = coverage.filter(col("matched_words") >= threshold)
    # A slot at the boundary of a verbatim copy can extend into the surrounding text; don't count that as a change.
    return leaks.withColumn(
        "changed_slots", expr("if(verbatim_words < matched_words, changed_slots, 0)")
    )


def _union_arrays(arrays: Column) -> Column:
    return array_distinct(flatten(arrays))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return find_leaks(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
