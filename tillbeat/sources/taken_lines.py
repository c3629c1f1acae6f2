"""Track which archived lines a store has ingested, so that late lines are processed and duplicates are skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillbeat.operators.membership import (
    IDS_PER_BITMAP_WORD,
    subtract_bitmaps,
    build_bitmap,
    filter_in_bitmap,
)
from tillbeat.operators.merging import lookup_by_key
from tillbeat.sources.layouts import LONG, build_schema
from tillbeat.sources.store import Store, Table, by_id


def claim_new_lines(store: Store, source: str, lines: DataFrame) -> DataFrame:
    """Return the source's ``lines`` not yet ingested, regardless of id order; the next commit marks them as ingested.

    Ingested ids are stored as a bitmap. Lines above the high watermark are new and need no lookup, so the text of an
    archive's earlier lines is read only as far back as the first late line.
    """
    ingested_table = Table(
        f"taken_{source}", build_schema(word=LONG, bits=LONG), by_id("word")
    )
    incoming_ids = build_bitmap(lines, "line_id")
    new_ids = store.append(
        ingested_table,
        subtract_bitmaps(
            incoming_ids, lookup_by_key(store, ingested_table, incoming_ids, "word")
        ),
    )
    min_word, max_word = new_ids.agg(F.min("word"), F.max("word")).first()
    if min_word is None:
        return lines.limit(0)

    high_watermark = store.marks.get(ingested_table.name, min_word - 1)
    store.marks[ingested_table.name] = max(high_watermark, max_word)
    candidates = lines.filter(col("line_id") >= min_word * IDS_PER_BITMAP_WORD)
    if min_word > high_watermark:
        return candidates
    is_above_watermark = col("line_id") > (high_watermark + 1) * IDS_PER_BITMAP_WORD - 1
    return candidates.filter(is_above_watermark).union(
        filter_in_bitmap(candidates.filter(~is_above_watermark), "line_id", new_ids)
    )


def is_above_high_watermark(store: Store, lines: DataFrame) -> Column:
    """Return a predicate for lines above an ordered log's current high watermark, and advance it to cover ``lines``."""
    high_watermark = store.marks.get("last_line_id")
    is_above_watermark = (
        lit(True) if high_watermark is None else col("line_id") > high_watermark
    )
    (store.marks["last_line_id"],) = (
        lines.filter(is_above_watermark)
        .agg(coalesce(F.max("line_id"), lit(high_watermark)))
        .first()
    )
    return is_above_watermark
