"""Corpus table schemas and shared helpers for reading, keying and sampling their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tillbeat.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SAMPLE_HASH_RANGE = 1 << 52


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_path(data_dir, name), recursiveFileLookup=True
    )


def sanitize_text(column: str | Column = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def build_doc_key(docs: DataFrame) -> Column:
    """Build a compact join key that distinguishes documents even with null or reused ids. Duplicate rows share it."""
    return struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the document key (``identity``) and sanitized ``text``."""
    return docs.select(
        build_doc_key(docs).alias("identity"), sanitize_text().alias("text")
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, taking those with the lowest hash of ``key``.

    The sample is independent of partitioning. A pre-filter reduces the input to a small multiple of
    ``max_rows``, so the final limit doesn't receive ``max_rows`` rows from every task.
    """
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (1.5 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(key_hash, xxhash64(*df.columns))
        .limit(max_rows)
    )
