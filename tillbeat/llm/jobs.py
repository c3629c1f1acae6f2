"""Job entry points for the corpus operators, and a registry of their queries by name.

Each job reads a directory of tables and writes to a new output directory. Jobs that produce documents write a
``documents`` table, so they can be chained. Labelled documents and benchmark items can come from a separate directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbeat.llm import (
    decontamination,
    html_extraction,
    licenses,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_files,
    url_reputation,
    warc,
)
from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.shared_files import manifest_path
from tillbeat.sources.scratch import LARGE_ROW_WRITE_OPTIONS
from tillbeat.sources.tables import table_path


def _write_and_read_back(
    df: DataFrame, output_dir: str, table_name: str = "documents"
) -> DataFrame:
    path = table_path(output_dir, table_name)
    df.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.parquet(path)


def run_extraction(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Extract each page's main text as a document, using the page id as ``doc_id`` and the host as ``source``."""
    texts = html_extraction.main_texts(spark, data_dir).withColumn(
        "source", url_reputation.extract_host(col("url"))
    )
    return _write_and_read_back(
        texts.selectExpr("page_id AS doc_id", "text", "source", "n_chars"), output_dir
    )


def run_quality_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    labels_dir: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter documents using the quality rules and a model trained on labelled documents."""
    model = quality.train_model_from_corpus(spark, labels_dir or data_dir)
    return _write_and_read_back(
        quality.filter_by_quality(
            read_corpus(spark, data_dir, "documents"), model, min_score
        ),
        output_dir,
    )


def run_deduplication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    shingle_words: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    docs = read_corpus(spark, data_dir, "documents")
    similarity = near_duplicates.Similarity(shingle_words, min_percent)
    return _write_and_read_back(
        near_duplicates.deduplicate_documents(docs, similarity), output_dir
    )


def run_decontamination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    benchmark_dir: str | None = None,
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = read_corpus(spark, data_dir, "documents")
    items = read_corpus(spark, benchmark_dir or data_dir, "benchmark")
    return _write_and_read_back(
        decontamination.drop_contaminated(docs, items), output_dir
    )


def run_packing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack the documents into sequences and write the ``sequences`` and ``schedule`` tables."""
    sequences = packing.pack_sequences(
        read_corpus(spark, data_dir, "documents"), tokenizer_path=tokenizer_path
    )
    return _write_and_read_back(
        packing.build_balanced_schedule(
            _write_and_read_back(sequences, output_dir, "sequences")
        ),
        output_dir,
        "schedule",
    )


def run_sharding(
    spark: SparkSession, data_dir: str, output_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Shuffle the documents into equal-length shards and return the row count per shard."""
    sharding.write_shards(
        sharding.assign_shards(read_corpus(spark, data_dir, "documents"), shards, seed),
        output_dir,
    )
    return (
        spark.read.schema("slot bigint, shard int")
        .parquet(output_dir)
        .groupBy("shard")
        .count()
        .orderBy("shard")
    )


def run_token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the documents as flat token files and return their manifest."""
    token_files.write_token_files(
        read_corpus(spark, data_dir, "documents"), output_dir, end_id, tokenizer_path
    )
    return spark.read.parquet(manifest_path(output_dir))


def run_page_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    captured_at: str = warc.WarcSettings.date,
) -> DataFrame:
    """Write the pages as dictionary-compressed WARC files and return their index."""
    warc.write_warc(
        read_corpus(spark, data_dir, "pages"),
        output_dir,
        warc.WarcSettings(date=captured_at),
    )
    return spark.read.parquet(manifest_path(output_dir))


COMMANDS = {
    "extract-text": run_extraction,
    "filter-quality": run_quality_filter,
    "deduplicate": run_deduplication,
    "decontaminate": run_decontamination,
    "pack": run_packing,
    "shard": run_sharding,
    "write-tokens": run_token_export,
    "write-warc": run_page_archive,
}

_QUERIES = (
    url_reputation.url_verdicts,
    warc.archived_pages,
    html_extraction.main_texts,
    quality.quality_verdicts,
    licenses.license_matches,
    near_duplicates.near_duplicate_groups,
    decontamination.benchmark_leaks,
    sharding.shuffled_shards,
    token_files.stored_tokens,
    packing.packed_pieces,
)

QUERIES = {query.__name__: query for query in _QUERIES}
