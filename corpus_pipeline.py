"""Pipeline from raw documents to training sequences: quality filtering, near-deduplication, decontamination, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The three filters return
retained rows unchanged. Null and empty texts fail the quality rules; deduplication keeps one copy of duplicate rows;
null ids, long texts and extra columns pass through; and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbeat.llm.corpus import read_corpus
from tillbeat.llm.decontamination import drop_contaminated
from tillbeat.llm.near_duplicates import deduplicate_documents
from tillbeat.llm.packing import (
    build_balanced_schedule,
    pack_sequences,
    build_piece_report,
)
from tillbeat.llm.quality import filter_by_quality, train_model_from_corpus
from tillbeat.sources.scratch import WorkingTables


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the fixed quality rules and a model trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality(docs, train_model_from_corpus(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group, using five-word shingles and a minimum similarity of 0.8."""
    return deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece with its sequence position and training step."""
    sequences = pack_sequences(docs)
    return build_piece_report(sequences, build_balanced_schedule(sequences))


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    with WorkingTables() as working_tables:
        for _, stage in STAGES:
            previous_docs, docs = docs, working_tables.store(
                stage(spark, docs, sf_dir), bulky=True
            )
            working_tables.discard(previous_docs)
        return working_tables.keep(docs)
