"""Exclude documents by key without shuffling the entire corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillbeat.llm.bloom import BloomFilter
from tillbeat.llm.corpus import build_doc_key


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose key matches an ``identity`` in the materialized table ``excluded``.

    Other rows are unchanged. ``docs`` is scanned twice so that only Bloom filter hits are shuffled for the anti join.
    """
    excluded = excluded.select("identity")
    doc_key = build_doc_key(docs)
    is_candidate = BloomFilter.of(
        excluded, xxhash64("identity"), bits_per_key=16
    ).admits_column(xxhash64(doc_key))
    false_positives = docs.filter(is_candidate).join(
        excluded, doc_key == excluded["identity"], "left_anti"
    )
    return docs.filter(~is_candidate).union(false_positives)
