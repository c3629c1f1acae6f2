"""Deduplication and change detection for records that are redelivered with corrections.

A version is a struct compared field by field, with nulls lowest; the greatest version is the current one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct


def current_versions(df: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """Return one row per key with its latest ``version``, using partial aggregation before the shuffle."""
    return df.groupBy(key).agg(F.max(struct(*precedence)).alias("version"))


def compute_version_deltas(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Compute the deltas for ``incoming``, which must have at most one version per key.

    A version newer than all ``existing`` ones emits its fields with a ``change`` of 1, and retracts the
    version it supersedes, if any, with -1. Stale and duplicate versions emit nothing.
    """
    latest_existing = existing.groupBy(key).agg(F.max("version").alias("replaced"))
    insertion = struct("version", lit(1).alias("change"))
    retraction = struct(col("replaced").alias("version"), lit(-1).alias("change"))
    return (
        incoming.join(latest_existing, key, "left")
        .filter("replaced IS NULL OR version > replaced")
        .select(inline(array(insertion, retraction)))
        .filter(isnotnull("version"))
        .select("version.*", "change")
    )
