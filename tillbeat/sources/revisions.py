"""Merge-on-read tables, where an upsert appends newer rows for a key instead of rewriting existing data.

Stored rows carry the ``_revision`` of the write that added them. A key's current rows are those of its highest
revision, unless that revision is a single tombstone row marked ``_removed``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

REVISION = "_revision"
REMOVED = "_removed"


def resolve_revisions(
    base_df: DataFrame, updates: DataFrame | None, key: str
) -> DataFrame:
    """Return the current rows, given ``base_df`` with one revision per key and all ``updates`` appended since.

    Most of the table is in ``base_df``, which is only anti-joined to the changed keys and isn't shuffled if they are few.
    """
    if updates is not None:
        latest_df = updates.groupBy(key).agg(F.max(REVISION).alias(REVISION))
        base_df = base_df.join(latest_df, key, "left_anti").unionByName(
            updates.join(latest_df, [key, REVISION], "left_semi")
        )
    return base_df.filter(isnull(REMOVED))
