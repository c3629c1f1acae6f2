"""Change detection over an ordered sequence of states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, lit, struct

from tillbeat.operators.ordered import Bands


def filter_state_changes(
    initial_states: DataFrame,
    updates: DataFrame,
    bands: Bands,
    state_cols: Sequence[str],
) -> DataFrame:
    """Return the ``initial_states`` and those ``updates`` whose ``state_cols`` differ from the previous row.

    ``bands`` defines the keys and sort order. ``initial_states`` has at most one row per key, which sorts
    before all its updates; ``is_start`` flags these rows. ``before`` is the previous state as a struct,
    null for a key's first row. Columns missing from one input are null in its rows.
    """
    combined = initial_states.withColumn("is_start", lit(True)).unionByName(
        updates.withColumn("is_start", lit(False)), allowMissingColumns=True
    )
    with_previous = bands.along(
        combined.withColumn("_state", struct(*state_cols)),
        previous={"before": "_state"},
    )
    return with_previous.filter(~equal_null("_state", "before")).drop("_state")
