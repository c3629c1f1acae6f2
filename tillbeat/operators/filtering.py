"""Filtering on values that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull


def with_non_null_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column and drop the rows where it is null, evaluating the expression once per row.

    After a plain ``withColumn``, Spark inlines the expression into every filter on it, and so would
    parse a date two or three times. Wrapping it in ``explode`` blocks this predicate pushdown.
    """
    return df.withColumn(col_name, explode(array(expr))).filter(isnotnull(col_name))
