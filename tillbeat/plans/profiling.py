"""Column profiling to detect missing values, skewed keys and oversized strings before they affect a report."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructField

from tillbeat.sources.layouts import BOOLEAN, DOUBLE, FLOAT, INT, LONG, STRING
from tillbeat.sources.tables import LOADED_SCHEMAS, read_table

# All columns are unpivoted into three typed fields, so numbers are compared by value and never cast to strings.
_VALUE_FIELD_TYPES = {"whole": LONG, "real": DOUBLE, "text": STRING}
_VALUE_FIELD_BY_TYPE = {
    BOOLEAN: "whole",
    INT: "whole",
    LONG: "whole",
    FLOAT: "real",
    DOUBLE: "real",
}


def _to_value_struct(position: int, column: StructField) -> Column:
    value_field = _VALUE_FIELD_BY_TYPE.get(column.dataType, "text")
    values = dict.fromkeys(_VALUE_FIELD_TYPES, lit(None)) | {
        value_field: col(column.name)
    }
    fields = (
        value.cast(_VALUE_FIELD_TYPES[name]).alias(name)
        for name, value in values.items()
    )
    return struct(lit(position).alias("position"), *fields)


def profile(df: DataFrame) -> DataFrame:
    """Compute one row of exact statistics per column in a single scan, even for an empty table.

    ``top_count`` is the number of rows with the most frequent non-null value. For string columns, ``blank_count``
    counts the values that are empty or only spaces and ``max_length`` is in code points. Counts are partially
    aggregated before the shuffle, so a skewed value costs no more than any other.
    """
    unpivoted = df.select(
        inline(array(*[_to_value_struct(*entry) for entry in enumerate(df.schema)]))
    )
    positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    zero_counts = positions.selectExpr("int(id) AS position", "0 AS count")
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )

    def count_when(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    is_null = reduce(
        lambda acc, name: acc & isnull(name), _VALUE_FIELD_TYPES, lit(True)
    )
    is_string = lit([column.dataType == STRING for column in df.schema])[
        col("position")
    ]
    column_stats = value_counts.groupBy("position").agg(
        lit(df.columns)[col("position")].alias("column_name"),
        F.sum("count").alias("row_count"),
        F.sum(count_when(is_null)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(count_when(~is_null)).alias("top_count"),
        when(is_string, F.sum(count_when(trim("text") == ""))).alias("blank_count"),
        when(is_string, F.max(length("text"))).alias("max_length"),
    )
    return column_stats.drop("position")


def profile_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the loaded tables: null, distinct, top-value and blank counts, and maximum length."""
    profiles = {
        name: profile(read_table(spark, data_dir, name)) for name in LOADED_SCHEMAS
    }
    return reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("table_name"), "*")
            for name, df in profiles.items()
        ),
    )
