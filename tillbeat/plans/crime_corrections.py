"""Measure how late-arriving reports and corrections change published crime counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lead,
    struct,
)

from tillbeat.functions.dates import month_index, month_index_key, parse_timestamp_date
from tillbeat.operators.filtering import with_non_null_column
from tillbeat.operators.skew import Crowding
from tillbeat.sources.tables import read_table

# A report's most recently updated row is current; the remaining columns break ties, in this order.
PRECEDENCE = ("updated_on", "crime_date", "primary_type")


def compute_restatements(crimes: DataFrame) -> DataFrame:
    """Compute, per month and type, the count at month end, later additions and removals, and the current count.

    Each report counts once, using the version in effect at the time, and only if its date is valid. Versions
    are first deduplicated to the latest per update month, so a report's window has at most one row per month.
    """
    window = Window.partitionBy("crime_id").orderBy("recorded")
    versions = (
        Crowding.measure(crimes, ["crime_id"])
        .gathered(crimes, ["crime_id"])
        .groupBy("crime_id", month_index("updated_on").alias("recorded"))
        .agg(F.max(struct(*PRECEDENCE)).alias("version"))
        .select(
            "crime_id",
            "version.*",
            "recorded",
            lead("recorded").over(window).alias("replaced"),
        )
    )
    month = col("month")
    is_current = isnull("replaced")
    was_current_at_close = (col("recorded") <= month) & (
        is_current | (col("replaced") > month)
    )
    counted_at_close = col("at_close")
    counted_now = col("now")
    return (
        with_non_null_column(versions, "crime_day", parse_timestamp_date("crime_date"))
        .withColumn("month", month_index("crime_day"))
        .groupBy("crime_id", "month", "primary_type")
        .agg(
            bool_or(was_current_at_close).alias("at_close"),
            bool_or(is_current).alias("now"),
        )
        .filter(counted_at_close | counted_now)
        .groupBy(
            month_index_key("month").alias("month_key"),
            col("primary_type").alias("crime_type"),
        )
        .agg(
            count_if(counted_at_close).alias("count_at_close"),
            count_if(counted_now & ~counted_at_close).alias("added_since"),
            count_if(counted_at_close & ~counted_now).alias("removed_since"),
            count_if(counted_now).alias("current_count"),
        )
    )


def count_type_transitions(crimes: DataFrame) -> DataFrame:
    """Count reports by initial and current type, with each pair's share of all reports of that initial type."""
    version = struct(*PRECEDENCE)
    transitions = (
        crimes.groupBy("crime_id")
        .agg(
            F.min(version)["primary_type"].alias("first_type"),
            F.max(version)["primary_type"].alias("current_type"),
        )
        .groupBy("first_type", "current_type")
        .agg(count("*").alias("report_count"))
    )
    first_type_totals = transitions.groupBy(col("first_type").alias("began_as")).agg(
        F.sum("report_count").alias("began")
    )
    share = (col("report_count") / col("began")).alias("first_type_share")
    return transitions.join(
        first_type_totals, equal_null("first_type", "began_as")
    ).select(*transitions.columns, share)


def monthly_crime_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late arrivals and corrections have changed each month's crime counts since month end."""
    return compute_restatements(read_table(spark, data_dir, "crimes"))


def crime_type_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how crime types are reclassified and how often the initial type is unchanged."""
    return count_type_transitions(read_table(spark, data_dir, "crimes"))
