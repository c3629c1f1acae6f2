"""Crime report counts by month, type and location type. Every row is counted, including corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, try_divide

from tillbeat.functions.dates import (
    cut_crime_month,
    month_key,
    month_start,
    real_time,
    parse_timestamp_date,
)
from tillbeat.operators.filtering import with_non_null_column
from tillbeat.operators.ranking import top_n_overall, top_n_per_group
from tillbeat.operators.subtotals import compute_subtotals
from tillbeat.sources.tables import read_table

# The location value for crimes in a home; longer values such as RESIDENCE YARD are separate locations.
RESIDENCE = "RESIDENCE"
TOP_TYPES = 3


def filter_by_location(crimes: DataFrame, location: str) -> DataFrame:
    """Return the reports whose location description exactly matches ``location``."""
    return crimes.filter(col("location_description") == location)


def with_crime_type(crimes: DataFrame) -> DataFrame:
    """Rename ``primary_type`` to ``crime_type``."""
    return crimes.withColumnRenamed("primary_type", "crime_type")


def with_valid_crime_day(crimes: DataFrame) -> DataFrame:
    """Return the reports that have a valid timestamp, with ``crime_type`` and ``crime_day`` columns."""
    return with_non_null_column(
        with_crime_type(crimes), "crime_day", parse_timestamp_date("crime_date")
    )


def with_valid_crime_time(crimes: DataFrame) -> DataFrame:
    """Return the reports that have a valid timestamp, with ``crime_type`` and ``occurred_at`` columns."""
    return with_non_null_column(
        with_crime_type(crimes), "occurred_at", real_time("crime_date")
    )


def month_and_type_columns() -> list[Column]:
    """Return column expressions for a report's unvalidated ``month_key`` and its ``crime_type``."""
    return [
        cut_crime_month("crime_date").alias("month_key"),
        col("primary_type").alias("crime_type"),
    ]


def _crime_count(weight: str | None) -> Column:
    return (F.sum(weight) if weight else count("*")).alias("crime_count")


def monthly_counts(reports: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute ``crime_count`` per ``month_key`` and ``crime_type``, keeping null keys; sum ``weight`` if given."""
    return reports.groupBy("month_key", "crime_type").agg(_crime_count(weight))


def sort_for_report(counts: DataFrame) -> DataFrame:
    """Sort by month ascending, then count descending."""
    return counts.orderBy("month_key", desc("crime_count"), "crime_type")


def commonest_types(
    crimes: DataFrame,
    location: str = RESIDENCE,
    n: int = TOP_TYPES,
    weight: str | None = None,
) -> DataFrame:
    """Return the top ``n`` non-null crime types at ``location``, by count descending, then type ascending."""
    reports = with_crime_type(filter_by_location(crimes, location)).filter(
        isnotnull("crime_type")
    )
    counts = reports.groupBy("crime_type").agg(_crime_count(weight))
    return top_n_overall(counts, "crime_count", n, tie_break="crime_type")


def top_types_by_location_and_month(crimes: DataFrame, n: int = TOP_TYPES) -> DataFrame:
    """Return the ``n`` most frequent crime types and their shares per location and calendar month, including ties."""
    group_cols = ["month", "location_description"]
    counts = (
        with_valid_crime_day(
            crimes.filter(
                "primary_type IS NOT NULL AND location_description IS NOT NULL"
            )
        )
        .withColumn("month", month_start("crime_day"))
        .groupBy(*group_cols, "crime_type")
        .agg(count("*").alias("crime_count"))
    )
    location_totals = counts.groupBy(*group_cols).agg(
        F.sum("crime_count").alias("place_count")
    )
    return (
        top_n_per_group(counts, group_cols, "crime_count", n, ties="rank")
        .join(location_totals, group_cols)
        .select(
            month_key("month").alias("month_key"),
            "location_description",
            "crime_type",
            "crime_count",
            col("rank").alias("type_rank"),
            try_divide("crime_count", "place_count").alias("location_share"),
        )
    )


def arrest_rates(crimes: DataFrame) -> DataFrame:
    """Compute counts and arrest rates by type, by location, by both and overall; rates exclude unknown outcomes."""
    type_col = "crime_type"
    location_col = "location_description"
    count_exprs = {
        "crime_count": count("*"),
        "known_count": count("arrest"),
        "arrest_count": count_if("arrest"),
    }
    base_counts = (
        with_crime_type(crimes)
        .groupBy(type_col, location_col)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    totals = compute_subtotals(
        base_counts,
        {
            "both": [type_col, location_col],
            "type": [type_col],
            "location": [location_col],
            "all": [],
        },
        list(count_exprs),
    )
    return totals.withColumn("arrest_rate", try_divide("arrest_count", "known_count"))


def top_three_crimes_per_location(
    spark: SparkSession, data_dir: str, *, n: int = TOP_TYPES
) -> DataFrame:
    """Report the ``n`` most frequent crime types (three by default) per location type and month, including ties."""
    return top_types_by_location_and_month(read_table(spark, data_dir, "crimes"), n)


def arrest_rate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crime counts and arrest rates by type and location, with totals."""
    return arrest_rates(read_table(spark, data_dir, "crimes"))
