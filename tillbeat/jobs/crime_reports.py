"""Crime reports computed directly from a directory of raw text files.

Lines are split on every comma, and only the fields a report uses are required. Header lines are
dropped wherever they appear. Malformed lines are quarantined alongside the report or, with
``strict``, fail the job before anything is published.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from tillbeat.functions.dates import unpadded_month
from tillbeat.operators.ranking import validate_top_n
from tillbeat.plans.crime_counts import (
    RESIDENCE,
    TOP_TYPES,
    commonest_types,
    sort_for_report,
    month_and_type_columns,
    monthly_counts,
)
from tillbeat.sources.delimited import PlainLineParser
from tillbeat.sources.deliveries import (
    DATE_HEADER,
    TYPE_HEADER,
    read_crime_delivery,
    write_with_quarantine,
)
from tillbeat.sources.layouts import CRIMES, LONG, STRING, build_schema
from tillbeat.sources.scratch import cleaned_up
from tillbeat.sources.store import Table
from tillbeat.sources.tables import read_table
from tillbeat.sources.textfiles import run_on_archived

log = logging.getLogger(__name__)

MONTHLY_CRIMES = Table(
    "monthly_crimes",
    build_schema(month_key=STRING, crime_type=STRING, crime_count=LONG),
)
MONTHLY_CRIME_LINES = Table(
    "monthly_crime_lines", build_schema(report_line=STRING), format="text"
)
RESIDENCE_CRIMES = Table(
    "residence_crimes", build_schema(crime_type=STRING, crime_count=LONG)
)


def _string_schema_through(last_field: str) -> StructType:
    """Build an all-string schema of the crime fields up to and including ``last_field``."""
    return build_schema(
        **dict.fromkeys(CRIMES.names[: CRIMES.names.index(last_field) + 1], STRING)
    )


DATE_AND_TYPE_PARSER = PlainLineParser(
    _string_schema_through("primary_type"), DATE_HEADER
)
TYPE_AND_LOCATION_PARSER = PlainLineParser(
    _string_schema_through("location_description"), TYPE_HEADER
)
# Unpadded month labels require a two-digit month and a date string long enough to contain the year.
NUMERIC_MONTH_AND_TYPE_PARSER = PlainLineParser(
    DATE_AND_TYPE_PARSER.layout,
    DATE_HEADER,
    rules={"crime_date": lambda date: date.rlike(r"(?s)\A\d\d.{8}")},
)


@cleaned_up()
def run_monthly_crime_count(
    spark: SparkSession, crimes_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Count crimes by month and type."""
    crimes = read_crime_delivery(spark, crimes_dir, DATE_AND_TYPE_PARSER).tally(
        *month_and_type_columns()
    )
    counts = sort_for_report(monthly_counts(crimes.records, "lines"))
    store = write_with_quarantine(
        output_dir, MONTHLY_CRIMES, counts, crimes.rejects, strict=strict
    )
    row_count = store.read(MONTHLY_CRIMES).count()
    store.commit(counts={"result_rows": row_count})
    log.info("the monthly crime report has %d rows", row_count)
    return store.read_in_order(MONTHLY_CRIMES)


@cleaned_up()
def run_monthly_crime_lines(
    spark: SparkSession, crimes_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write monthly crime counts as "month,count,type" lines, with January 2021 formatted as 20211."""
    crimes = read_crime_delivery(
        spark, crimes_dir, NUMERIC_MONTH_AND_TYPE_PARSER
    ).tally(*month_and_type_columns())
    counts = monthly_counts(crimes.records, "lines").withColumn(
        "month_key", unpadded_month("month_key")
    )
    line = concat_ws(",", "month_key", "crime_count", "crime_type")
    lines = sort_for_report(counts).select(line.alias("report_line"))
    store = write_with_quarantine(
        output_dir, MONTHLY_CRIME_LINES, lines, crimes.rejects, strict=strict
    )
    store.commit()
    return store.read_in_order(MONTHLY_CRIME_LINES)


@cleaned_up()
def run_top_crime_types(
    spark: SparkSession,
    crimes_dir: str,
    output_dir: str,
    location: str = RESIDENCE,
    n: int = TOP_TYPES,
    strict: bool = False,
) -> DataFrame:
    """Find the n most frequent crime types for a location type (residences by default)."""
    validate_top_n(n)
    crimes = read_crime_delivery(spark, crimes_dir, TYPE_AND_LOCATION_PARSER).tally(
        "primary_type", "location_description"
    )
    top_types = commonest_types(crimes.records, location, n, "lines")
    store = write_with_quarantine(
        output_dir, RESIDENCE_CRIMES, top_types, crimes.rejects, strict=strict
    )
    store.commit()
    return store.read_in_order(RESIDENCE_CRIMES)


def monthly_crime_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes by month and type from raw text files."""
    return run_on_archived(
        run_monthly_crime_count, read_table(spark, data_dir, "crime_text")
    )


def monthly_crime_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly crime counts from raw text files and return them as lines with unpadded month labels."""
    return run_on_archived(
        run_monthly_crime_lines, read_table(spark, data_dir, "crime_text")
    )


def top_three_residence_crimes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most frequent crime types in residences from raw text files."""
    return run_on_archived(
        run_top_crime_types, read_table(spark, data_dir, "crime_text")
    )
