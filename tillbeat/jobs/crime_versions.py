"""Deduplicate redelivered and corrected crime reports so that each is counted once, at its latest version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillbeat.concurrency import run_concurrently
from tillbeat.functions.dates import month_key, parse_timestamp_date
from tillbeat.functions.text import empty_as_null, unquote_field
from tillbeat.operators.merging import add_to_totals, append_to_log
from tillbeat.operators.skew import Crowding
from tillbeat.operators.versions import current_versions, compute_version_deltas
from tillbeat.sources.delimited import QuotedLineParser
from tillbeat.sources.deliveries import DATE_HEADER, Delivery, append_to_quarantine
from tillbeat.sources.layouts import (
    BOOLEAN,
    CRIMES,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tillbeat.sources.scratch import cleaned_up, materialize, new_scratch_path
from tillbeat.sources.store import Store, Table, by_id, by_month
from tillbeat.sources.tables import read_table
from tillbeat.sources.taken_lines import claim_new_lines

CURRENT_CRIMES = Table(
    "current_crimes",
    build_schema(
        crime_id=LONG,
        crime_date=STRING,
        primary_type=STRING,
        location_description=STRING,
        arrest=BOOLEAN,
        updated_on=TIMESTAMP_NTZ,
        version_count=LONG,
        row_count=LONG,
    ),
)

# Keep each report's most recently updated row; the remaining columns are tie-breakers, in this order.
PRECEDENCE_COLUMNS = (
    "updated_on",
    "crime_date",
    "primary_type",
    "location_description",
    "arrest",
)

_VERSION_SCHEMA = build_schema(
    updated_on=TIMESTAMP_NTZ, crime_date=STRING, primary_type=STRING
)
VERSION_LOG = Table(
    "version_log",
    build_schema(crime_id=LONG, version=_VERSION_SCHEMA),
    by_id("crime_id"),
)
MONTHLY_COUNTS = Table(
    "monthly_counts",
    build_schema(month_key=STRING, crime_type=STRING, crime_count=LONG),
    by_month(),
)

# Require a valid updated_on timestamp, since versions cannot be ordered without one.
CRIME_VERSION_PARSER = QuotedLineParser(
    CRIMES,
    DATE_HEADER,
    rules={
        "updated_on": lambda field: parse_timestamp_date(
            unquote_field(field)
        ).isNotNull()
    },
)


def get_latest_versions(crimes: DataFrame) -> DataFrame:
    """Return the latest row for each crime report, with counts of its distinct update timestamps and total rows."""
    return (
        Crowding.measure(crimes, ["crime_id"])
        .gathered(crimes, ["crime_id"])
        .groupBy("crime_id", "updated_on")
        .agg(
            F.max(struct(*PRECEDENCE_COLUMNS)).alias("version"),
            count("*").alias("rows"),
        )
        .groupBy("crime_id")
        .agg(
            F.max("version").alias("version"),
            count("*").alias("version_count"),
            F.sum("rows").alias("row_count"),
        )
        .select("crime_id", "version.*", "version_count", "row_count")
    )


def _get_versions_for_counts(crimes: DataFrame) -> DataFrame:
    normalized = crimes.withColumns(
        {column: empty_as_null(column) for column in ("crime_date", "primary_type")}
    )
    return current_versions(normalized, "crime_id", _VERSION_SCHEMA.names)


def _compute_count_deltas(version_deltas: DataFrame) -> DataFrame:
    return (
        version_deltas.withColumn("crime_day", parse_timestamp_date("crime_date"))
        .groupBy(
            month_key("crime_day").alias("month_key"),
            col("primary_type").alias("crime_type"),
        )
        .agg(F.sum("change").alias("crime_count"))
        .filter("crime_count != 0")
    )


def init_monthly_counts(crimes: DataFrame, output_dir: str) -> None:
    """Write monthly counts of the latest versions, and log those versions as the baseline for later updates."""
    store = Store(crimes.sparkSession, output_dir)
    store.replace(VERSION_LOG, _get_versions_for_counts(crimes))
    store.replace(
        MONTHLY_COUNTS,
        _compute_count_deltas(
            store.read(VERSION_LOG).selectExpr("version.*", "1 AS change")
        ),
    )
    store.commit()


@cleaned_up()
def refresh_counts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally apply unprocessed lines to the stored counts, rewriting only the months whose counts change.

    A newer version decrements the report's previous group and increments its new one. Stale or
    already applied versions have no effect.
    """
    store = Store(lines.sparkSession, output_dir)
    delivery = Delivery(
        "crime_text", claim_new_lines(store, "crime_text", lines), CRIME_VERSION_PARSER
    )
    valid_records, rejects = delivery.sift("crime_id", *_VERSION_SCHEMA.names)
    incoming, existing = append_to_log(
        store, VERSION_LOG, _get_versions_for_counts(valid_records), "crime_id"
    )
    count_deltas = materialize(
        _compute_count_deltas(compute_version_deltas(incoming, existing, "crime_id"))
    )
    run_concurrently(
        store.spark,
        lambda: add_to_totals(
            store,
            MONTHLY_COUNTS,
            count_deltas,
            ["month_key", "crime_type"],
            "crime_count",
        ),
        lambda: append_to_quarantine(store, rejects),
    )
    store.commit()
    return store.read(MONTHLY_COUNTS)


def run_latest_versions(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Publish the latest version of every crime report."""
    store = Store(spark, output_dir)
    store.replace(
        CURRENT_CRIMES, get_latest_versions(read_table(spark, data_dir, "crimes"))
    )
    store.commit()
    return store.read(CURRENT_CRIMES)


def run_crime_count_refresh(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Apply incoming crime lines to the monthly counts, initializing them from the crimes table if needed."""
    if not Store(spark, output_dir).version:
        init_monthly_counts(read_table(spark, data_dir, "crimes"), output_dir)
    return refresh_counts(read_table(spark, data_dir, "crime_text"), output_dir)


def latest_crime_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate crime reports, keeping the latest version of each."""
    return run_latest_versions(
        spark, data_dir, new_scratch_path(spark, "current-crimes")
    )


def refresh_monthly_crime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly crime counts after applying new, late-arriving and corrected reports."""
    return run_crime_count_refresh(
        spark, data_dir, new_scratch_path(spark, "crime-counts")
    )
