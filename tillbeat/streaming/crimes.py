"""Streaming crime counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, window
from pyspark.sql.streaming import StreamingQuery

from tillbeat.concurrency import run_concurrently
from tillbeat.jobs.crime_reports import (
    DATE_AND_TYPE_PARSER,
    MONTHLY_CRIMES,
    RESIDENCE_CRIMES,
)
from tillbeat.operators.merging import add_to_totals, append_to_log, upsert
from tillbeat.operators.ranking import top_n_overall
from tillbeat.operators.versions import current_versions, compute_version_deltas
from tillbeat.plans.crime_counts import (
    RESIDENCE,
    TOP_TYPES,
    filter_by_location,
    month_and_type_columns,
    with_valid_crime_time,
    with_crime_type,
)
from tillbeat.sources.deliveries import Delivery, append_to_quarantine
from tillbeat.sources.layouts import (
    CRIMES,
    DATE,
    INT,
    LONG,
    STRING,
    select_fields,
    build_schema,
)
from tillbeat.sources.store import Store, Table, by_id, by_year
from tillbeat.sources.tables import read_table
from tillbeat.sources.textfiles import TextFiles
from tillbeat.streaming.replay import replay_tables, replay_text
from tillbeat.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    publish_batches,
    publish_updates,
    read_parquet_stream,
    read_text_stream,
)

# A report's current version is its most recently updated row; the remaining fields break ties, in this order.
_VERSION_SCHEMA = select_fields(
    CRIMES, "updated_on", "crime_date", "primary_type", "location_description"
)
REPORT_VERSION_SCHEMA = select_fields(CRIMES, "crime_id", *_VERSION_SCHEMA.names)
DISTRICT_REPORT_SCHEMA = select_fields(
    CRIMES, "crime_date", "location_description", "district", "updated_on"
)

VERSION_LOG = Table(
    "version_log",
    build_schema(crime_id=LONG, version=_VERSION_SCHEMA),
    by_id("crime_id"),
)
RESIDENCE_COUNTS = Table(
    "residence_counts", build_schema(crime_type=STRING, crime_count=LONG)
)
DISTRICT_WINDOWS = Table(
    "district_windows",
    build_schema(
        window_start=DATE,
        district=INT,
        crime_count=LONG,
        residence_count=LONG,
        late_count=LONG,
    ),
    by_year("window_start"),
)

WINDOW_DAYS = 7
ALLOWED_LATENESS_HOURS = 168


def follow_monthly_crime_count(
    spark: SparkSession, crimes_inbox: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates the counts per month and crime type as text files arrive."""

    def apply_batch(store: Store, lines: DataFrame) -> None:
        delivery = Delivery.of_files(
            "crime_text", TextFiles(str(crimes_inbox), lines), DATE_AND_TYPE_PARSER
        )
        counts, rejects = delivery.tally(*month_and_type_columns())
        count_deltas = counts.withColumnRenamed("lines", "crime_count")
        run_concurrently(
            store.spark,
            lambda: add_to_totals(
                store,
                MONTHLY_CRIMES,
                count_deltas,
                ["month_key", "crime_type"],
                "crime_count",
            ),
            lambda: append_to_quarantine(store, rejects),
        )

    return publish_batches(
        read_text_stream(spark, crimes_inbox, pace), output_dir, apply_batch, pace
    )


def follow_residence_crimes(
    spark: SparkSession, crimes_inbox: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains the top three crime types in residences; corrections replace earlier versions.

    A correction must retract the previous version's contribution, which a streaming aggregation cannot do.
    Versions are therefore appended to a log, where each batch looks up the prior versions of its reports.
    """

    def apply_batch(store: Store, reports: DataFrame) -> None:
        versions = current_versions(reports, "crime_id", _VERSION_SCHEMA.names)
        new_versions, prior_versions = append_to_log(
            store, VERSION_LOG, versions, "crime_id"
        )
        version_deltas = with_crime_type(
            filter_by_location(
                compute_version_deltas(new_versions, prior_versions, "crime_id"),
                RESIDENCE,
            )
        )
        count_deltas = version_deltas.dropna(subset="crime_type").withColumnRenamed(
            "change", "crime_count"
        )
        add_to_totals(
            store, RESIDENCE_COUNTS, count_deltas, ["crime_type"], "crime_count"
        )
        top_types = top_n_overall(
            store.read(RESIDENCE_COUNTS),
            "crime_count",
            TOP_TYPES,
            tie_break="crime_type",
        )
        store.replace(RESIDENCE_CRIMES, top_types)

    return publish_batches(
        read_parquet_stream(spark, crimes_inbox, REPORT_VERSION_SCHEMA, pace),
        output_dir,
        apply_batch,
        pace,
    )


def district_windows(crimes: DataFrame) -> DataFrame:
    """Count crimes per district in seven-day sliding windows that start each midnight; batch or streaming."""
    is_late = col("updated_on") > col("occurred_at") + make_dt_interval(
        hours=lit(ALLOWED_LATENESS_HOURS)
    )
    return (
        with_valid_crime_time(crimes)
        .withColumns(
            {
                "in_residence": col("location_description") == RESIDENCE,
                "is_late": is_late,
            }
        )
        .groupBy(window("occurred_at", f"{WINDOW_DAYS} days", "1 day"), "district")
        .agg(
            count("*").alias("crime_count"),
            count_if("in_residence").alias("residence_count"),
            count_if("is_late").alias("late_count"),
        )
        .withColumn("window_start", col("window.start").cast("date"))
        .select(DISTRICT_WINDOWS.schema.names)
    )


def follow_district_windows(
    spark: SparkSession, crimes_inbox: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates rolling seven-day counts per district, with one state row per day and district."""

    def apply_batch(store: Store, window_counts: DataFrame) -> None:
        upsert(store, DISTRICT_WINDOWS, window_counts, ["window_start", "district"])

    def build_window_counts(session: SparkSession) -> DataFrame:
        return district_windows(
            read_parquet_stream(session, crimes_inbox, DISTRICT_REPORT_SCHEMA, pace)
        )

    return publish_updates(
        spark, build_window_counts, output_dir, apply_batch, pace, state_grows=False
    )


def stream_monthly_crime_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the crime text files as a stream and return the monthly counts per crime type."""
    return replay_text(
        follow_monthly_crime_count, read_table(spark, data_dir, "crime_text")
    ).read(MONTHLY_CRIMES)


def stream_top_three_residence_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reports and corrections as a stream and return the top three crime types in residences."""
    return replay_tables(
        spark, follow_residence_crimes, data_dir, crimes=REPORT_VERSION_SCHEMA
    ).read(RESIDENCE_CRIMES)


def stream_district_crime_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reports, including late ones, as a stream and return rolling seven-day counts per district."""
    return replay_tables(
        spark, follow_district_windows, data_dir, crimes=DISTRICT_REPORT_SCHEMA
    ).read(DISTRICT_WINDOWS)
