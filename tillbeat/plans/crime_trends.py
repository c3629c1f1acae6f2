"""Temporal crime trends: monthly changes, hour-by-weekday counts, daily spikes and repeat incidents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    hour,
    inline,
    isnotnull,
    lag,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
)

from tillbeat.functions.dates import (
    SECONDS_PER_DAY,
    ntz_epoch_seconds,
    month_index,
    month_index_key,
)
from tillbeat.operators.ordered import Bands
from tillbeat.operators.skew import skew_join
from tillbeat.plans.crime_counts import (
    RESIDENCE,
    filter_by_location,
    with_valid_crime_day,
    with_valid_crime_time,
)
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_table

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3
SPIKE_MIN_COUNT = 5
REPEAT_DAYS = 30


def counts_by_calendar_month(crimes: DataFrame) -> DataFrame:
    """Return ``crime_count`` per non-null crime type and ``month`` index, for reports with a valid timestamp."""
    reports = with_valid_crime_day(crimes.filter(isnotnull("primary_type")))
    return reports.groupBy("crime_type", month_index("crime_day").alias("month")).agg(
        F.count("*").alias("crime_count")
    )


def compute_monthly_changes(crimes: DataFrame) -> DataFrame:
    """Return zero-filled monthly counts per crime type, with the counts from one month and one year earlier."""
    counts = materialize(counts_by_calendar_month(crimes))
    month_range = counts.agg(sequence(F.min("month"), F.max("month"))).scalar()
    crime_types = (
        counts.select("crime_type").distinct().withColumn("period", month_range)
    )
    month_window = Window.partitionBy("crime_type").orderBy("month")
    return (
        crime_types.select("crime_type", explode("period").alias("month"))
        .join(counts, ["crime_type", "month"], "left")
        .fillna(0, "crime_count")
        .select(
            "crime_type",
            month_index_key("month").alias("month_key"),
            "crime_count",
            lag("crime_count", 1).over(month_window).alias("previous_count"),
            lag("crime_count", 12).over(month_window).alias("year_ago_count"),
        )
        .withColumn(
            "year_change",
            try_divide(col("crime_count") - col("year_ago_count"), "year_ago_count"),
        )
    )


def count_by_hour_and_weekday(crimes: DataFrame) -> DataFrame:
    """Count reports per crime type and hour of day, with one column per weekday."""
    weekday = F.weekday("occurred_at")
    weekday_counts = [
        count_if(weekday == index).alias(name) for index, name in enumerate(WEEKDAYS)
    ]
    return (
        with_valid_crime_time(crimes)
        .groupBy("crime_type", hour("occurred_at").alias("hour_of_day"))
        .agg(*weekday_counts, F.count("*").alias("crime_count"))
    )


def detect_daily_spikes(crimes: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Flag spikes in each type's daily count against its mean and standard deviation over the preceding ``days``.

    Days without reports count as 0. Each window partition holds at most one row per calendar day.
    """
    reports = with_valid_crime_day(crimes.filter(isnotnull("primary_type")))
    daily = materialize(
        reports.groupBy("crime_type", "crime_day").agg(
            F.count("*").alias("crime_count")
        )
    )
    first_day = daily.agg(F.min("crime_day")).scalar()

    # Scale by the number of days to keep the arithmetic exact, so a count equal to the threshold is not flagged.
    count = col("crime_count").cast("decimal(13,0)")
    baseline_window = (
        Window.partitionBy("crime_type")
        .orderBy(unix_date("crime_day"))
        .rangeBetween(-days, -1)
    )
    total = col("total")
    sum_of_squares = col("squares")
    scaled_excess = count * days - total
    scaled_variance = sum_of_squares * days - total * total
    exceeds_threshold = (scaled_excess > 0) & (
        scaled_excess * scaled_excess > scaled_variance * SPIKE_DEVIATIONS**2
    )
    return (
        daily.select(
            "*",
            coalesce(F.sum(count).over(baseline_window), lit(0)).alias("total"),
            coalesce(F.sum(count * count).over(baseline_window), lit(0)).alias(
                "squares"
            ),
        )
        .filter(datediff("crime_day", first_day) >= days)
        .select(
            *daily.columns,
            (total.cast("double") / days).alias("baseline_mean"),
            (sqrt(scaled_variance) / days).alias("baseline_deviation"),
            (exceeds_threshold & (count >= SPIKE_MIN_COUNT)).alias("is_spike"),
        )
    )


def count_repeat_incidents(crimes: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Return each incident with its block's incident count over the preceding ``days`` and time since the last one.

    Each incident timestamp increments the block's running total, and a matching expiry event
    decrements it. Reading the total just before each timestamp avoids a self-join of the incidents.
    """
    incidents = materialize(
        with_valid_crime_time(crimes.filter(col("block_name") != ""))
        .groupBy("crime_id", "block_name")
        .agg(F.min("occurred_at").alias("occurred_at"))
        .withColumn("second", ntz_epoch_seconds(col("occurred_at")))
    )
    epoch_seconds = col("second")
    incident_event = struct(
        epoch_seconds, lit(1).alias("change"), epoch_seconds.alias("hit")
    )
    expires_at = (epoch_seconds + days * SECONDS_PER_DAY).alias("second")
    expiry_event = struct(expires_at, lit(-1).alias("change"), lit(None).alias("hit"))
    timeline = (
        incidents.select("block_name", inline(array(incident_event, expiry_event)))
        .groupBy("block_name", "second")
        .agg(F.sum("change").alias("change"), F.max("hit").alias("hit"))
    )
    bands = Bands.where_crowded(incidents, ["block_name"], "second")
    history = bands.along(
        timeline,
        sum_before={"earlier_incidents": "change"},
        previous={"previous_hit": "hit"},
    )
    return skew_join(
        incidents, history.filter(isnotnull("hit")), ["block_name", "second"]
    ).select(
        "crime_id",
        "block_name",
        "occurred_at",
        "earlier_incidents",
        (epoch_seconds - col("previous_hit")).alias("seconds_since_previous"),
    )


def crime_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero-filled monthly counts per crime type, compared month over month and year over year."""
    return compute_monthly_changes(read_table(spark, data_dir, "crimes"))


def residence_crime_hours(
    spark: SparkSession, data_dir: str, *, location: str = RESIDENCE
) -> DataFrame:
    """Report crime counts at ``location`` (residences by default) by type, hour of day and weekday."""
    return count_by_hour_and_weekday(
        filter_by_location(read_table(spark, data_dir, "crimes"), location)
    )


def daily_crime_spikes(
    spark: SparkSession, data_dir: str, *, days: int = BASELINE_DAYS
) -> DataFrame:
    """Report daily counts per crime type, flagging spikes against a trailing baseline (four weeks by default)."""
    return detect_daily_spikes(read_table(spark, data_dir, "crimes"), days)


def repeat_residence_crimes(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str = RESIDENCE,
    days: int = REPEAT_DAYS
) -> DataFrame:
    """Report each crime at ``location`` with the number of others on the same block in the preceding ``days``."""
    return count_repeat_incidents(
        filter_by_location(read_table(spark, data_dir, "crimes"), location), days
    )
