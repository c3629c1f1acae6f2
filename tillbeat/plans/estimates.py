"""Reports that use fixed-size sketches to avoid a full sort or a full count."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, percentile_approx

from tillbeat.functions.dates import month_key
from tillbeat.functions.money import from_cents
from tillbeat.operators.skew import hash_bucket, find_largest_buckets
from tillbeat.plans import sales
from tillbeat.plans.crime_counts import with_crime_type
from tillbeat.sources.tables import read_sales, read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the month's customer count divided by this value.
QUANTILE_ACCURACY = 5000
MIN_SUPPORT_ONE_IN = 500


def estimate_revenue_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the number of paying customers and approximate quantiles of their revenue per calendar month."""
    estimates = percentile_approx("cents", list(QUANTILES.values()), QUANTILE_ACCURACY)
    by_month = (
        sales.revenue_by_calendar_month(orders, items)
        .groupBy("month")
        .agg(F.count("*").alias("customer_count"), estimates.alias("estimates"))
    )
    quantiles = [
        from_cents(get("estimates", index)).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return by_month.select(
        month_key("month").alias("month_key"), "customer_count", *quantiles
    )


def find_heavy_hitters(
    crimes: DataFrame, min_support_one_in: int = MIN_SUPPORT_ONE_IN
) -> DataFrame:
    """Return the (block, crime type) pairs that account for at least ``1 / min_support_one_in`` of the reports.

    The first pass counts rows per hash bucket; a frequent pair must fall in a bucket that meets the threshold.
    The second pass counts pairs only in those buckets, which avoids shuffling the long tail of rare pairs.
    """
    key_cols = ["block_name", "crime_type"]
    reports = with_crime_type(crimes).filter(
        "block_name IS NOT NULL AND crime_type IS NOT NULL"
    )
    total, largest_buckets = find_largest_buckets(reports, key_cols, min_support_one_in)
    min_count = math.ceil(total / min_support_one_in)
    candidate_buckets = [
        bucket for bucket, count in largest_buckets.items() if count >= min_count
    ]
    return (
        reports.filter(hash_bucket(key_cols).isin(candidate_buckets))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("estimated_count"))
        .filter(col("estimated_count") >= min_count)
        .withColumn("total_count", lit(total).cast("bigint"))
    )


def approx_customer_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median, 90th and 99th percentiles of customer revenue per month."""
    return estimate_revenue_quantiles(*read_sales(spark, data_dir))


def approx_frequent_crime_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent (street block, crime type) pairs."""
    return find_heavy_hitters(read_table(spark, data_dir, "crimes"))
