"""Persisted buyer sketches and membership filters that answer queries without rescanning the orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
)

from tillbeat.functions.dates import month_key
from tillbeat.operators.membership import (
    build_bitmap,
    build_bloom_filter,
    filter_definitely_absent,
    bloom_size_if_smaller,
    filter_not_in_bitmaps,
)
from tillbeat.plans import sales
from tillbeat.sources.layouts import BINARY, LONG, STRING, build_schema
from tillbeat.sources.scratch import new_scratch_path
from tillbeat.sources.store import Store, Table
from tillbeat.sources.tables import read_table

MONTHLY_SKETCHES = Table(
    "monthly_buyer_sketches",
    build_schema(month_key=STRING, order_count=LONG, buyers=BINARY),
)
BUYER_FILTER = Table("buyer_filter", build_schema(word=LONG, bits=LONG))

# 2^14 registers: 16 KB per month and a standard error of 0.8%.
SKETCH_PRECISION = 14


def write_monthly_sketches(orders: DataFrame, output_dir: str) -> None:
    """Write the order count and a HyperLogLog sketch of buyer ids for each calendar month."""
    store = Store(orders.sparkSession, output_dir)
    sketches = (
        sales.with_valid_order_day(orders)
        .groupBy("month")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
        )
    )
    store.replace(
        MONTHLY_SKETCHES, sketches.withColumn("month_key", month_key("month"))
    )
    store.commit()


def estimate_active_customers(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Roll up the stored sketches into order counts and estimated distinct buyers per month, per year and overall."""
    periods = explode(array("month_key", substring("month_key", 1, 4), lit("all")))
    return (
        Store(spark, summary_dir)
        .read(MONTHLY_SKETCHES)
        .withColumn("period_key", periods)
        .groupBy("period_key")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"),
        )
    )


def write_buyer_filter(orders: DataFrame, output_dir: str) -> None:
    """Write buyer ids as an exact bitmap, or as a Bloom filter when sparse ids make that smaller."""
    store = Store(orders.sparkSession, output_dir)
    key = "order_customer_id"
    num_words = bloom_size_if_smaller(orders, key)
    buyer_filter = (
        build_bloom_filter(orders, key, num_words)
        if num_words
        else build_bitmap(orders, key)
    )
    store.replace(BUYER_FILTER, buyer_filter.sortWithinPartitions("word"))
    store.commit(filter_words=num_words)


def filter_inactive_customers(customers: DataFrame, summary_dir: str) -> DataFrame:
    """Find customers without orders using only the stored filter. May miss a few, but never returns an active one."""
    store = Store(customers.sparkSession, summary_dir)
    names = sales.select_customer_names(customers)
    buyer_filter = store.read(BUYER_FILTER)
    num_words = store.marks["filter_words"]
    if num_words:
        return filter_definitely_absent(names, "customer_id", buyer_filter, num_words)
    return filter_not_in_bitmaps(names, "customer_id", buyer_filter)


def run_active_customer_estimate(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the monthly buyer sketches and use them to estimate distinct buyers per period."""
    write_monthly_sketches(read_table(spark, data_dir, "retail_orders"), output_dir)
    return estimate_active_customers(spark, output_dir)


def run_inactive_customer_screen(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the buyer filter and use it to find customers without orders."""
    write_buyer_filter(read_table(spark, data_dir, "retail_orders"), output_dir)
    return filter_inactive_customers(
        read_table(spark, data_dir, "retail_customers"), output_dir
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers with orders per month, per year and overall."""
    return run_active_customer_estimate(
        spark, data_dir, new_scratch_path(spark, "buyer-sketches")
    )


def approx_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers without orders using a compact membership filter; active customers are never returned."""
    return run_inactive_customer_screen(
        spark, data_dir, new_scratch_path(spark, "buyer-filter")
    )
