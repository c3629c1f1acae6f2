"""Customer inactivity: customers with no orders, lapsed customers and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lit,
    try_divide,
)

from tillbeat.functions.dates import month_index, month_index_key
from tillbeat.functions.money import from_cents
from tillbeat.operators.subtotals import compute_subtotals
from tillbeat.plans import sales
from tillbeat.sources.tables import read_sales, read_table, read_tables

WIN_BACK_FROM = date(2023, 7, 1)
WIN_BACK_THROUGH = date(2023, 12, 31)


def never_ordered(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the id and name of every customer with no orders of any date or status."""
    return sales.select_customer_names(customers).join(
        sales.get_distinct_buyers(orders), "customer_id", "left_anti"
    )


def find_win_back_customers(
    customers: DataFrame, orders: DataFrame, items: DataFrame, first: date, last: date
) -> DataFrame:
    """Return customers with no orders from ``first`` through ``last``, with a summary of their earlier orders."""
    activity = sales.customer_activity(
        sales.with_valid_order_day(orders).filter(col("order_day") <= last), items
    )
    return (
        sales.select_customer_names(customers)
        .join(activity, "customer_id", "left")
        .filter(isnull("last_order_day") | (col("last_order_day") < first))
        .fillna(0, ["order_count", "cents"])
        .select(
            "customer_id",
            "customer_fname",
            "customer_lname",
            col("order_count").alias("earlier_orders"),
            "last_order_day",
            from_cents("cents").alias("earlier_revenue"),
        )
    )


def inactive_shares(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the count and share of customers who never ordered, by city, by state and overall."""
    geo_cols = ["customer_state", "customer_city"]
    by_city = (
        customers.join(
            sales.get_distinct_buyers(orders).withColumn("ordered", lit(True)),
            "customer_id",
            "left",
        )
        .groupBy(*geo_cols)
        .agg(
            count("*").alias("customer_count"),
            count_if(isnull("ordered")).alias("inactive_count"),
        )
    )
    totals = compute_subtotals(
        by_city,
        {"city": geo_cols, "state": geo_cols[:1], "all": []},
        ["customer_count", "inactive_count"],
    )
    return totals.withColumn(
        "inactive_share", try_divide("inactive_count", "customer_count")
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Group customers into cohorts by first order month and compute the share that orders in each later month."""
    # Each customer's set is bounded by the number of calendar months, regardless of order volume.
    by_customer = sales.with_valid_order_day(orders).groupBy("customer_id")
    active_months = by_customer.agg(
        collect_set(month_index("order_day")).alias("months")
    )
    activity = (
        active_months.select(array_min("months").alias("cohort"), "months")
        .select("cohort", explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort orders in its first month, so its size is its maximum monthly count.
    return activity.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
    ).select(
        month_index_key("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "active_customers",
        "cohort_size",
        try_divide("active_customers", "cohort_size").alias("retention"),
    )


def customers_inactive_in_period(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = WIN_BACK_FROM,
    last: date = WIN_BACK_THROUGH
) -> DataFrame:
    """Build a win-back list of customers with no orders in a period, with their earlier order count and revenue."""
    customers = read_table(spark, data_dir, "retail_customers")
    return find_win_back_customers(customers, *read_sales(spark, data_dir), first, last)


def inactive_share_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of customers who never ordered, by city, by state and overall."""
    return inactive_shares(
        *read_tables(spark, data_dir, "retail_customers", "retail_orders")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new customers."""
    return compute_cohort_retention(read_table(spark, data_dir, "retail_orders"))
