"""Monthly top customers by revenue.

The report supports three ranking methods, which differ in tie handling, unmatched customers and aggregation grain:

* by rank: drop unmatched customers first, then keep a row if fewer than n rows have higher revenue;
* by dense rank: keep the n highest distinct revenues; an unmatched customer still occupies a rank;
* by date: like dense rank, but on revenue per customer and order date, including unmatched customers.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, lit, struct

from tillbeat.functions.dates import cut_order_month, month_index, month_index_key
from tillbeat.functions.money import from_cents
from tillbeat.operators.ranking import top_n_per_group
from tillbeat.operators.spans import merge_spans
from tillbeat.plans import sales
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_sales, read_table

TOP_CUSTOMERS = 5


def in_report_order(ranked_df: DataFrame) -> DataFrame:
    """Sort by month ascending, then revenue descending."""
    return ranked_df.orderBy(
        "month_key",
        desc("total_revenue"),
        "customer_id",
        "customer_fname",
        "customer_lname",
    )


def top_unique_by_rank(
    monthly_df: DataFrame, customers: DataFrame, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Rank like ``top_by_rank``, but assume unique customer ids so that ``customers`` is scanned only once."""
    joined_df = monthly_df.join(sales.select_customer_names(customers), "customer_id")
    return _select_ranking_columns(
        top_n_per_group(joined_df, ["month_key"], "cents", n, ties="rank")
    )


def top_by_rank(
    monthly_df: DataFrame, customers: DataFrame, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return each month's top ``n`` matched customers by rank; each duplicate customer row counts toward the ranks.

    ``monthly_df`` has ``month_key``, ``customer_id`` and ``cents``. Ranks are derived from the
    row count per customer, so names are joined only to the top-ranked rows.
    """
    customer_counts = customers.groupBy("customer_id").agg(count("*").alias("listings"))
    candidates = top_n_per_group(
        monthly_df.join(customer_counts, "customer_id"),
        ["month_key"],
        "cents",
        n,
        ties="rank",
    )
    higher_revenue_window = (
        Window.partitionBy("month_key")
        .orderBy(desc("cents"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    ranked_df = candidates.withColumn(
        "rank", coalesce(F.sum("listings").over(higher_revenue_window), lit(0)) + 1
    )
    return _select_ranking_columns(
        ranked_df.filter(col("rank") <= n).join(
            sales.select_customer_names(customers), "customer_id"
        )
    )


def _select_ranking_columns(ranked_df: DataFrame) -> DataFrame:
    return ranked_df.select(
        "month_key",
        "customer_id",
        from_cents("cents").alias("total_revenue"),
        "customer_fname",
        "customer_lname",
        col("rank").cast("int").alias("revenue_rank"),
        col("dense_rank").alias("revenue_dense_rank"),
    )


def top_by_dense_rank(
    monthly_df: DataFrame, customers: DataFrame, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return matched customers with one of the month's ``n`` highest distinct revenues, retaining ``cents``."""
    return (
        top_n_per_group(monthly_df, ["month_key"], "cents", n, ties="dense_rank")
        .join(sales.select_customer_names(customers), "customer_id")
        .select(
            "month_key",
            "customer_id",
            "cents",
            from_cents("cents").alias("total_revenue"),
            col("dense_rank").alias("revenue_dense_rank"),
            "customer_fname",
            "customer_lname",
        )
    )


def compare_ranking_methods(
    orders: DataFrame, items: DataFrame, customers: DataFrame, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return every customer and month selected by any of the three ranking methods, with a flag per method."""
    daily_df = (
        sales.order_revenue(orders, items)
        .groupBy("order_date", "customer_id")
        .agg(F.sum("cents").alias("cents"))
    )
    daily_df = materialize(daily_df).withColumn(
        "month_key", cut_order_month("order_date")
    )
    monthly_df = materialize(sales.revenue_by_month_key(daily_df))
    customer_ids = customers.select("customer_id")

    top_by_method = {
        "by_rank": top_n_per_group(
            monthly_df.join(customer_ids, "customer_id"),
            ["month_key"],
            "cents",
            n,
            "rank",
        ),
        "by_dense": top_n_per_group(
            monthly_df, ["month_key"], "cents", n, "dense_rank"
        ).join(customer_ids, "customer_id"),
        "by_date": top_n_per_group(daily_df, ["month_key"], "cents", n, "dense_rank"),
    }
    # Use a struct of month and customer as a null-safe join key, so that null months match.
    join_key = struct("month_key", "customer_id").alias("key")
    selected_df = reduce(
        DataFrame.union,
        (
            df.select(join_key, lit(method).alias("rule"))
            for method, df in top_by_method.items()
        ),
    )
    flags = selected_df.groupBy("key").agg(
        *[bool_or(col("rule") == method).alias(method) for method in top_by_method]
    )
    return flags.join(monthly_df.select(join_key, "cents"), "key").select(
        "key.*", from_cents("cents").alias("total_revenue"), *top_by_method
    )


def find_top_customer_streaks(
    orders: DataFrame, items: DataFrame, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Find each customer's streaks of consecutive calendar months in the top ``n`` by dense revenue rank."""
    top_df = top_n_per_group(
        sales.revenue_by_calendar_month(orders, items),
        ["month"],
        "cents",
        n,
        ties="dense_rank",
    )
    month_spans = top_df.withColumns(
        {"first": month_index("month"), "last": month_index("month")}
    )
    return merge_spans(
        month_spans, "customer_id", "first", "last", max_gap=1, sums=["cents"]
    ).select(
        "customer_id",
        month_index_key("first").alias("first_month"),
        month_index_key("last").alias("last_month"),
        (col("last") - col("first") + 1).alias("month_count"),
        from_cents("cents").alias("streak_revenue"),
    )


def top_customers_dense(
    spark: SparkSession, data_dir: str, *, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Report each month's top ``n`` customers by dense revenue rank, including ties and customer names."""
    monthly_df = sales.revenue_by_month_key(
        sales.order_revenue(*read_sales(spark, data_dir))
    )
    top_df = top_by_dense_rank(
        monthly_df, read_table(spark, data_dir, "retail_customers"), n
    )
    return in_report_order(top_df.drop("cents"))


def top_customers_rule_comparison(
    spark: SparkSession, data_dir: str, *, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Report which customers each of the three ranking methods selects for the monthly top ``n``."""
    return compare_ranking_methods(
        *read_sales(spark, data_dir), read_table(spark, data_dir, "retail_customers"), n
    )


def top_customer_streaks(
    spark: SparkSession, data_dir: str, *, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Report how many consecutive months customers stay in the monthly top ``n``."""
    return find_top_customer_streaks(*read_sales(spark, data_dir), n)
