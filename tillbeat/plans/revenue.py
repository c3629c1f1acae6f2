"""Revenue over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnull,
    lag,
    lit,
    sequence,
    when,
)

from tillbeat.functions.dates import (
    date_range,
    month_index,
    month_index_key,
    month_key,
    month_start,
)
from tillbeat.functions.money import from_cents
from tillbeat.plans import sales
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_sales

ROLLING_WINDOW_DAYS = 7


def orders_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders, orders without items, distinct buyers and revenue per calendar month and status."""
    by_status = (
        sales.with_totals(sales.with_valid_order_day(orders), items)
        .groupBy("month", "order_status")
        .agg(
            count("*").alias("order_count"),
            count_if(col("item_count") == 0).alias("empty_orders"),
            count_distinct("customer_id").alias("customer_count"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )
    monthly_order_count = F.sum("order_count").over(Window.partitionBy("month"))
    return by_status.select(
        month_key("month").alias("month_key"),
        *by_status.columns[1:],
        (col("order_count") / monthly_order_count).alias("order_share"),
    )


def daily_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily, month-to-date and trailing seven-day revenue for every day from the first order to the last."""
    daily = materialize(
        sales.with_totals(sales.with_valid_order_day(orders), items)
        .groupBy("order_day")
        .agg(count("*").alias("orders"), F.sum("cents").alias("cents"))
    )
    # Explode each day's revenue into the seven trailing totals that include it, to avoid an unpartitioned window.
    is_order_day = col("days_later") == 0
    rolling_totals = (
        daily.withColumn(
            "days_later", explode(sequence(lit(0), lit(ROLLING_WINDOW_DAYS - 1)))
        )
        .groupBy(date_add("order_day", "days_later").alias("order_day"))
        .agg(
            F.sum(when(is_order_day, col("orders"))).alias("order_count"),
            F.sum(when(is_order_day, col("cents"))).alias("day_cents"),
            F.sum("cents").alias("week_cents"),
        )
    )
    date_spine = daily.select(
        explode(date_range(F.min("order_day"), F.max("order_day"))).alias("order_day")
    )
    month_to_date_window = Window.partitionBy(month_start("order_day")).orderBy(
        "order_day"
    )
    return (
        date_spine.join(rolling_totals, "order_day", "left")
        .fillna(0)
        .select(
            "order_day",
            "order_count",
            from_cents("day_cents").alias("revenue"),
            from_cents(F.sum("day_cents").over(month_to_date_window)).alias(
                "month_to_date"
            ),
            from_cents("week_cents").alias("trailing_week"),
        )
    )


def revenue_bridge(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Break down the month-over-month revenue change into five additive components.

    A customer with revenue is new in their first month, returning after a gap, and otherwise growing or
    shrinking. A customer who was active in the previous month but not in the current one is absent.
    """
    month = col("month")
    cents = col("cents")
    previous = col("previous")
    window = Window.partitionBy("customer_id").orderBy("month")
    customer_months = (
        sales.revenue_by_calendar_month(orders, items)
        .withColumn("month", month_index("month"))
        .select(
            month,
            cents,
            isnull(lag(month).over(window)).alias("is_first"),
            when(lag(month).over(window) == month - 1, lag(cents).over(window)).alias(
                "previous"
            ),
        )
    )
    changes = {
        "from_new": when(col("is_first"), cents),
        "from_returning": when(~col("is_first") & previous.isNull(), cents),
        "from_growing": when(cents > previous, cents - previous),
        "from_shrinking": when(cents < previous, cents - previous),
    }
    sums = [
        F.sum(value).alias(name)
        for name, value in {**changes, "continued": previous, "revenue": cents}.items()
    ]
    by_month = materialize(customer_months.groupBy("month").agg(*sums))
    return (
        by_month.join(
            by_month.selectExpr("month + 1 AS month", "revenue AS previous_revenue"),
            "month",
            "full",
        )
        .filter(month <= by_month.agg(F.max("month")).scalar())
        .fillna(0)
        .withColumn("from_absent", col("continued") - col("previous_revenue"))
        .select(
            month_index_key("month").alias("month_key"),
            *[
                from_cents(name).alias(name)
                for name in ("previous_revenue", *changes, "from_absent", "revenue")
            ],
        )
    )


def monthly_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly orders and revenue by status, showing how much revenue comes from orders that are still open."""
    return orders_by_status(*read_sales(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero-filled daily revenue, with month-to-date and trailing seven-day totals."""
    return daily_trend(*read_sales(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly revenue change from new, returning, growing, shrinking and absent customers."""
    return revenue_bridge(*read_sales(spark, data_dir))
