"""Joins and aggregations of orders and items shared by the retail reports.

Items are summed per order before any join, and orders per customer before any ranking. Partial aggregation
reduces a skewed key (a huge order, or a customer with a third of all orders) to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillbeat.functions.dates import cut_order_month, month_start, real_day
from tillbeat.functions.money import to_cents
from tillbeat.operators.filtering import with_non_null_column
from tillbeat.operators.skew import Crowding


def get_order_headers(orders: DataFrame) -> DataFrame:
    """Return the orders with ``order_customer_id`` renamed to ``customer_id``."""
    return orders.withColumnRenamed("order_customer_id", "customer_id")


def with_valid_order_day(orders: DataFrame) -> DataFrame:
    """Return the orders that have a valid date, with ``customer_id``, ``order_day`` and ``month`` columns."""
    dated_orders = with_non_null_column(
        get_order_headers(orders), "order_day", real_day("order_date")
    )
    return dated_orders.withColumn("month", month_start("order_day"))


def get_order_lines(items: DataFrame) -> DataFrame:
    """Select each item's ``order_item_id``, ``order_id``, ``product_id``, ``quantity`` and subtotal in ``cents``."""
    return items.select(
        "order_item_id",
        col("order_item_order_id").alias("order_id"),
        col("order_item_product_id").alias("product_id"),
        col("order_item_quantity").alias("quantity"),
        to_cents("order_item_subtotal").alias("cents"),
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Aggregate ``cents`` and ``item_count`` per ``order_id``, including duplicate item rows."""
    by_order = items.groupBy(col("order_item_order_id").alias("order_id"))
    return by_order.agg(
        F.sum(to_cents("order_item_subtotal")).alias("cents"),
        count("*").alias("item_count"),
    )


def with_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``cents`` and ``item_count`` to the orders; both are 0 for an order without items."""
    return orders.join(order_totals(items), "order_id", "left").fillna(
        0, ["cents", "item_count"]
    )


def order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that have items, with ``customer_id``, ``cents`` and ``item_count``; assumes unique order ids."""
    return get_order_headers(orders).join(order_totals(items), "order_id")


def order_revenue_with_duplicates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``order_date``, ``customer_id`` and ``cents`` for orders that may have duplicate ids, as in raw text.

    Every order row gets the full total for its id. Duplicate rows are collapsed to a count before the join,
    and the total is multiplied by that count.
    """
    skew = Crowding.measure(orders, ["order_id"])
    headers = skew.gathered(get_order_headers(orders), ["order_id"])
    deduplicated = headers.groupBy("order_id", "order_date", "customer_id").agg(
        count("*").alias("copies")
    )
    joined = skew.join(deduplicated, order_totals(items), ["order_id"])
    return joined.select(
        "order_id",
        "order_date",
        "customer_id",
        (col("cents") * col("copies")).alias("cents"),
    )


def revenue_by_month_key(revenue: DataFrame) -> DataFrame:
    """Sum ``cents`` per customer and unvalidated ``month_key``; null order dates are grouped under a null month."""
    month_key = cut_order_month("order_date").alias("month_key")
    return revenue.groupBy(month_key, "customer_id").agg(F.sum("cents").alias("cents"))


def revenue_by_calendar_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum ``cents`` per customer and ``month``, over the orders that have a valid date and items."""
    revenue = with_valid_order_day(orders).join(order_totals(items), "order_id")
    return revenue.groupBy("month", "customer_id").agg(F.sum("cents").alias("cents"))


def product_sales_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum ``units`` and ``cents`` per product and ``month``, over the orders that have a valid date."""
    lines = get_order_lines(items).drop("order_item_id")
    # Both join inputs come directly from a shuffle, so AQE can split a skewed order without a skew detection pass.
    dated_lines = lines.join(
        with_valid_order_day(orders).select("order_id", "month"), "order_id"
    )
    return dated_lines.groupBy("month", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("cents").alias("cents")
    )


def customer_activity(dated_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate ``dated_orders`` into ``last_order_day``, ``order_count`` and ``cents`` per customer."""
    return (
        with_totals(dated_orders, items)
        .groupBy("customer_id")
        .agg(
            F.max("order_day").alias("last_order_day"),
            count("*").alias("order_count"),
            F.sum("cents").alias("cents"),
        )
    )


def get_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` values in the orders."""
    return get_order_headers(orders).select("customer_id").distinct()


def select_customer_names(customers: DataFrame) -> DataFrame:
    """Select each customer's id, first name and last name."""
    return customers.select("customer_id", "customer_fname", "customer_lname")
