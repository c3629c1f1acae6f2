"""Matching of returns (order items with a negative quantity) to their original purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull

from tillbeat.functions.money import from_cents
from tillbeat.operators.skew import Crowding, skew_join
from tillbeat.plans import sales
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_sales


def match_returns_to_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Match each distinct return to the customer's latest purchase of that product on or before the return day.

    Only orders with a valid date are included. This as-of join avoids pairing returns with purchases by using a
    daily timeline per customer and product, so each window partition is bounded by the number of calendar days.
    """
    headers = sales.with_valid_order_day(orders).select(
        "order_id", "customer_id", "order_day"
    )
    lines = sales.get_order_lines(items)
    skew = Crowding.measure(lines, ["order_id"])
    returns = materialize(
        skew.join(lines.filter("quantity < 0").distinct(), headers, ["order_id"])
    )
    purchases = skew.join(
        lines.filter("quantity > 0").select("order_id", "product_id"),
        headers,
        ["order_id"],
    )

    match_keys = ["customer_id", "product_id"]
    daily_keys = [*match_keys, "order_day"]
    # Use an inner join: Spark would push a semi join below the distinct, where (customer, product) is still skewed.
    purchase_days = (
        purchases.select(daily_keys)
        .distinct()
        .join(returns.select(match_keys).distinct(), match_keys)
    )
    running_window = Window.partitionBy(*match_keys).orderBy("order_day")
    timeline = (
        purchase_days.withColumn("bought_on", col("order_day"))
        .unionByName(returns.select(daily_keys).distinct(), allowMissingColumns=True)
        .withColumn("purchase_day", F.max("bought_on").over(running_window))
        .filter(isnull("bought_on"))
    )
    return skew_join(returns, timeline, daily_keys).select(
        "order_item_id",
        "order_id",
        *match_keys,
        col("order_day").alias("return_day"),
        from_cents("cents").alias("subtotal"),
        "purchase_day",
        datediff("order_day", "purchase_day").alias("days_kept"),
    )


def returns_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each return with its matching purchase, to find refunds that are unmatched or fall in a later month."""
    return match_returns_to_purchases(*read_sales(spark, data_dir))
