"""Spark SQL versions of the core reports, run against the views created by ``register_views``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbeat.operators.ranking import validate_top_n
from tillbeat.plans.crime_counts import RESIDENCE, TOP_TYPES
from tillbeat.plans.top_customers import TOP_CUSTOMERS
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import register_views

log = logging.getLogger(__name__)

INACTIVE_CUSTOMERS = """
SELECT customer_id, customer_fname, customer_lname
FROM retail_customers
LEFT ANTI JOIN (SELECT DISTINCT order_customer_id FROM retail_orders) ON customer_id = order_customer_id
"""

MONTHLY_CRIME_COUNTS = """
SELECT concat(substr(crime_date, 7, 4), substr(crime_date, 1, 2)) AS month_key,
       primary_type AS crime_type,
       count(*) AS row_count,
       count(primary_type) AS type_count
FROM crimes
GROUP BY month_key, crime_type
ORDER BY month_key, type_count DESC, crime_type
"""

TOP_CRIME_TYPES = """
SELECT primary_type AS crime_type, count(primary_type) AS crime_count
FROM crimes
WHERE location_description = :location
GROUP BY crime_type
ORDER BY crime_count DESC, crime_type
LIMIT :n
"""

# Stored amounts are whole cents, so rounding them only removes floating-point error.
TOP_CUSTOMERS_BY_MONTH = """
WITH order_totals AS (
    SELECT order_item_order_id AS order_id, sum(CAST(rint(order_item_subtotal * 100) AS BIGINT)) AS cents
    FROM retail_order_items
    GROUP BY order_id
), monthly AS (
    SELECT concat(substr(order_date, 1, 4), substr(order_date, 6, 2)) AS month_key,
           order_customer_id AS customer_id,
           sum(cents) AS cents
    FROM retail_orders JOIN order_totals USING (order_id)
    GROUP BY month_key, customer_id
), ranked AS (
    SELECT month_key, customer_id, cents / 100 AS total_revenue, customer_fname, customer_lname,
           rank() OVER highest_first AS revenue_rank,
           dense_rank() OVER highest_first AS revenue_dense_rank
    FROM monthly JOIN retail_customers USING (customer_id)
    WINDOW highest_first AS (PARTITION BY month_key ORDER BY cents DESC)
)
SELECT * FROM ranked
WHERE revenue_rank <= :n
ORDER BY month_key, total_revenue DESC, customer_id
"""


def inactive_customers_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers who never placed an order, and log their count."""
    register_views(spark, data_dir, "retail_customers", "retail_orders")
    inactive = materialize(spark.sql(INACTIVE_CUSTOMERS))
    log.info("inactive customers: %d", inactive.count())
    return inactive


def monthly_crime_count_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and non-null ``primary_type`` count per month and crime type."""
    register_views(spark, data_dir, "crimes")
    return spark.sql(MONTHLY_CRIME_COUNTS)


def top_three_residence_crimes_sql(
    spark: SparkSession, data_dir: str, *, location: str = RESIDENCE, n: int = TOP_TYPES
) -> DataFrame:
    """Report the ``n`` most frequent crime types at ``location`` (by default, the top three in residences)."""
    validate_top_n(n)
    register_views(spark, data_dir, "crimes")
    return spark.sql(TOP_CRIME_TYPES, args={"location": location, "n": n})


def top_customers_sql(
    spark: SparkSession, data_dir: str, *, n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Report each month's top ``n`` known customers by revenue, with their names, rank and dense rank."""
    validate_top_n(n)
    register_views(
        spark, data_dir, "retail_customers", "retail_orders", "retail_order_items"
    )
    return spark.sql(TOP_CUSTOMERS_BY_MONTH, args={"n": n})
