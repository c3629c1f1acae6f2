"""Spark SQL versions of the core reports, run against the views over the raw text files.

Raw text may contain duplicate rows and duplicate ids. Duplicates are counted, and fan out in joins.
"""

from tillbeat.plans.top_customers import TOP_CUSTOMERS

INACTIVE_CUSTOMERS = """
SELECT customer_id, customer_fname, customer_lname
FROM customers
LEFT ANTI JOIN (SELECT DISTINCT order_customer_id FROM orders) ON customer_id = order_customer_id
"""

MONTHLY_CRIMES = """
SELECT concat(substr(crime_date, 7, 4), substr(crime_date, 1, 2)) AS month_key, primary_type, count(*) AS crime_count
FROM crime_type
GROUP BY month_key, primary_type
ORDER BY month_key, crime_count DESC, primary_type
"""

RESIDENCE_CRIMES = """
SELECT primary_type, count(*) AS crime_count
FROM crime_residence
WHERE location_description = 'RESIDENCE'
GROUP BY primary_type
ORDER BY crime_count DESC, primary_type
LIMIT 3
"""


def build_top_customer_days_sql(top_n: int = TOP_CUSTOMERS) -> str:
    """Build the query for each month's ``top_n`` highest revenue totals by customer and order date.

    An order's sales and returns are aggregated separately so that both join inputs come directly from a shuffle.
    Adaptive query execution (AQE) requires this to split a skewed order id.
    """
    return f"""
WITH order_totals AS (
    SELECT order_item_order_id AS order_id, sum(CAST(rint(order_item_subtotal * 100) AS BIGINT)) AS cents
    FROM orderItems
    GROUP BY order_item_order_id, order_item_subtotal < 0
), daily AS (
    SELECT concat(substr(order_date, 1, 4), substr(order_date, 6, 2)) AS cut_key,
           order_customer_id AS customer_id,
           sum(cents) AS cents
    FROM orders JOIN order_totals USING (order_id)
    GROUP BY order_date, order_customer_id
), numbered AS (
    SELECT CASE WHEN cut_key RLIKE r'\\A[0-9]{{6}}\\z' THEN CAST(cut_key AS INT) END AS month_key, customer_id, cents
    FROM daily
), ranked AS (
    SELECT month_key, customer_id, cents / 100 AS total_revenue,
           dense_rank() OVER (PARTITION BY month_key ORDER BY cents DESC) AS revenue_dense_rank
    FROM numbered
)
SELECT * FROM ranked
WHERE revenue_dense_rank <= {top_n:d}
ORDER BY month_key, total_revenue DESC, customer_id
"""


TOP_CUSTOMER_DAYS = build_top_customer_days_sql()
