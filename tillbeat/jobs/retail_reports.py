"""Build the retail reports directly from directories of raw text files.

Lines are parsed with the plain parser. Malformed lines are quarantined alongside the report or,
with ``strict``, fail the run before anything is published.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, length

from tillbeat.concurrency import run_concurrently
from tillbeat.functions.money import cents_as_text
from tillbeat.operators.ranking import validate_top_n
from tillbeat.plans import sales, text_reports
from tillbeat.plans.inactivity import never_ordered
from tillbeat.plans.top_customers import (
    TOP_CUSTOMERS,
    in_report_order,
    top_by_dense_rank,
    top_by_rank,
)
from tillbeat.sources.delimited import PlainLineParser
from tillbeat.sources.deliveries import (
    Delivery,
    ParsedDelivery,
    customer_files,
    item_files,
    register_delivery_views,
    order_files,
    write_with_quarantine,
)
from tillbeat.sources.layouts import DOUBLE, INT, LONG, ORDERS, STRING, build_schema
from tillbeat.sources.scratch import cleaned_up, new_scratch_path
from tillbeat.sources.store import Table
from tillbeat.sources.tables import read_tables
from tillbeat.sources.textfiles import run_on_archived, unpack

log = logging.getLogger(__name__)

INACTIVE_CUSTOMERS = Table(
    "inactive_customers",
    build_schema(customer_id=LONG, customer_fname=STRING, customer_lname=STRING),
)
TOP_CUSTOMER_RANKS = Table(
    "top_customers",
    build_schema(
        month_key=STRING,
        customer_id=LONG,
        total_revenue=DOUBLE,
        customer_fname=STRING,
        customer_lname=STRING,
        revenue_rank=INT,
        revenue_dense_rank=INT,
    ),
)
TOP_CUSTOMER_LINES = Table(
    "top_customer_lines", build_schema(report_line=STRING), format="text"
)
TOP_CUSTOMER_DAYS = Table(
    "top_customer_days",
    build_schema(
        month_key=INT, customer_id=LONG, total_revenue=DOUBLE, revenue_dense_rank=INT
    ),
)

# Fields used by the revenue reports; the others are validated and then dropped.
ORDER_FIELDS = ("order_id", "order_date", "order_customer_id")
ITEM_FIELDS = ("order_item_order_id", "order_item_subtotal")
NAME_FIELDS = ("customer_id", "customer_fname", "customer_lname")

# The text report needs order_date to be long enough to extract a full yyyy-MM prefix.
ORDERS_WITH_MONTH_PARSER = PlainLineParser(
    ORDERS, rules={"order_date": lambda date: length(date) >= len("yyyy-MM")}
)


def _validate_retail_inputs(
    spark: SparkSession, order_delivery: Delivery, items_dir: str, customers_dir: str
) -> list[ParsedDelivery]:
    return run_concurrently(
        spark,
        partial(order_delivery.sift, *ORDER_FIELDS),
        partial(item_files(spark, items_dir).sift, *ITEM_FIELDS),
        partial(customer_files(spark, customers_dir).sift, *NAME_FIELDS),
    )


@cleaned_up()
def run_inactive_customers(
    spark: SparkSession,
    customers_dir: str,
    orders_dir: str,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """List the customers who never placed an order, and count orders, customers and inactive customers."""
    customers, orders = run_concurrently(
        spark,
        partial(customer_files(spark, customers_dir).sift, *NAME_FIELDS),
        partial(order_files(spark, orders_dir).sift, "order_customer_id"),
    )
    inactive_customers = never_ordered(customers.records, orders.records)
    rejects = customers.rejects, orders.rejects
    store = write_with_quarantine(
        output_dir, INACTIVE_CUSTOMERS, inactive_customers, *rejects, strict=strict
    )

    report = store.read(INACTIVE_CUSTOMERS)
    dfs_to_count = {
        "orders": orders.records,
        "customers": customers.records,
        "inactive_customers": report,
    }
    counts = dict(
        zip(
            dfs_to_count,
            run_concurrently(spark, *[df.count for df in dfs_to_count.values()]),
        )
    )
    store.commit(counts=counts)
    log.info(
        "%(inactive_customers)d of %(customers)d customers are on none of %(orders)d orders",
        counts,
    )
    return report


@cleaned_up()
def run_top_customers(
    spark: SparkSession,
    orders_dir: str,
    items_dir: str,
    customers_dir: str,
    output_dir: str,
    n: int = TOP_CUSTOMERS,
    strict: bool = False,
) -> DataFrame:
    """Rank each month's top n known customers by revenue, with their names."""
    validate_top_n(n)
    orders, items, customers = _validate_retail_inputs(
        spark, order_files(spark, orders_dir), items_dir, customers_dir
    )
    monthly_revenue = sales.revenue_by_month_key(
        sales.order_revenue_with_duplicates(orders.records, items.records)
    )
    top_customers = in_report_order(top_by_rank(monthly_revenue, customers.records, n))
    rejects = orders.rejects, items.rejects, customers.rejects
    store = write_with_quarantine(
        output_dir, TOP_CUSTOMER_RANKS, top_customers, *rejects, strict=strict
    )
    store.commit()
    return store.read_in_order(TOP_CUSTOMER_RANKS)


@cleaned_up()
def run_top_customer_lines(
    spark: SparkSession,
    orders_dir: str,
    items_dir: str,
    customers_dir: str,
    output_dir: str,
    n: int = TOP_CUSTOMERS,
    strict: bool = False,
) -> DataFrame:
    """Write "first name,last name,month,revenue" for each month's top n customers by dense revenue rank."""
    validate_top_n(n)
    order_delivery = order_files(spark, orders_dir, ORDERS_WITH_MONTH_PARSER)
    orders, items, customers = _validate_retail_inputs(
        spark, order_delivery, items_dir, customers_dir
    )
    monthly_revenue = sales.revenue_by_month_key(
        sales.order_revenue_with_duplicates(orders.records, items.records)
    )
    line = concat_ws(
        ",", "customer_fname", "customer_lname", "month_key", cents_as_text("cents")
    )
    report_lines = in_report_order(
        top_by_dense_rank(monthly_revenue, customers.records, n)
    ).select(line.alias("report_line"))
    rejects = orders.rejects, items.rejects, customers.rejects
    store = write_with_quarantine(
        output_dir, TOP_CUSTOMER_LINES, report_lines, *rejects, strict=strict
    )
    store.commit()
    return store.read_in_order(TOP_CUSTOMER_LINES)


def run_top_customer_days(
    spark: SparkSession,
    orders_dir: str,
    items_dir: str,
    output_dir: str,
    n: int = TOP_CUSTOMERS,
    strict: bool = False,
) -> DataFrame:
    """Find each month's n highest revenue totals by customer and order date.

    The report runs as SQL on the orders and orderItems temp views, which stay registered for later queries.
    """
    validate_top_n(n)
    rejects = register_delivery_views(
        {
            "orders": order_files(spark, orders_dir),
            "orderItems": item_files(spark, items_dir),
        }
    )
    top_customer_days = spark.sql(text_reports.build_top_customer_days_sql(n))
    store = write_with_quarantine(
        output_dir,
        TOP_CUSTOMER_DAYS,
        top_customer_days,
        *rejects.values(),
        strict=strict
    )
    store.commit()
    return store.read_in_order(TOP_CUSTOMER_DAYS)


def inactive_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers who never placed an order, using the customer and order text files."""
    return run_on_archived(
        run_inactive_customers,
        *read_tables(spark, data_dir, "customer_text", "order_text")
    )


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top five customers by revenue, using the order, item and customer text files."""
    raw_tables = read_tables(
        spark, data_dir, "order_text", "order_item_text", "customer_text"
    )
    return run_on_archived(run_top_customers, *raw_tables)


def top_customers_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text report of each month's top five customers by dense revenue rank, using the text files."""
    raw_tables = read_tables(
        spark, data_dir, "order_text", "order_item_text", "customer_text"
    )
    return run_on_archived(run_top_customer_lines, *raw_tables)


def top_customer_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's five highest revenue totals by customer and order date, using the text files."""
    input_dirs = unpack(*read_tables(spark, data_dir, "order_text", "order_item_text"))
    return run_top_customer_days(
        spark, *input_dirs, new_scratch_path(spark, "top-customer-days")
    )
