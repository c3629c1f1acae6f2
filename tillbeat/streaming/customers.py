"""Streaming customer reports. Each batch's writes scale with the batch size rather than with the stored state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillbeat.functions.dates import cut_order_month
from tillbeat.functions.money import from_cents, to_cents
from tillbeat.jobs.retail_reports import INACTIVE_CUSTOMERS
from tillbeat.operators.merging import append_to_log, append_revisions, lookup_by_key
from tillbeat.operators.spans import merge_spans
from tillbeat.plans import sales, top_customers
from tillbeat.sources.layouts import (
    CUSTOMERS,
    DATE,
    DOUBLE,
    INT,
    LONG,
    ORDER_ITEMS,
    ORDERS,
    STRING,
    select_fields,
    build_schema,
)
from tillbeat.sources.scratch import materialize
from tillbeat.sources.store import Store, Table, by_id
from tillbeat.sources.tables import read_table
from tillbeat.streaming.contenders import update_candidates
from tillbeat.streaming.replay import replay_tables
from tillbeat.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    publish_batches,
    publish_updates,
    read_parquet_stream,
)

# Read schemas, limited to the columns each stream needs.
REGISTRATION_SCHEMA = select_fields(
    CUSTOMERS, "customer_id", "customer_fname", "customer_lname"
)
BUYER_SCHEMA = select_fields(ORDERS, "order_customer_id")
ORDER_ACTIVITY_SCHEMA = select_fields(ORDERS, "order_date", "order_customer_id")
ORDER_HEADER_SCHEMA = select_fields(
    ORDERS, "order_id", "order_date", "order_customer_id"
)
ITEM_AMOUNT_SCHEMA = select_fields(
    ORDER_ITEMS, "order_item_order_id", "order_item_subtotal"
)

# Each row is either an order header (customer_id is set) or one batch's item total for an order (cents is set).
ORDER_LOG = Table(
    "order_log",
    build_schema(order_id=LONG, month_key=STRING, customer_id=LONG, cents=LONG),
    by_id("order_id"),
)
TOP_CUSTOMERS = Table(
    "top_customers",
    build_schema(
        month_key=STRING,
        customer_id=LONG,
        total_revenue=DOUBLE,
        revenue_rank=INT,
        customer_fname=STRING,
        customer_lname=STRING,
    ),
)
INACTIVE_LIST = Table(
    "inactive_customers",
    INACTIVE_CUSTOMERS.schema,
    by_id("customer_id"),
    revised_by="customer_id",
)
SESSIONS = Table(
    "spells",
    build_schema(customer_id=LONG, first_day=DATE, last_day=DATE, order_count=LONG),
    by_id("customer_id"),
    revised_by="customer_id",
)

SESSION_GAP_DAYS = 30


def compute_revenue_deltas(new_rows: DataFrame, prior_rows: DataFrame) -> DataFrame:
    """Compute revenue deltas per month and customer from new order log rows and the same orders' prior rows.

    Items are counted once their order is known. If an order arrives after its items, they are all counted then.
    """
    log_rows = new_rows.withColumn("is_new", lit(True)).unionByName(
        prior_rows.withColumn("is_new", lit(False))
    )
    orders = (
        log_rows.filter(isnotnull("customer_id"))
        .drop("cents")
        .withColumnRenamed("is_new", "order_is_new")
    )
    return (
        log_rows.filter(isnotnull("cents"))
        .select("order_id", "cents", "is_new")
        .join(orders, "order_id")
        .filter("is_new OR order_is_new")
        .groupBy(struct("month_key").alias("month"), "customer_id")
        .agg(F.sum("cents").alias("cents"))
    )


def follow_top_customers(
    spark: SparkSession,
    orders_inbox: str,
    items_inbox: str,
    output_dir: str,
    data_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that maintains each month's top five customers as orders and items arrive separately.

    Customers are read from ``data_dir``. Each batch ranks only its own customers against the stored candidates.
    """
    order_headers = sales.get_order_headers(
        read_parquet_stream(spark, orders_inbox, ORDER_HEADER_SCHEMA, pace)
    )
    orders = order_headers.select(
        "order_id", cut_order_month("order_date").alias("month_key"), "customer_id"
    )
    items = read_parquet_stream(spark, items_inbox, ITEM_AMOUNT_SCHEMA, pace).select(
        col("order_item_order_id").alias("order_id"),
        to_cents("order_item_subtotal").alias("cents"),
    )

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        log_rows = batch_df.groupBy(*orders.columns).agg(F.sum("cents").alias("cents"))
        revenue_deltas = compute_revenue_deltas(
            *append_to_log(store, ORDER_LOG, log_rows, "order_id")
        )
        customers = read_table(store.spark, data_dir, "retail_customers")
        top_ranked = update_candidates(
            store, revenue_deltas, customers, top_customers.TOP_CUSTOMERS
        )
        output_cols = (
            "month.month_key",
            from_cents("cents").alias("total_revenue"),
            col("rank").alias("revenue_rank"),
        )
        store.replace(TOP_CUSTOMERS, top_ranked.select("*", *output_cols))

    return publish_batches(
        orders.unionByName(items, allowMissingColumns=True),
        output_dir,
        apply_batch,
        pace,
    )


def follow_inactive_customers(
    spark: SparkSession,
    customers_inbox: str,
    orders_inbox: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that maintains the list of customers without orders as registrations and orders arrive.

    The state is one row per customer id, holding the name and whether the customer has registered and has ordered.
    """

    def build_customer_status(session: SparkSession) -> DataFrame:
        registrations = read_parquet_stream(
            session, customers_inbox, REGISTRATION_SCHEMA, pace
        )
        orders = sales.get_order_headers(
            read_parquet_stream(session, orders_inbox, BUYER_SCHEMA, pace)
        )
        events = registrations.withColumn("registered", lit(True)).unionByName(
            orders.withColumn("ordered", lit(True)), allowMissingColumns=True
        )
        agg_exprs = [F.max(column).alias(column) for column in events.columns[1:]]
        return events.groupBy("customer_id").agg(*agg_exprs).filter("registered")

    def apply_batch(store: Store, updated_customers: DataFrame) -> None:
        append_revisions(
            store, INACTIVE_LIST, updated_customers, removed=col("ordered")
        )

    return publish_updates(
        spark, build_customer_status, output_dir, apply_batch, pace, state_grows=True
    )


def follow_customer_spells(
    spark: SparkSession, orders_inbox: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that sessionizes each customer's orders; a gap of more than 30 days ends a session.

    Spark's session windows are finalized once the watermark passes. Here the stored sessions are the
    state, so an arbitrarily late order can still extend a session or merge two.
    """

    def apply_batch(store: Store, orders: DataFrame) -> None:
        daily_counts = materialize(
            orders.groupBy("customer_id", "order_day").agg(
                count("*").alias("order_count")
            )
        )
        new_spans = daily_counts.selectExpr(
            "customer_id",
            "order_day AS first_day",
            "order_day AS last_day",
            "order_count",
        )
        spans = lookup_by_key(store, SESSIONS, new_spans, "customer_id").unionByName(
            new_spans
        )
        sessions = merge_spans(
            spans,
            "customer_id",
            "first_day",
            "last_day",
            SESSION_GAP_DAYS,
            ["order_count"],
        )
        store.append(SESSIONS, sessions)

    orders = sales.with_valid_order_day(
        read_parquet_stream(spark, orders_inbox, ORDER_ACTIVITY_SCHEMA, pace)
    ).select("customer_id", "order_day")
    return publish_batches(orders, output_dir, apply_batch, pace)


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders and items as two streams and return each month's top five customers."""
    job = partial(follow_top_customers, data_dir=data_dir)
    store = replay_tables(
        spark,
        job,
        data_dir,
        retail_orders=ORDER_HEADER_SCHEMA,
        retail_order_items=ITEM_AMOUNT_SCHEMA,
    )
    return store.read(TOP_CUSTOMERS)


def stream_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay customers and orders as two streams and return the customers without orders."""
    store = replay_tables(
        spark,
        follow_inactive_customers,
        data_dir,
        retail_customers=REGISTRATION_SCHEMA,
        retail_orders=BUYER_SCHEMA,
    )
    return store.read(INACTIVE_LIST)


def stream_customer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the orders as a stream and return every customer's activity sessions."""
    return replay_tables(
        spark, follow_customer_spells, data_dir, retail_orders=ORDER_ACTIVITY_SCHEMA
    ).read(SESSIONS)
