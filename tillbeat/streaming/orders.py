"""Streaming product totals and order status changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillbeat.concurrency import run_concurrently
from tillbeat.functions.money import from_cents, to_cents
from tillbeat.operators.changes import filter_state_changes
from tillbeat.operators.membership import build_bitmap, filter_not_in_bitmaps
from tillbeat.operators.merging import add_to_totals, append_to_log, lookup_by_key
from tillbeat.operators.ordered import Bands
from tillbeat.sources.deliveries import (
    PLAIN_ORDERS_PARSER,
    Delivery,
    append_to_quarantine,
)
from tillbeat.sources.layouts import (
    LINES,
    LONG,
    ORDER_ITEMS,
    STRING,
    select_fields,
    build_schema,
)
from tillbeat.sources.scratch import materialize
from tillbeat.sources.store import Store, Table, by_id
from tillbeat.sources.tables import read_table
from tillbeat.sources.taken_lines import is_above_high_watermark
from tillbeat.streaming.replay import replay_in_order, replay_tables
from tillbeat.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    publish_batches,
    read_parquet_stream,
)

SOLD_ITEM_SCHEMA = select_fields(
    ORDER_ITEMS,
    "order_item_id",
    "order_item_product_id",
    "order_item_quantity",
    "order_item_subtotal",
)

SEEN_ITEMS = Table("seen_items", build_schema(word=LONG, bits=LONG), by_id("word"))
PRODUCT_TOTALS = Table(
    "product_totals",
    build_schema(product_id=LONG, item_count=LONG, units=LONG, cents=LONG),
)
STATUS_CHANGES = Table(
    "status_changes",
    build_schema(line_id=LONG, order_id=LONG, old_status=STRING, new_status=STRING),
    by_id("order_id"),
)


def follow_product_totals(
    spark: SparkSession, items_inbox: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates units and revenue per product, deduplicating items by id.

    A duplicate may arrive at any time, so ids can never be expired. A streaming ``dropDuplicates`` would
    keep a state row per id; the bitmaps logged here use as little as one bit per id.
    """

    def apply_batch(store: Store, items: DataFrame) -> None:
        _, seen_ids = append_to_log(
            store, SEEN_ITEMS, build_bitmap(items, "order_item_id"), "word"
        )
        deltas = filter_not_in_bitmaps(
            items.dropDuplicates(["order_item_id"]),
            "order_item_id",
            materialize(seen_ids),
        ).select(
            col("order_item_product_id").alias("product_id"),
            lit(1).alias("item_count"),
            col("order_item_quantity").alias("units"),
            to_cents("order_item_subtotal").alias("cents"),
        )
        add_to_totals(store, PRODUCT_TOTALS, deltas, ["product_id"], "item_count")

    return publish_batches(
        read_parquet_stream(spark, items_inbox, SOLD_ITEM_SCHEMA, pace),
        output_dir,
        apply_batch,
        pace,
    )


def read_product_totals(store: Store, products: DataFrame) -> DataFrame:
    """Read the stored product totals, converting revenue from cents. Unknown products have a null name."""
    totals = store.read(PRODUCT_TOTALS).join(products, "product_id", "left")
    return totals.select(
        "product_id",
        "product_name",
        "item_count",
        "units",
        from_cents("cents").alias("revenue"),
    )


def detect_status_changes(
    updates: DataFrame, logged_changes: DataFrame, base_orders: DataFrame
) -> DataFrame:
    """Return the ``updates`` that change an order's status, starting from its latest logged or else its base status."""
    matched_orders = base_orders.join(
        updates.select("order_id").distinct(), "order_id", "left_semi"
    )
    initial_statuses = (
        logged_changes.selectExpr("order_id", "new_status AS order_status", "line_id")
        .unionByName(
            matched_orders.select("order_id", "order_status"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(max_by("order_status", struct("line_id")).alias("order_status"))
    )
    bands = Bands.where_crowded(updates, ["order_id"], "line_id")
    changes = filter_state_changes(
        materialize(initial_statuses), updates, bands, ["order_status"]
    ).filter("NOT is_start")
    return changes.selectExpr(
        "line_id",
        "order_id",
        "before.order_status AS old_status",
        "order_status AS new_status",
    )


def follow_order_statuses(
    spark: SparkSession,
    lines_inbox: str,
    output_dir: str,
    data_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that logs each order status change as numbered order lines arrive.

    Initial statuses are read from ``data_dir``. Batches must arrive in line id order; a line at or below
    the high watermark of earlier batches cannot be inserted into the log and is quarantined.
    """

    def apply_batch(store: Store, lines: DataFrame) -> None:
        is_in_order = is_above_high_watermark(store, lines)
        delivery = Delivery(
            "order_text", lines.filter(is_in_order), PLAIN_ORDERS_PARSER
        )
        updates, rejects = delivery.sift("line_id", "order_id", "order_status")
        late_lines = lines.filter(~is_in_order).selectExpr(
            "*", "'order_text' AS source_table", "'out_of_order' AS reason"
        )
        logged_changes = lookup_by_key(store, STATUS_CHANGES, updates, "order_id")
        base_orders = read_table(store.spark, data_dir, "retail_orders")
        run_concurrently(
            store.spark,
            lambda: store.append(
                STATUS_CHANGES,
                detect_status_changes(updates, logged_changes, base_orders),
            ),
            lambda: append_to_quarantine(
                store, rejects.unionByName(late_lines, allowMissingColumns=True)
            ),
        )

    return publish_batches(
        read_parquet_stream(spark, lines_inbox, LINES, pace),
        output_dir,
        apply_batch,
        pace,
    )


def stream_product_revenue_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the items, including duplicates, as a stream and return deduplicated units and revenue per product."""
    store = replay_tables(
        spark, follow_product_totals, data_dir, retail_order_items=SOLD_ITEM_SCHEMA
    )
    return read_product_totals(store, read_table(spark, data_dir, "retail_products"))


def stream_order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order lines as a stream and return the status change log."""
    job = partial(follow_order_statuses, data_dir=data_dir)
    return replay_in_order(
        job, read_table(spark, data_dir, "order_text"), "line_id"
    ).read(STATUS_CHANGES)
