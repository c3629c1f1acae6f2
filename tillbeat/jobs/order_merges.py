"""Incrementally merge incoming lines into the stored orders and order items.

A merge skips already processed lines and applies all others, including late-arriving ones. Writes are append-only:
a changed order is stored as a new revision of its row. Both tables are sharded by id range, and a merge reads only
the shards containing the incoming ids. Each row records the number of the commit that wrote it, which identifies
the rows written by the latest merge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillbeat.concurrency import run_concurrently
from tillbeat.functions.money import from_cents, to_cents
from tillbeat.operators.merging import add_to_totals, lookup_by_key
from tillbeat.sources import layouts
from tillbeat.sources.deliveries import (
    PLAIN_ORDER_ITEMS_PARSER,
    PLAIN_ORDERS_PARSER,
    Delivery,
    append_to_quarantine,
)
from tillbeat.sources.layouts import INT, LONG, STRING, build_schema
from tillbeat.sources.scratch import cleaned_up, materialize, new_scratch_path
from tillbeat.sources.store import Store, Table, by_id
from tillbeat.sources.tables import read_table
from tillbeat.sources.taken_lines import claim_new_lines

# Store each order's line_id so that an older, late-arriving line cannot overwrite a newer one.
ORDERS = Table(
    "orders",
    build_schema(layouts.ORDERS, line_id=LONG, change_kind=STRING, commit_no=INT),
    by_id("order_id"),
    revised_by="order_id",
)
ORDER_ITEMS = Table(
    "order_items",
    build_schema(layouts.ORDER_ITEMS, commit_no=INT),
    by_id("order_item_id"),
)
ITEM_CONFLICTS = Table(
    "item_conflicts", build_schema(order_item_id=LONG, conflicting_lines=LONG)
)

_MONEY_COLUMNS = ("order_item_subtotal", "order_item_product_price")


def init_orders(orders: DataFrame, output_dir: str) -> None:
    """Initialize the target orders table for later merges."""
    store = Store(orders.sparkSession, output_dir)
    store.replace(
        ORDERS,
        orders.withColumns(
            {"change_kind": lit("inserted"), "commit_no": lit(store.version + 1)}
        ),
    )
    store.commit()


@cleaned_up()
def merge_orders(lines: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the record with the highest ``line_id`` per order; return all orders with their ``change_kind``."""
    store = Store(lines.sparkSession, output_dir)
    delivery = Delivery(
        "order_text", claim_new_lines(store, "order_text", lines), PLAIN_ORDERS_PARSER
    )
    incoming_orders, rejects = delivery.sift("line_id", *layouts.ORDERS.names)
    values = struct(*layouts.ORDERS.names[1:])
    latest_orders = incoming_orders.groupBy("order_id").agg(
        max_by(values, "line_id").alias("new"), F.max("line_id").alias("line_id")
    )
    existing_orders = lookup_by_key(store, ORDERS, incoming_orders, "order_id")
    previous_revisions = existing_orders.select(
        "order_id", values.alias("old"), col("line_id").alias("old_line_id")
    )
    merge_action = (
        when(isnull("old"), "inserted")
        .when(equal_null("new", "old"), "unchanged")
        .otherwise("updated")
    )
    changes = (
        latest_orders.join(previous_revisions, "order_id", "left")
        .filter("old_line_id IS NULL OR line_id > old_line_id")
        .select(
            "order_id",
            "new.*",
            "line_id",
            merge_action.alias("change_kind"),
            lit(store.version + 1).alias("commit_no"),
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.append(ORDERS, changes),
        lambda: append_to_quarantine(store, rejects),
    )
    store.commit()
    change_kind = when(col("commit_no") == store.version, col("change_kind")).otherwise(
        "unchanged"
    )
    return store.read(ORDERS).select(
        *layouts.ORDERS.names, change_kind.alias("change_kind")
    )


def init_order_items(items: DataFrame, output_dir: str) -> None:
    """Initialize the target items table for later appends, deduplicating by ``order_item_id``."""
    store = Store(items.sparkSession, output_dir)
    deduplicated_items = items.dropDuplicates(["order_item_id"])
    store.replace(
        ORDER_ITEMS, deduplicated_items.withColumn("commit_no", lit(store.version + 1))
    )
    store.commit()


@cleaned_up()
def append_order_items(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append the first line of each new item id; return all items with ``is_new`` and ``conflicting_lines``.

    Lines with identical values are grouped into one variant of their id. The conflict count is then the
    id's total line count minus that of the retained variant, which avoids joining individual lines.
    """
    store = Store(lines.sparkSession, output_dir)
    columns = layouts.ORDER_ITEMS.names
    delivery = Delivery(
        "order_item_text",
        claim_new_lines(store, "order_item_text", lines),
        PLAIN_ORDER_ITEMS_PARSER,
    )
    incoming_items, rejects = delivery.sift("line_id", *columns)
    variants = (
        incoming_items.unionByName(
            lookup_by_key(store, ORDER_ITEMS, incoming_items, "order_item_id"),
            allowMissingColumns=True,
        )
        .withColumns({column: to_cents(column) for column in _MONEY_COLUMNS})
        .groupBy(*columns)
        .agg(
            count("line_id").alias("lines"),
            F.min("line_id").alias("line_id"),
            (count("commit_no") == 0).alias("is_new"),
        )
    )
    retained_variant = min_by(
        struct(*columns, "lines", "is_new"), struct("is_new", "line_id")
    )
    deduplicated_items = materialize(
        variants.groupBy("order_item_id")
        .agg(retained_variant.alias("kept"), F.sum("lines").alias("all_lines"))
        .select(
            "kept.*", (col("all_lines") - col("kept.lines")).alias("conflicting_lines")
        )
    )

    new_items = deduplicated_items.filter("is_new").withColumns(
        {column: from_cents(column) for column in _MONEY_COLUMNS}
    )
    conflicts = deduplicated_items.filter("conflicting_lines > 0")
    run_concurrently(
        store.spark,
        lambda: store.append(
            ORDER_ITEMS, new_items.withColumn("commit_no", lit(store.version + 1))
        ),
        lambda: add_to_totals(
            store, ITEM_CONFLICTS, conflicts, ["order_item_id"], "conflicting_lines"
        ),
        lambda: append_to_quarantine(store, rejects),
    )
    store.commit()
    return (
        store.read(ORDER_ITEMS)
        .select(*columns, (col("commit_no") == store.version).alias("is_new"))
        .join(store.read(ITEM_CONFLICTS), "order_item_id", "left")
        .fillna(0, "conflicting_lines")
    )


def run_order_upsert(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert incoming order lines into the target table, seeding it from the loaded orders on the first run."""
    if not Store(spark, output_dir).version:
        init_orders(read_table(spark, data_dir, "retail_orders"), output_dir)
    return merge_orders(read_table(spark, data_dir, "order_text"), output_dir)


def run_order_item_append(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Append incoming item lines to the target table, seeding it from the loaded items on the first run."""
    if not Store(spark, output_dir).version:
        init_order_items(read_table(spark, data_dir, "retail_order_items"), output_dir)
    return append_order_items(
        read_table(spark, data_dir, "order_item_text"), output_dir
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming orders and return all orders, each marked inserted, updated or unchanged."""
    return run_order_upsert(spark, data_dir, new_scratch_path(spark, "merged-orders"))


def append_new_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming order items exactly once and return all items with their conflicting line counts."""
    return run_order_item_append(
        spark, data_dir, new_scratch_path(spark, "merged-items")
    )
