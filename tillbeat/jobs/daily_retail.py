"""Daily retail job: merge incoming customers, orders and order items, then rebuild both retail reports.

The three tables, both reports and the quarantine are committed atomically, so the reports always reflect a consistent
snapshot. Each stored row tracks its source line id, so merges are idempotent and tolerate late or out-of-order files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, min_by, struct, when

from tillbeat.concurrency import run_concurrently
from tillbeat.jobs.retail_reports import INACTIVE_CUSTOMERS, TOP_CUSTOMER_RANKS
from tillbeat.operators.merging import lookup_by_key
from tillbeat.plans import sales
from tillbeat.plans.inactivity import never_ordered
from tillbeat.plans.top_customers import in_report_order, top_unique_by_rank
from tillbeat.sources.delimited import LineParser
from tillbeat.sources.deliveries import (
    PLAIN_ORDER_ITEMS_PARSER,
    PLAIN_ORDERS_PARSER,
    QUOTED_CUSTOMERS_PARSER,
    Delivery,
    append_to_quarantine,
)
from tillbeat.sources.layouts import LONG, build_schema
from tillbeat.sources.scratch import cleaned_up, new_scratch_path
from tillbeat.sources.store import Store, Table, by_id
from tillbeat.sources.tables import has_table, read_archived, read_table
from tillbeat.sources.taken_lines import claim_new_lines
from tillbeat.sources.textfiles import split_into_two_deliveries


@dataclass(frozen=True)
class Feed:
    """A target table, the base table for its initial load, and the line table that supplies its updates.

    With ``last_wins``, the row with the highest line id is upserted for each key. Otherwise the row from the
    initial load is kept or, if there is none, the row with the lowest line id.
    """

    name: str
    loaded: str
    source: str
    reading: LineParser
    last_wins: bool

    @property
    def key(self) -> str:
        return self.reading.layout.names[0]

    @property
    def table(self) -> Table:
        return Table(
            self.name,
            build_schema(self.reading.layout, line_id=LONG),
            by_id(self.key),
            revised_by=self.key,
        )

    def start(self, store: Store, data_dir: str) -> None:
        df = read_table(store.spark, data_dir, self.loaded)
        store.replace(
            self.table, df if self.last_wins else df.dropDuplicates([self.key])
        )

    def merge(self, store: Store, lines: DataFrame) -> DataFrame:
        """Upsert incoming records that are new or take precedence over the stored row; return the malformed lines."""
        delivery = Delivery(
            self.source, claim_new_lines(store, self.source, lines), self.reading
        )
        valid_records, rejects = delivery.sift(*self.table.schema.names)
        agg_func = max_by if self.last_wins else min_by
        # Rows from the initial load have a null line_id; wrapped in a struct, it sorts before all delivered line ids.
        existing = lookup_by_key(store, self.table, valid_records, self.key).select(
            self.key, "line_id"
        )
        candidates = valid_records.withColumn("is_new", lit(True)).unionByName(
            existing, allowMissingColumns=True
        )
        deduped = candidates.groupBy(self.key).agg(
            agg_func(struct(*candidates.columns), struct("line_id")).alias("row")
        )
        store.append(self.table, deduped.select("row.*").filter("is_new"))
        return rejects


FEEDS = (
    Feed(
        "customers",
        "retail_customers",
        "customer_text",
        QUOTED_CUSTOMERS_PARSER,
        last_wins=True,
    ),
    Feed("orders", "retail_orders", "order_text", PLAIN_ORDERS_PARSER, last_wins=True),
    Feed(
        "order_items",
        "retail_order_items",
        "order_item_text",
        PLAIN_ORDER_ITEMS_PARSER,
        last_wins=False,
    ),
)


def _write_reports(store: Store) -> None:
    customers, orders, items = (store.read(feed.table) for feed in FEEDS)
    top_customers = top_unique_by_rank(
        sales.revenue_by_month_key(sales.order_revenue(orders, items)), customers
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(INACTIVE_CUSTOMERS, never_ordered(customers, orders)),
        lambda: store.replace(TOP_CUSTOMER_RANKS, in_report_order(top_customers)),
    )


def init_retail_tables(store: Store, data_dir: str) -> None:
    """Run the initial load of customers, orders and deduplicated order items, and publish both reports."""
    run_concurrently(
        store.spark, *[partial(feed.start, store, data_dir) for feed in FEEDS]
    )
    _write_reports(store)
    store.commit()


@cleaned_up()
def merge_retail(store: Store, lines: Sequence[DataFrame]) -> None:
    """Merge customer, order and item lines, and publish both reports from the merged tables."""
    merges = [
        partial(feed.merge, store, feed_lines)
        for feed, feed_lines in zip(FEEDS, lines, strict=True)
    ]
    rejects = reduce(DataFrame.union, run_concurrently(store.spark, *merges))
    run_concurrently(
        store.spark,
        lambda: _write_reports(store),
        lambda: append_to_quarantine(store, rejects),
    )
    store.commit()


def snapshot_reports(store: Store) -> DataFrame:
    """Return a snapshot of both reports with ``report_name``, ``month_key``, ``customer_id`` and ``total_revenue``."""
    reports = TOP_CUSTOMER_RANKS, INACTIVE_CUSTOMERS
    top, inactive = (
        store.read(table).withColumn("report_name", lit(table.name))
        for table in reports
    )
    snapshot = top.unionByName(inactive, allowMissingColumns=True)
    return snapshot.select("report_name", "month_key", "customer_id", "total_revenue")


def diff_report_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every report entry in either snapshot, with a presence flag and revenue for each snapshot."""
    combined = before.withColumn("time", lit("before")).union(
        after.withColumn("time", lit("after"))
    )
    conditions = {label: col("time") == label for label in ("before", "after")}
    return combined.groupBy("report_name", "month_key", "customer_id").agg(
        *[bool_or(cond).alias(f"listed_{label}") for label, cond in conditions.items()],
        *[
            F.max(when(cond, col("total_revenue"))).alias(f"revenue_{label}")
            for label, cond in conditions.items()
        ],
    )


def run_daily_retail(
    spark: SparkSession, delivery_dir: str, store_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Merge a folder's archived retail lines into the store, publish both reports, and show who entered or left them.

    A new store starts from the loaded tables of the data folder, which by default is the delivery folder.
    """
    if not any(has_table(spark, delivery_dir, feed.source) for feed in FEEDS):
        raise ValueError(f"{delivery_dir} holds no archived retail lines")
    store = Store(spark, store_dir)
    if not store.version:
        init_retail_tables(store, data_dir or delivery_dir)
    before = snapshot_reports(store)
    merge_retail(
        store, [read_archived(spark, delivery_dir, feed.source) for feed in FEEDS]
    )
    return diff_report_snapshots(before, snapshot_reports(store))


def daily_retail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files in two batches and return a before/after comparison of both retail reports."""
    store = Store(spark, new_scratch_path(spark, "daily-retail"))
    init_retail_tables(store, data_dir)
    before = snapshot_reports(store)
    for delivery in split_into_two_deliveries(
        *(read_archived(spark, data_dir, feed.source) for feed in FEEDS)
    ):
        merge_retail(store, delivery)
    return diff_report_snapshots(before, snapshot_reports(store))
