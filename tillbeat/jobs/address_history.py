"""Customer address history as a type 2 slowly changing dimension (SCD2) with numbered versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tillbeat.concurrency import run_concurrently
from tillbeat.functions.text import empty_as_null
from tillbeat.operators.changes import filter_state_changes
from tillbeat.operators.merging import append_to_log, lookup_by_key
from tillbeat.operators.ordered import Bands
from tillbeat.sources.deliveries import (
    QUOTED_CUSTOMERS_PARSER,
    Delivery,
    append_to_quarantine,
)
from tillbeat.sources.layouts import INT, LONG, STRING, select_fields, build_schema
from tillbeat.sources.scratch import cleaned_up, materialize, new_scratch_path
from tillbeat.sources.store import Store, Table, by_id
from tillbeat.sources.tables import read_table
from tillbeat.sources.taken_lines import claim_new_lines

ADDRESS_COLUMNS = (
    "customer_street",
    "customer_city",
    "customer_state",
    "customer_zipcode",
)
HISTORY = Table(
    "address_history",
    build_schema(
        customer_id=LONG,
        version_no=INT,
        **dict.fromkeys(ADDRESS_COLUMNS, STRING),
        from_line_id=LONG,
        to_line_id=LONG
    ),
    by_id("customer_id"),
    revised_by="customer_id",
)
ADDRESS_LOG = Table(
    "address_log",
    select_fields(HISTORY.schema, "customer_id", *ADDRESS_COLUMNS, "from_line_id"),
    by_id("customer_id"),
)


def init_address_history(customers: DataFrame, output_dir: str) -> None:
    """Write each customer's current address as version 1, converting empty strings to null."""
    store = Store(customers.sparkSession, output_dir)
    initial_versions = customers.withColumns(
        {column: empty_as_null(column) for column in ADDRESS_COLUMNS}
    ).withColumns(
        {"version_no": lit(1), "from_line_id": lit(None), "to_line_id": lit(None)}
    )
    store.replace(HISTORY, initial_versions)
    store.commit()


@cleaned_up()
def merge_addresses(lines: DataFrame, output_dir: str) -> DataFrame:
    """Add a version for each incoming line that changes a customer's address, and return the history.

    Every line is logged, even a no-op, because a late-arriving earlier line can turn it into a change. Versions for
    the customers in this delivery are recomputed from the log and appended; all other rows are left untouched.
    """
    store = Store(lines.sparkSession, output_dir)
    delivery = Delivery(
        "customer_text",
        claim_new_lines(store, "customer_text", lines),
        QUOTED_CUSTOMERS_PARSER,
    )
    valid_records, rejects = delivery.sift(
        "customer_id", *ADDRESS_COLUMNS, col("line_id").alias("from_line_id")
    )
    incoming, existing = append_to_log(store, ADDRESS_LOG, valid_records, "customer_id")
    events = incoming.unionByName(existing)
    baseline = (
        lookup_by_key(store, HISTORY, incoming, "customer_id")
        .filter(isnull("from_line_id"))
        .select(events.columns)
    )
    bands = Bands.where_crowded(events, ["customer_id"], "from_line_id")
    changes = materialize(
        filter_state_changes(baseline, events, bands, ADDRESS_COLUMNS).drop("before")
    ).withColumn("one", lit(1))
    versions = bands.along(
        changes, sum_before={"earlier": "one"}, following={"to_line_id": "from_line_id"}
    )
    run_concurrently(
        store.spark,
        lambda: store.append(
            HISTORY, versions.withColumn("version_no", col("earlier") + 1)
        ),
        lambda: append_to_quarantine(store, rejects),
    )
    store.commit()
    return store.read(HISTORY)


def run_address_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge incoming customer lines into the address history, initializing it from the customers table if needed."""
    if not Store(spark, output_dir).version:
        init_address_history(
            read_table(spark, data_dir, "retail_customers"), output_dir
        )
    return merge_addresses(read_table(spark, data_dir, "customer_text"), output_dir)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's address versions, with the line ids that opened and closed them."""
    return run_address_history(
        spark, data_dir, new_scratch_path(spark, "address-history")
    )
