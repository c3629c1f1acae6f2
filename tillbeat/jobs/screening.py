"""Validate archived retail deliveries before loading, at line level or file level."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillbeat.concurrency import run_concurrently
from tillbeat.sources.deliveries import (
    PLAIN_CUSTOMERS_PARSER,
    PLAIN_ORDER_ITEMS_PARSER,
    PLAIN_ORDERS_PARSER,
    QUARANTINE,
    Delivery,
    write_quarantine,
)
from tillbeat.sources.layouts import BOOLEAN, LONG, STRING, build_schema
from tillbeat.sources.scratch import new_scratch_path
from tillbeat.sources.store import Store, Table
from tillbeat.sources.tables import read_table

PARSERS = {
    "customer_text": PLAIN_CUSTOMERS_PARSER,
    "order_text": PLAIN_ORDERS_PARSER,
    "order_item_text": PLAIN_ORDER_ITEMS_PARSER,
}

ACCEPTED_TABLES = {
    "customer_text": Table(
        "customers", build_schema(PLAIN_CUSTOMERS_PARSER.layout, file_name=STRING)
    ),
    "order_text": Table(
        "orders", build_schema(PLAIN_ORDERS_PARSER.layout, file_name=STRING)
    ),
    "order_item_text": Table(
        "order_items", build_schema(PLAIN_ORDER_ITEMS_PARSER.layout, file_name=STRING)
    ),
}
FILE_VERDICTS = Table(
    "file_verdicts",
    build_schema(
        source_table=STRING,
        file_name=STRING,
        line_count=LONG,
        malformed_count=LONG,
        first_bad_line_id=LONG,
        accepted=BOOLEAN,
    ),
)


def _read_retail_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    return [
        Delivery(source, read_table(spark, data_dir, source), parser)
        for source, parser in PARSERS.items()
    ]


def file_verdicts(delivery: Delivery) -> DataFrame:
    """Return one validation result per file; a file is accepted only if it has no malformed lines."""
    return (
        delivery.lines.withColumn(
            "bad_line_id", when(delivery.reading.is_malformed(), col("line_id"))
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count("bad_line_id").alias("malformed_count"),
            F.min("bad_line_id").alias("first_bad_line_id"),
        )
        .withColumns(
            {
                "source_table": lit(delivery.source),
                "accepted": col("malformed_count") == 0,
            }
        )
    )


def run_line_check(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Quarantine every retail line that would fail a strict run, with its rejection reason."""
    store = Store(spark, output_dir)
    write_quarantine(
        store,
        *[delivery.rejects() for delivery in _read_retail_deliveries(spark, data_dir)]
    )
    store.commit()
    return store.read(QUARANTINE).drop("line_no")


def _load_accepted(store: Store, delivery: Delivery) -> DataFrame:
    """Write the records from accepted files, and return the source table and file name of each row read back."""
    table = ACCEPTED_TABLES[delivery.source]
    accepted_files = store.read(FILE_VERDICTS).filter(
        col("accepted") & (col("source_table") == delivery.source)
    )
    accepted_lines = delivery.lines.join(accepted_files, "file_name", "left_semi")
    store.replace(table, delivery.reading.parsed(accepted_lines))
    return store.read(table).select(
        lit(delivery.source).alias("source_table"), "file_name"
    )


def run_file_gate(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load the retail files with no malformed lines, reject the others entirely, and report on each file."""
    deliveries = _read_retail_deliveries(spark, data_dir)
    store = Store(spark, output_dir)
    store.replace(
        FILE_VERDICTS, reduce(DataFrame.union, map(file_verdicts, deliveries))
    )
    loaded_dfs = run_concurrently(
        spark, *[partial(_load_accepted, store, delivery) for delivery in deliveries]
    )
    store.commit()

    join_keys = ["source_table", "file_name"]
    loaded_counts = (
        reduce(DataFrame.union, loaded_dfs)
        .groupBy(*join_keys)
        .agg(count("*").alias("loaded_rows"))
    )
    return (
        store.read(FILE_VERDICTS)
        .join(loaded_counts, join_keys, "left")
        .fillna(0, "loaded_rows")
    )


def rejected_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed retail line with its rejection reason, so that it can be fixed upstream."""
    return run_line_check(spark, data_dir, new_scratch_path(spark, "rejected-lines"))


def strict_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of a strict load for each raw retail file."""
    return run_file_gate(spark, data_dir, new_scratch_path(spark, "file-gate"))
