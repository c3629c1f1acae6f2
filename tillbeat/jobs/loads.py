"""Load directories of text files into typed tables.

Loads are idempotent: each one commits the table and its quarantine together, overwriting any earlier
load into the same output directory. The input is read and validated once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from tillbeat.functions.dates import month_key, real_day, real_time
from tillbeat.sources import deliveries, layouts
from tillbeat.sources.deliveries import (
    Delivery,
    read_crime_delivery,
    customer_files,
    item_files,
    order_files,
    write_with_quarantine,
)
from tillbeat.sources.layouts import DATE, STRING, TIMESTAMP_NTZ, build_schema
from tillbeat.sources.scratch import cleaned_up
from tillbeat.sources.store import Table, by_month
from tillbeat.sources.tables import read_table
from tillbeat.sources.textfiles import TextFiles, run_on_archived

_TIMESTAMPED_CRIME_SCHEMA = StructType(
    [
        (
            StructField("occurred_at", TIMESTAMP_NTZ)
            if field.name == "crime_date"
            else field
        )
        for field in layouts.CRIMES
    ]
)

ORDERS = Table(
    "orders", build_schema(layouts.ORDERS, order_day=DATE, month_key=STRING), by_month()
)
ORDER_ITEMS = Table("order_items", layouts.ORDER_ITEMS)
CUSTOMERS = Table("customers", layouts.CUSTOMERS)
CRIMES = Table(
    "crimes", build_schema(_TIMESTAMPED_CRIME_SCHEMA, month_key=STRING), by_month()
)
PRODUCTS = Table("products", layouts.PRODUCTS)
CATEGORIES = Table("categories", layouts.CATEGORIES)
DEPARTMENTS = Table("departments", layouts.DEPARTMENTS)


def _publish(
    table: Table, records: DataFrame, rejects: DataFrame, output_dir: str, strict: bool
) -> DataFrame:
    store = write_with_quarantine(output_dir, table, records, rejects, strict=strict)
    store.commit()
    return store.read(table)


@cleaned_up()
def run_order_load(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load order files, partitioned by month; orders with an invalid date are kept with a null day and month."""
    orders, rejects = order_files(spark, input_dir).sift()
    dated_orders = orders.withColumn("order_day", real_day("order_date"))
    return _publish(
        ORDERS,
        dated_orders.withColumn("month_key", month_key("order_day")),
        rejects,
        output_dir,
        strict,
    )


@cleaned_up()
def run_order_item_load(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load order item files, the largest input, without shuffling the records."""
    return _publish(
        ORDER_ITEMS, *item_files(spark, input_dir).sift(), output_dir, strict
    )


@cleaned_up()
def run_customer_load(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load customer files, parsing each quoted address as a single field."""
    delivery = customer_files(spark, input_dir, deliveries.QUOTED_CUSTOMERS_PARSER)
    return _publish(CUSTOMERS, *delivery.sift(), output_dir, strict)


@cleaned_up()
def run_crime_load(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load crime files, partitioned by month, honouring quotes and dropping headers; invalid values become null."""
    crimes, rejects = read_crime_delivery(spark, input_dir).sift()
    timestamped_crimes = crimes.withColumn("occurred_at", real_time("crime_date"))
    return _publish(
        CRIMES,
        timestamped_crimes.withColumn("month_key", month_key("occurred_at")),
        rejects,
        output_dir,
        strict,
    )


@cleaned_up()
def run_product_load(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load the product file."""
    delivery = Delivery.of_files(
        "product_text",
        TextFiles.read(spark, input_dir),
        deliveries.PLAIN_PRODUCTS_PARSER,
    )
    return _publish(PRODUCTS, *delivery.sift(), output_dir, strict)


@cleaned_up()
def run_category_tree_load(
    spark: SparkSession,
    categories_dir: str,
    departments_dir: str,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Load the category and department files, and return their hierarchy as a full outer join."""
    categories, departments = (
        Delivery.of_files(source, TextFiles.read(spark, input_dir), parser).sift()
        for source, input_dir, parser in (
            ("category_text", categories_dir, deliveries.PLAIN_CATEGORIES_PARSER),
            ("department_text", departments_dir, deliveries.PLAIN_DEPARTMENTS_PARSER),
        )
    )
    rejects = categories.rejects, departments.rejects
    store = write_with_quarantine(
        output_dir, CATEGORIES, categories.records, *rejects, strict=strict
    )
    store.replace(DEPARTMENTS, departments.records)
    store.commit()
    stored_categories = store.read(CATEGORIES).withColumnRenamed(
        "category_department_id", "department_id"
    )
    return store.read(DEPARTMENTS).join(stored_categories, "department_id", "full")


def _read_catalog_files(
    spark: SparkSession, data_dir: str, *file_names: str
) -> list[DataFrame]:
    lines = read_table(spark, data_dir, "catalog_text")
    return [lines.filter(col("file_name") == file_name) for file_name in file_names]


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order files into a typed table partitioned by month."""
    return run_on_archived(run_order_load, read_table(spark, data_dir, "order_text"))


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order item files into a typed table."""
    return run_on_archived(
        run_order_item_load, read_table(spark, data_dir, "order_item_text")
    )


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw customer files into a typed table."""
    return run_on_archived(
        run_customer_load, read_table(spark, data_dir, "customer_text")
    )


def load_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw crime files into a typed table partitioned by month."""
    return run_on_archived(run_crime_load, read_table(spark, data_dir, "crime_text"))


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw product file into a typed table."""
    return run_on_archived(
        run_product_load, *_read_catalog_files(spark, data_dir, "products.txt")
    )


def load_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category hierarchy from the raw category and department files."""
    files = _read_catalog_files(spark, data_dir, "categories.txt", "departments.txt")
    return run_on_archived(run_category_tree_load, *files)
