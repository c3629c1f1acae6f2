"""Input tables, each stored in the data folder as a ``<name>.parquet`` file or folder.

If orders or items have been merged into a sibling output folder ``<name>``, the merged table takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbeat.sources import layouts
from tillbeat.sources.files import Files
from tillbeat.sources.store import Store, Table

LOADED_SCHEMAS = {
    "retail_customers": layouts.CUSTOMERS,
    "retail_orders": layouts.ORDERS,
    "retail_order_items": layouts.ORDER_ITEMS,
    "retail_products": layouts.PRODUCTS,
    "retail_categories": layouts.CATEGORIES,
    "retail_departments": layouts.DEPARTMENTS,
    "crimes": layouts.CRIMES,
}

SCHEMAS = {
    **LOADED_SCHEMAS,
    "audited_orders": layouts.AUDITED_ORDERS,
    "audited_order_items": layouts.ORDER_ITEMS,
    "customer_text": layouts.LINES,
    "order_text": layouts.LINES,
    "order_item_text": layouts.LINES,
    "crime_text": layouts.LINES,
    "catalog_text": layouts.LINES,
}

# Input tables that a merge can update, mapped to their table definitions in its output folder.
MERGED_TABLES = {
    "retail_orders": Table("orders", layouts.ORDERS, revised_by="order_id"),
    "retail_order_items": Table("order_items", layouts.ORDER_ITEMS),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def is_merged(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a merged version of the table has been committed in the data folder."""
    return name in MERGED_TABLES and bool(
        Store(spark, f"{data_dir}/{name}").folders(MERGED_TABLES[name])
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, including files in subfolders."""
    if is_merged(spark, data_dir, name):
        return Store(spark, f"{data_dir}/{name}").read(MERGED_TABLES[name])
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_path(data_dir, name), recursiveFileLookup=True
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_sales(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read orders and order items, the inputs to every revenue report."""
    return read_tables(spark, data_dir, "retail_orders", "retail_order_items")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in the data folder."""
    return Files(spark, str(data_dir)).exists(table_path(data_dir, name))


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the input tables present in the data folder."""
    return [name for name in SCHEMAS if has_table(spark, data_dir, name)]


def read_archived(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a line table with the archive's extra columns (null for non-archive tables). A missing table is empty."""
    if not has_table(spark, data_dir, name):
        return spark.createDataFrame([], layouts.ARCHIVED_LINES).limit(0)
    return spark.read.schema(layouts.ARCHIVED_LINES).parquet(
        table_path(data_dir, name), recursiveFileLookup=True
    )


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register each named table as a temp view of the same name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
