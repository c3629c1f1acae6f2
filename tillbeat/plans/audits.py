"""Data quality checks on report inputs: rows dropped by joins and values misread by naive parsing."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    split,
    struct,
    try_multiply,
)

from tillbeat.functions.dates import (
    cut_crime_month,
    cut_order_month,
    month_number,
    real_day,
    parse_timestamp_date,
)
from tillbeat.functions.money import from_cents, to_cents
from tillbeat.functions.text import digits_as_id, empty_as_null, folded
from tillbeat.operators.filtering import with_non_null_column
from tillbeat.plans.crime_counts import RESIDENCE
from tillbeat.sources import layouts
from tillbeat.sources.delimited import QuotedLineParser
from tillbeat.sources.tables import read_table, read_tables

# Each entry is (child table, foreign key, parent table, parent key).
FOREIGN_KEYS = (
    ("retail_orders", "order_customer_id", "retail_customers", "customer_id"),
    ("retail_order_items", "order_item_order_id", "retail_orders", "order_id"),
    ("retail_order_items", "order_item_product_id", "retail_products", "product_id"),
    ("retail_products", "product_category_id", "retail_categories", "category_id"),
    (
        "retail_categories",
        "category_department_id",
        "retail_departments",
        "department_id",
    ),
)

# The text columns that the reports group or filter by.
LABEL_COLUMNS = {
    "retail_orders": ["order_status"],
    "retail_customers": ["customer_state", "customer_city"],
    "crimes": ["primary_type", "location_description"],
}


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each ``foreign_key`` value with no matching ``parent_key`` in ``parent_df``, along with its row count."""
    join_key = (
        digits_as_id(foreign_key)
        if child_df.schema[foreign_key].dataType == layouts.STRING
        else col(foreign_key)
    )
    return (
        child_df.groupBy(foreign_key)
        .agg(count("*").alias("row_count"))
        .join(parent_df, join_key == col(parent_key), "left_anti")
        .select(
            lit(foreign_key).alias("reference_name"),
            col(foreign_key).cast("string").alias("missing_key"),
            "row_count",
        )
    )


def find_subtotal_mismatches(items: DataFrame) -> DataFrame:
    """Return the distinct items whose subtotal differs from quantity times price by a cent or more."""
    subtotal = col("stated")
    price = col("price")
    quantity = col("order_item_quantity")
    # The product can overflow 64 bits. That counts as a mismatch, so compute the expected value as a decimal.
    expected = price.cast("decimal(19,0)") * quantity
    return (
        items.withColumns(
            {
                "stated": to_cents("order_item_subtotal"),
                "price": to_cents("order_item_product_price"),
            }
        )
        .filter(~subtotal.eqNullSafe(try_multiply(price, quantity)))
        .select(
            "order_item_id",
            col("order_item_order_id").alias("order_id"),
            from_cents(subtotal).alias("subtotal"),
            from_cents(expected).alias("expected_subtotal"),
            from_cents(subtotal - expected).alias("difference"),
        )
        .dropDuplicates(["order_item_id"])
    )


def audit_month_keys(orders: DataFrame, crimes: DataFrame) -> DataFrame:
    """Count the total rows and invalid dates for each month key extracted from the raw date string."""

    def audit_table(
        table_name: str, df: DataFrame, raw_month_key: Column, parsed_date: Column
    ) -> DataFrame:
        counts = df.groupBy(raw_month_key.alias("cut_key")).agg(
            count("*").alias("row_count"),
            count_if(parsed_date.isNull()).alias("bad_date_count"),
        )
        month = month_number("cut_key").alias("month_number")
        return counts.select(
            lit(table_name).alias("source_table"),
            "cut_key",
            month,
            "row_count",
            "bad_date_count",
        )

    orders_audit = audit_table(
        "retail_orders", orders, cut_order_month("order_date"), real_day("order_date")
    )
    return orders_audit.union(
        audit_table(
            "crimes",
            crimes,
            cut_crime_month("crime_date"),
            parse_timestamp_date("crime_date"),
        )
    )


def count_misparsed_lines(lines: DataFrame) -> DataFrame:
    """Count, per crime type, the well-formed lines whose type or location changes when quotes are ignored."""

    def get_split_field(name: str) -> Column:
        return empty_as_null(get("split", layouts.CRIMES.names.index(name)))

    def is_misparsed(name: str) -> Column:
        return ~get_split_field(name).eqNullSafe(col(name))

    in_residence = col("location_description") == RESIDENCE
    return (
        QuotedLineParser(layouts.CRIMES)
        .records(lines, keep=["raw_line"])
        .withColumn("split", split("raw_line", ","))
        .groupBy(col("primary_type").alias("crime_type"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_misparsed("primary_type")).alias("type_misread"),
            count_if(is_misparsed("location_description")).alias("location_misread"),
            count_if(in_residence & is_misparsed("location_description")).alias(
                "residence_missed"
            ),
        )
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from the most common spelling (lowest on ties) only in ASCII case or space padding."""
    spellings = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    spellings = with_non_null_column(spellings, "label", folded("spelling"))
    canonical = spellings.groupBy("column_name", "label").agg(
        min_by("spelling", struct(-col("row_count"), "spelling")).alias(
            "usual_spelling"
        ),
        F.max("row_count").alias("usual_count"),
    )
    return (
        spellings.join(canonical, ["column_name", "label"])
        .filter("spelling != usual_spelling")
        .drop("label")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys with no matching record, which an inner join would silently drop."""
    orphans = (
        find_orphan_keys(
            read_table(spark, data_dir, child_table),
            foreign_key,
            read_table(spark, data_dir, parent_table),
            parent_key,
        )
        for child_table, foreign_key, parent_table, parent_key in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, orphans)


def subtotal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order items whose subtotal does not equal quantity times price."""
    return find_subtotal_mismatches(read_table(spark, data_dir, "retail_order_items"))


def month_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month keys assigned to orders and crimes with invalid dates."""
    return audit_month_keys(*read_tables(spark, data_dir, "retail_orders", "crimes"))


def crime_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crime lines that the text reports misparse by splitting on commas inside quotes."""
    return count_misparsed_lines(read_table(spark, data_dir, "crime_text"))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of statuses, locations and crime types, which the reports count as separate groups."""
    variants = (
        find_spelling_variants(read_table(spark, data_dir, name), columns)
        for name, columns in LABEL_COLUMNS.items()
    )
    return reduce(DataFrame.union, variants)
