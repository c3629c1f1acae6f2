"""Sales by product, category and department.

The catalogue is joined only after the items have been aggregated to one row per product and month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
)

from tillbeat.functions.dates import month_key
from tillbeat.functions.money import from_cents
from tillbeat.functions.text import digits_as_id
from tillbeat.operators.ranking import top_n_per_group
from tillbeat.operators.subtotals import compute_subtotals
from tillbeat.plans import sales
from tillbeat.sources.tables import read_sales, read_tables

TOP_PRODUCTS = 5


def with_category(
    df: DataFrame, products: DataFrame, categories: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to the products on ``product_id``, and then to each product's category.

    ``product_category_id`` is a string, and matches a category only if it is all digits.
    """
    join_condition = digits_as_id("product_category_id") == col("category_id")
    return (
        df.join(products, "product_id", how)
        .join(categories, join_condition, how)
        .withColumnRenamed("category_department_id", "department_id")
    )


def department_totals(
    product_sales: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Roll up monthly revenue and units by category, by department and overall; unmatched sales have null ids."""
    grains = {
        "category": ["month", "department_id", "category_id"],
        "department": ["month", "department_id"],
        "month": ["month"],
    }
    totals = compute_subtotals(
        with_category(product_sales, products, categories, "left"),
        grains,
        ["cents", "units"],
    )
    return totals.join(departments, "department_id", "left").select(
        "grain",
        month_key("month").alias("month_key"),
        "department_id",
        "category_id",
        "department_name",
        from_cents("cents").alias("revenue"),
        "units",
    )


def find_best_sellers(
    product_sales: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    n: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return the products in the top ``n`` dense ranks by units sold, per category and month."""
    categorized = with_category(product_sales, products, categories, "inner")
    return top_n_per_group(
        categorized, ["month", "category_id"], "units", n, ties="dense_rank"
    ).select(
        month_key("month").alias("month_key"),
        "category_id",
        "product_id",
        "product_name",
        "units",
        col("rank").alias("units_rank"),
        col("dense_rank").alias("units_dense_rank"),
    )


def find_unsold_products(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per product and trading month without sales, with the latest earlier month in which it sold.

    The collected arrays are bounded by the number of calendar months.
    """
    trading_months = (
        sales.with_valid_order_day(orders)
        .select("month")
        .distinct()
        .agg(collect_list("month"))
        .scalar()
    )
    sold_months = (
        sales.product_sales_by_month(orders, items)
        .groupBy("product_id")
        .agg(collect_list("month").alias("sold"))
    )
    last_sold = array_max(F.filter("sold", lambda month: month < col("month")))
    return (
        products.join(sold_months, "product_id", "left")
        .withColumn("unsold", array_except(trading_months, coalesce("sold", array())))
        .withColumn("month", explode("unsold"))
        .withColumn("last_sold", last_sold)
        .select(
            month_key("month").alias("month_key"),
            "product_id",
            "product_name",
            month_key("last_sold").alias("last_sold_month"),
        )
    )


def department_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and units by category, with department and month totals."""
    catalogue = read_tables(
        spark, data_dir, "retail_products", "retail_categories", "retail_departments"
    )
    return department_totals(
        sales.product_sales_by_month(*read_sales(spark, data_dir)), *catalogue
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, *, n: int = TOP_PRODUCTS
) -> DataFrame:
    """Report the best-selling products per category and month, with both rank and dense rank."""
    catalogue = read_tables(spark, data_dir, "retail_products", "retail_categories")
    return find_best_sellers(
        sales.product_sales_by_month(*read_sales(spark, data_dir)), *catalogue, n
    )


def unsold_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalogue products with no orders in each month."""
    return find_unsold_products(
        *read_tables(
            spark, data_dir, "retail_orders", "retail_order_items", "retail_products"
        )
    )
