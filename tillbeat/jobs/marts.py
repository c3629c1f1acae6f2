"""Denormalized and pre-aggregated sales marts, partitioned by month, for downstream reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, equal_null, lit

from tillbeat.functions.dates import cut_order_month, month_key, real_day
from tillbeat.functions.money import from_cents
from tillbeat.operators.merging import upsert
from tillbeat.operators.skew import Crowding, skew_join
from tillbeat.plans import sales
from tillbeat.plans.products import with_category
from tillbeat.sources.layouts import DATE, DOUBLE, INT, LONG, STRING, build_schema
from tillbeat.sources.scratch import new_scratch_path
from tillbeat.sources.store import Store, Table, by_month
from tillbeat.sources.tables import read_sales, read_tables

CUSTOMER_REVENUE = Table(
    "customer_revenue",
    build_schema(
        month_key=STRING,
        customer_id=LONG,
        total_revenue=DOUBLE,
        order_count=LONG,
        item_count=LONG,
    ),
    by_month(),
)
ITEM_FACTS = Table(
    "order_item_facts",
    build_schema(
        order_item_id=LONG,
        order_id=LONG,
        order_day=DATE,
        month_key=STRING,
        order_status=STRING,
        customer_id=LONG,
        customer_state=STRING,
        product_id=LONG,
        product_name=STRING,
        category_name=STRING,
        department_name=STRING,
        quantity=INT,
        subtotal=DOUBLE,
    ),
    by_month(),
)


def build_customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate revenue, order count and item count by customer and unvalidated month, for orders with items."""
    return (
        sales.order_revenue(orders, items)
        .groupBy(cut_order_month("order_date").alias("month_key"), "customer_id")
        .agg(
            from_cents(F.sum("cents")).alias("total_revenue"),
            count("*").alias("order_count"),
            F.sum("item_count").alias("item_count"),
        )
    )


def build_item_facts(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Build one denormalized row per distinct item; unmatched lookups leave their columns null.

    Customers are joined to orders rather than to the larger items table. The catalogue is joined
    last so that its long name columns aren't shuffled by the earlier joins.
    """
    order_headers = (
        sales.get_order_headers(orders)
        .withColumn("order_day", real_day("order_date"))
        .drop("order_date")
    )
    order_headers = skew_join(
        order_headers,
        customers.select("customer_id", "customer_state"),
        ["customer_id"],
        "left",
    )
    line_items = items.selectExpr(
        "order_item_id",
        "order_item_order_id AS order_id",
        "order_item_product_id AS product_id",
        "order_item_quantity AS quantity",
        "order_item_subtotal AS subtotal",
    )
    skew = Crowding.measure(line_items, ["order_id"])
    enriched_items = skew.join(
        skew.gathered(line_items, ["order_id"]).distinct(),
        order_headers,
        ["order_id"],
        "left",
    )
    return (
        with_category(enriched_items, products, categories, "left")
        .join(departments, "department_id", "left")
        .withColumn("month_key", month_key("order_day"))
        .select(ITEM_FACTS.schema.names)
    )


def run_customer_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    month: str | None = None,
    undated: bool = False,
) -> DataFrame:
    """Write monthly revenue per customer, or overwrite only the given month or the undated (null) month."""
    if undated and month is not None:
        raise ValueError("choose either a month or the undated orders")
    orders, items = read_sales(spark, data_dir)
    store = Store(spark, output_dir)
    if month is None and not undated:
        store.replace(CUSTOMER_REVENUE, build_customer_revenue(orders, items))
    else:
        target_month = lit(month).cast(STRING)
        revenue = build_customer_revenue(
            orders.filter(equal_null(cut_order_month("order_date"), target_month)),
            items,
        )
        keys_to_replace = spark.range(1).select(target_month.alias("month_key"))
        upsert(
            store, CUSTOMER_REVENUE, revenue, ["month_key"], instead_of=keys_to_replace
        )
    store.commit()
    return store.read(CUSTOMER_REVENUE)


def run_item_facts(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Join all six retail tables and overwrite the order item fact table."""
    dimension_tables = (
        "retail_customers",
        "retail_products",
        "retail_categories",
        "retail_departments",
    )
    store = Store(spark, output_dir)
    store.replace(
        ITEM_FACTS,
        build_item_facts(
            *read_sales(spark, data_dir),
            *read_tables(spark, data_dir, *dimension_tables)
        ),
    )
    store.commit()
    return store.read(ITEM_FACTS)


def monthly_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per customer, the base table for top-customer rankings."""
    return run_customer_revenue(
        spark, data_dir, new_scratch_path(spark, "customer-revenue")
    )


def order_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order item enriched with its order, customer, product, category and department."""
    return run_item_facts(spark, data_dir, new_scratch_path(spark, "item-facts"))
