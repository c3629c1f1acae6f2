"""Market basket analysis. A basket is the set of distinct products in one order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, try_divide

from tillbeat.operators.cooccurrence import Baskets
from tillbeat.operators.itemsets import frequent_itemsets
from tillbeat.operators.membership import distinct_count
from tillbeat.sources.tables import read_table

TOP_PARTNERS = 5
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_ONE_IN = 500


def to_basket_items(items: DataFrame) -> DataFrame:
    """Project order items to (``basket``, ``item``) rows, which may contain duplicates."""
    return items.selectExpr(
        "order_item_order_id AS basket", "order_item_product_id AS item"
    )


def find_copurchased_products(items: DataFrame, n: int = TOP_PARTNERS) -> DataFrame:
    """Return each product's ``n`` most frequently co-purchased products, with confidence and lift."""
    baskets = Baskets.gather(to_basket_items(items))
    item_counts = baskets.item_counts()
    confidence = col("together") / col("baskets")
    return (
        baskets.top_partners(n)
        .join(item_counts, "item")
        .join(item_counts.toDF("partner", "partner_baskets"), "partner")
        .select(
            col("item").alias("product_id"),
            col("partner").alias("other_product_id"),
            col("place").alias("pair_rank"),
            col("together").alias("together_count"),
            confidence.alias("confidence"),
            (confidence * baskets.count / col("partner_baskets")).alias("lift"),
        )
    )


def find_frequent_product_sets(
    items: DataFrame,
    min_count: int = MIN_SUPPORT_COUNT,
    one_in: int = MIN_SUPPORT_ONE_IN,
) -> DataFrame:
    """Return all product sets found in at least ``min_count`` baskets and with support of at least ``1 / one_in``."""
    basket_items = to_basket_items(items)
    num_baskets = distinct_count(basket_items, "basket")
    return frequent_itemsets(
        basket_items, max(min_count, math.ceil(num_baskets / one_in))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("basket_count"),
        try_divide("baskets", lit(num_baskets)).alias("support"),
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, *, n: int = TOP_PARTNERS
) -> DataFrame:
    """Report the ``n`` products (five by default) most often ordered with each product."""
    return find_copurchased_products(
        read_table(spark, data_dir, "retail_order_items"), n
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, one_in: int = MIN_SUPPORT_ONE_IN
) -> DataFrame:
    """Report all product sets, of any size, that are frequently ordered together."""
    return find_frequent_product_sets(
        read_table(spark, data_dir, "retail_order_items"), one_in=one_in
    )
