"""Recommend products to each customer using a category affinity model.

A purchase is modelled as the choice of a category and then of a product within it. The first follows
the customer's category distribution, smoothed towards the global one; the second follows the
product's share of its category. Products within a category therefore rank the same for all customers,
and a customer's best offers lie near the top of a few popularity-ranked candidate pools. Scoring only
those candidates gives the same offers as scoring every customer against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from tillbeat.functions.text import digits_as_id
from tillbeat.operators.ranking import limit_per_group
from tillbeat.operators.skew import skew_join
from tillbeat.plans import sales
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_tables

CUTOFF = date(2023, 7, 1)
OFFERS_PER_CUSTOMER = 10
# Prior strength of the global category distribution, as a pseudo-count of a customer's purchases.
PRIOR_PURCHASES = 20

# Sentinel ids for two extra candidate pools; real category ids are never negative.
_UNCATEGORISED, _WHOLE_CATALOGUE = -1, -2


def count_purchases(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Count purchases per customer and catalogue product before ``cutoff``, excluding returns."""
    past_orders = (
        sales.with_valid_order_day(orders)
        .filter(col("order_day") < cutoff)
        .select("order_id", "customer_id")
    )
    purchase_lines = (
        sales.get_order_lines(items)
        .filter("quantity > 0")
        .select("order_id", "product_id")
    )
    return (
        skew_join(purchase_lines, past_orders, ["order_id"])
        .groupBy("customer_id", "product_id")
        .agg(count("*").alias("purchases"))
        .join(products, "product_id", "left_semi")
        .select("customer_id", "product_id", "purchases")
    )


def _build_candidate_pools(products: DataFrame) -> DataFrame:
    """Assign each product to two candidate pools (``shelf``): its category and the whole catalogue."""
    category = coalesce(digits_as_id("product_category_id"), lit(_UNCATEGORISED))
    return products.select(
        "product_id", explode(array(category, lit(_WHOLE_CATALOGUE))).alias("shelf")
    )


def _rank_by_popularity(purchase_counts: DataFrame, pools: DataFrame) -> DataFrame:
    """Rank the products in each pool by purchase count (``sold``), adding ``position`` and the pool's total."""
    popularity = purchase_counts.groupBy("product_id").agg(
        F.sum("purchases").alias("sold")
    )
    pool_window = Window.partitionBy("shelf")
    return (
        pools.join(popularity, "product_id", "left")
        .fillna(0, "sold")
        .withColumn(
            "position",
            row_number().over(pool_window.orderBy(desc("sold"), "product_id")),
        )
        .withColumn("shelf_sold", greatest(F.sum("sold").over(pool_window), lit(1)))
    )


def best_offers(
    purchase_counts: DataFrame,
    products: DataFrame,
    n: int = OFFERS_PER_CUSTOMER,
    prior: float = PRIOR_PURCHASES,
) -> DataFrame:
    """Return the top ``n`` products not yet purchased for each customer in ``purchase_counts``.

    A customer has at most one row per catalogue product, so all steps can reuse a single shuffle by customer.
    """
    purchase_counts = materialize(purchase_counts)
    pools = _build_candidate_pools(products)
    ranked_products = materialize(_rank_by_popularity(purchase_counts, pools))
    (total_purchases,) = ranked_products.agg(F.max("shelf_sold")).first()

    customer_affinity = when(
        col("shelf") != _WHOLE_CATALOGUE, F.sum("purchases") / F.max("shelf_sold")
    ).otherwise(0)
    affinities = (
        purchase_counts.repartition("customer_id")
        .join(ranked_products.select("product_id", "shelf", "shelf_sold"), "product_id")
        .groupBy("customer_id", "shelf")
        .agg(
            (customer_affinity + prior / (total_purchases or 1)).alias("taste"),
            collect_list("product_id").alias("owned"),
        )
        .withColumn("depth", size("owned") + n)
    )

    # The top size(owned) + n products of a pool include at least n that the customer has not purchased,
    # so the score at that depth is a lower bound for every offer, whichever pool it comes from.
    sales_at_depth = ranked_products.selectExpr(
        "shelf", "position AS depth", "sold AS sold_at_depth"
    )
    score_threshold = F.max(col("taste") * coalesce("sold_at_depth", lit(0))).over(
        Window.partitionBy("customer_id")
    )
    score = col("taste") * col("sold")
    candidates = (
        affinities.join(sales_at_depth, ["shelf", "depth"], "left")
        .withColumn("bar", score_threshold)
        .withColumn("position", explode(sequence(lit(1), "depth")))
        .join(ranked_products, ["shelf", "position"])
        .filter((score >= col("bar")) & ~array_contains("owned", col("product_id")))
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
    )
    offers = limit_per_group(
        candidates, ["customer_id"], "score", n, tie_break="product_id"
    )
    return offers.select("customer_id", col("place").alias("offer_rank"), "product_id")


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    n: int = OFFERS_PER_CUSTOMER
) -> DataFrame:
    """Recommend ``n`` products to each customer based on purchases before ``cutoff``."""
    orders, items, products = read_tables(
        spark, data_dir, "retail_orders", "retail_order_items", "retail_products"
    )
    return best_offers(count_purchases(orders, items, products, cutoff), products, n)
