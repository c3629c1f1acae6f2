"""Detect orders that are anomalous for their customer.

Each order is compared with a leave-one-out baseline of the customer's other orders, so an outlier
cannot inflate its own baseline. For customers with few orders, the mean and variance are shrunk
towards those of the population, as in a normal model with a conjugate prior. A large order is
therefore typical for a bulk buyer but anomalous for a small buyer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    sinh,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
)

from tillbeat.functions.money import from_cents, to_cents
from tillbeat.operators.skew import skew_join
from tillbeat.plans import sales
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_tables

ANOMALY_THRESHOLD = 3.5
# Prior strengths of the population mean and variance, as pseudo-counts of a customer's orders.
PRIOR_MEAN_ORDERS = 1
PRIOR_VARIANCE_ORDERS = 4
# Minimum standard deviation of each order feature, so that negligible differences are never flagged.
FEATURE_SCALES = {"amount": 0.25, "units": 0.25, "lines": 0.25, "list_price_gap": 0.05}


def build_order_features(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute ``cents``, log-scaled size features and the deviation from list price for each order with items."""
    list_prices = products.filter("product_price > 0").select(
        "product_id", to_cents("product_price").alias("list_cents")
    )
    line_list_cents = col("quantity") * col("list_cents").cast("double")
    price_gap = try_divide(
        F.sum(col("cents") - line_list_cents), F.sum(F.abs(line_list_cents))
    )
    features = (
        sales.get_order_lines(items)
        .join(list_prices, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("cents").alias("cents"),
            asinh(from_cents(F.sum("cents"))).alias("amount"),
            log1p(F.sum(F.abs(col("quantity").cast("bigint")))).alias("units"),
            log(count("*")).alias("lines"),
            asinh(coalesce(price_gap, lit(0.0))).alias("list_price_gap"),
        )
    )
    return (
        sales.get_order_headers(orders)
        .select("order_id", "customer_id")
        .join(features, "order_id")
    )


def _predict_mean_and_stddev(feature: str) -> tuple[Column, Column]:
    """Return the leave-one-out predictive mean and standard deviation of a standardised feature for the customer."""
    in_baseline = col("is_habit").cast("int")
    value = in_baseline * col(feature)
    num_other_orders = col("orders") - in_baseline
    weight = num_other_orders + PRIOR_MEAN_ORDERS
    mean = (col(f"{feature}_sum") - value) / weight
    sum_squared_deviations = greatest(
        col(f"{feature}_squares") - value * value - weight * mean * mean, lit(0.0)
    )
    variance = (sum_squared_deviations + PRIOR_VARIANCE_ORDERS) / (
        num_other_orders + PRIOR_VARIANCE_ORDERS
    )
    return mean, sqrt(variance * (1 + 1 / weight))


def with_deviations(features: DataFrame) -> DataFrame:
    """Standardise the features, then add a signed ``<feature>_deviation`` for each and the order's ``usual_total``.

    An order's baseline consists of the same customer's other orders that are flagged ``is_habit``.
    """
    features = materialize(features)
    global_stats = (
        features.filter("is_habit")
        .agg(*[array(avg(feature), stddev_pop(feature)) for feature in FEATURE_SCALES])
        .first()
    )
    scales = {
        feature: (mean or 0.0, max(stddev or 0.0, min_stddev))
        for (feature, min_stddev), (mean, stddev) in zip(
            FEATURE_SCALES.items(), global_stats
        )
    }
    standardized = features.withColumns(
        {
            feature: (col(feature) - mean) / stddev
            for feature, (mean, stddev) in scales.items()
        }
    )
    in_baseline = col("is_habit").cast("int")
    customer_stats = standardized.groupBy("customer_id").agg(
        F.sum(in_baseline).alias("orders"),
        *[
            F.sum(in_baseline * col(feature)).alias(f"{feature}_sum")
            for feature in FEATURE_SCALES
        ],
        *[
            F.sum(in_baseline * F.pow(feature, 2)).alias(f"{feature}_squares")
            for feature in FEATURE_SCALES
        ],
    )

    predictions = {
        feature: _predict_mean_and_stddev(feature) for feature in FEATURE_SCALES
    }
    deviations = {
        f"{feature}_deviation": (col(feature) - mean) / stddev
        for feature, (mean, stddev) in predictions.items()
    }
    amount_mean, amount_stddev = scales["amount"]
    expected_total = F.round(
        sinh(predictions["amount"][0] * amount_stddev + amount_mean), 2
    )
    return skew_join(standardized, customer_stats, ["customer_id"]).withColumns(
        {**deviations, "usual_total": expected_total}
    )


def score_orders(
    features: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each order by its largest absolute feature deviation and include its expected total."""
    scores = [
        struct(
            F.abs(f"{feature}_deviation").alias("score"), lit(feature).alias("trait")
        )
        for feature in FEATURE_SCALES
    ]
    return (
        with_deviations(features.withColumn("is_habit", lit(True)))
        .withColumn("worst", greatest(*scores))
        .select(
            "order_id",
            "customer_id",
            from_cents("cents").alias("order_total"),
            "usual_total",
            F.round("worst.score", 4).alias("anomaly_score"),
            col("worst.trait").alias("main_trait"),
            (col("worst.score") > threshold).alias("is_unusual"),
        )
    )


def unusual_orders(
    spark: SparkSession, data_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every order with items against its customer's baseline and flag anomalies."""
    tables = read_tables(
        spark, data_dir, "retail_orders", "retail_order_items", "retail_products"
    )
    return score_orders(build_order_features(*tables), threshold)
