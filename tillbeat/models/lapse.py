"""Predict customer lapse (churn), defined as placing no order in the next six months.

The model is trained on a snapshot from six months before the cutoff, for which the labels are known,
and then scores the same features computed as of the cutoff.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    struct,
    when,
)

from tillbeat.models.logistic import fit_and_score
from tillbeat.plans import sales
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_sales

CUTOFF = date(2023, 7, 1)
HORIZON_MONTHS = 6


def _history_aggregates(as_of_date: Column) -> Column:
    """Aggregate a customer's orders before ``as_of_date`` and set ``lapsed`` if none follow within the horizon."""
    order_day = col("order_day")
    days_ago = when(order_day < as_of_date, datediff(as_of_date, order_day))
    return struct(
        F.min(days_ago).alias("days_inactive"),
        F.max(days_ago).alias("days_known"),
        count(days_ago).alias("orders"),
        count_if(days_ago <= 180).alias("half_year_orders"),
        count_if(days_ago <= 365).alias("year_orders"),
        F.sum(when(order_day < as_of_date, col("cents"))).alias("cents"),
        (
            count_if(
                (order_day >= as_of_date)
                & (order_day < add_months(as_of_date, HORIZON_MONTHS))
            )
            == 0
        ).alias("lapsed"),
    )


def _with_features(histories: DataFrame, snapshot_col: str) -> DataFrame:
    feature_exprs = (
        "days_inactive",
        "days_known",
        "orders",
        "half_year_orders",
        "year_orders",
        "greatest(cents, 0) / 100 / orders",
        # Orders missed while inactive, at the customer's historical rate; adding 90 days smooths short histories.
        "days_inactive * orders / (days_known - days_inactive + 90)",
    )
    features = array_to_vector(array([log1p(F.expr(expr)) for expr in feature_exprs]))
    return (
        histories.select("customer_id", f"{snapshot_col}.*")
        .filter("orders > 0")
        .withColumn("features", features)
    )


def predict_lapse_probabilities(
    orders: DataFrame, items: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the lapse probability and actual outcome for each customer with an order before ``cutoff``."""
    scoring_date = lit(cutoff.isoformat()).cast("date")
    training_date = add_months(scoring_date, -HORIZON_MONTHS)
    histories = materialize(
        sales.with_totals(sales.with_valid_order_day(orders), items)
        .groupBy("customer_id")
        .agg(
            _history_aggregates(training_date).alias("earlier"),
            _history_aggregates(scoring_date).alias("now"),
        )
    )
    training = _with_features(histories, "earlier").selectExpr(
        "features", "int(lapsed) AS label", "1 AS weight"
    )
    scored = fit_and_score(
        training, _with_features(histories, "now"), "lapse_probability"
    )
    return scored.select("customer_id", "days_inactive", "lapsed", "lapse_probability")


def predict_customer_lapse(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of placing no order in the six months starting at ``cutoff``."""
    return predict_lapse_probabilities(*read_sales(spark, data_dir), cutoff)
