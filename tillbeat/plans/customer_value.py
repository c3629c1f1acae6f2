"""Customer ranking and scoring without a single-partition sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_date, when

from tillbeat.functions.money import from_cents
from tillbeat.operators.ordered import Bands
from tillbeat.operators.skew import skew_join
from tillbeat.plans import sales
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_sales

NUM_SCORE_BINS = 5


def revenue_concentration(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank customers with positive lifetime revenue and compute the cumulative revenue share, including ties."""
    lifetime = (
        sales.order_revenue(orders, items)
        .groupBy("customer_id")
        .agg(F.sum("cents").alias("cents"))
    )
    lifetime = materialize(lifetime.filter("cents > 0")).withColumn(
        "highest_first", -col("cents")
    )
    histogram = lifetime.groupBy("highest_first").agg(
        count("*").alias("holders"), F.sum("cents").alias("held")
    )
    bands = Bands.everywhere(lifetime, keys=[], order="highest_first")
    cumulative = bands.along(
        histogram, sum_before={"holders_above": "holders", "held_above": "held"}
    )
    grand_total = lifetime.agg(F.sum("cents")).scalar()
    return skew_join(lifetime, cumulative, ["highest_first"]).select(
        "customer_id",
        from_cents("cents").alias("total_revenue"),
        (col("holders_above") + 1).alias("revenue_rank"),
        ((col("held_above") + col("held")) / grand_total).alias("cumulative_share"),
    )


def compute_rfm_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``days_inactive`` (as of the latest order overall), ``order_count`` and ``total_revenue`` per buyer."""
    activity = materialize(
        sales.customer_activity(sales.with_valid_order_day(orders), items)
    )
    last_order_day = unix_date("last_order_day")
    (as_of_day,) = activity.agg(F.max(last_order_day)).first()
    return activity.select(
        "customer_id",
        (lit(as_of_day) - last_order_day).alias("days_inactive"),
        "order_count",
        from_cents("cents").alias("total_revenue"),
    )


def compute_rfm_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 on each RFM metric, based on the share of buyers who rank strictly lower.

    Computes the exact threshold for each score, then applies the thresholds in a single scan,
    so the customer rows are never sorted or joined.
    """
    buyers = compute_rfm_metrics(orders, items)
    metrics = {
        "recency_score": -col("days_inactive").cast("double"),
        "frequency_score": col("order_count").cast("double"),
        "revenue_score": col("total_revenue"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    histogram = unpivoted.groupBy("measure", "merit").count()
    cumulative = Bands.everywhere(unpivoted, ["measure"], "merit").along(
        histogram, sum_before={"worse": "count"}
    )
    score_expr = expr(
        f"1 + {NUM_SCORE_BINS} * worse DIV {max(buyers.count(), 1)}"
    ).alias("score")
    thresholds = cumulative.groupBy("measure", score_expr).agg(F.min("merit")).collect()

    scores = dict.fromkeys(metrics, lit(1))
    for metric, score, threshold in sorted(thresholds):
        scores[metric] = when(metrics[metric] >= threshold, score).otherwise(
            scores[metric]
        )
    return buyers.withColumns(scores)


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of total revenue that comes from the top customers."""
    return revenue_concentration(*read_sales(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each buyer's recency, frequency and monetary (RFM) scores, from 1 to 5."""
    return compute_rfm_scores(*read_sales(spark, data_dir))
