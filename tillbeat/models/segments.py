"""Segment customers with k-means on recency, order count and revenue (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillbeat.plans.customer_value import compute_rfm_metrics
from tillbeat.sources.tables import read_sales

NUM_SEGMENTS = 5
RFM_COLUMNS = ("days_inactive", "order_count", "total_revenue")


def with_segment(
    rfm_metrics: DataFrame, segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Add each customer's ``segment``, numbered from 0 in ascending order of centroid revenue.

    The metrics are log-transformed and standardised so that a few very large accounts don't form their own clusters.
    """
    log_metrics = [log1p(greatest(metric, lit(0))) for metric in RFM_COLUMNS]
    stats = rfm_metrics.agg(
        *[array(avg(value), stddev_pop(value)) for value in log_metrics]
    ).first()
    if stats[0][0] is None:
        return rfm_metrics.withColumn("segment", lit(0))
    standardized = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_metrics, stats)
    ]
    features = rfm_metrics.withColumn("features", array_to_vector(array(standardized)))

    model = KMeans(k=segments, seed=seed, tol=0.01, maxIter=60).fit(features)
    centroid_revenues = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = (
        array_position(lit(clusters_by_revenue), col("prediction")).cast("int") - 1
    )
    return model.transform(features).select(
        *rfm_metrics.columns, segment.alias("segment")
    )


def segment_customers(
    spark: SparkSession, data_dir: str, *, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign every customer with a purchase to one of ``segments`` k-means clusters."""
    return with_segment(compute_rfm_metrics(*read_sales(spark, data_dir)), segments)
