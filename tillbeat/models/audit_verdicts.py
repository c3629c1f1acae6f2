"""Predict which orders an auditor would flag as anomalous, using labels from manual audits.

The unsupervised score weights all deviations from a customer's baseline equally. The audit labels show which
deviations matter, so pending audits can be prioritized by risk.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from tillbeat.functions.dates import real_day
from tillbeat.models.logistic import fit_and_score
from tillbeat.models.odd_orders import (
    FEATURE_SCALES,
    build_order_features,
    with_deviations,
)
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_sales, read_table, read_tables

CUTOFF = date(2023, 1, 1)


def predict_anomaly_probabilities(
    audits: DataFrame,
    audit_features: DataFrame,
    baseline_features: DataFrame,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Score the ``audits`` excluded from training: those still pending or without a valid date before ``cutoff``.

    ``audit_features`` is the output of ``build_order_features`` for the audited orders, and ``baseline_features`` is
    its output for the orders that define each customer's baseline.
    """
    combined = baseline_features.withColumn("is_habit", lit(True)).union(
        audit_features.withColumn("is_habit", lit(False))
    )
    deviations = [asinh(f"{feature}_deviation") for feature in FEATURE_SCALES]
    magnitudes = [F.abs(deviation) for deviation in deviations]
    features = array_to_vector(
        array(
            *FEATURE_SCALES,
            *deviations,
            *magnitudes,
            greatest(*magnitudes),
            log1p("orders"),
        )
    )
    features_df = (
        with_deviations(combined)
        .filter("NOT is_habit")
        .withColumn("features", features)
    )

    is_training = isnotnull("found_odd") & (
        real_day("order_date") < lit(cutoff.isoformat()).cast("date")
    )
    labels = audits.select(
        "order_id", "found_odd", coalesce(is_training, lit(False)).alias("is_learned")
    )
    dataset = materialize(
        features_df.select("order_id", "customer_id", "features").join(
            labels, "order_id"
        )
    )
    train_df = dataset.filter("is_learned").selectExpr(
        "features", "double(found_odd) AS label", "1D AS weight"
    )
    predictions = fit_and_score(
        train_df, dataset.filter("NOT is_learned"), "odd_probability"
    )
    return predictions.select("order_id", "customer_id", "found_odd", "odd_probability")


def predict_audit_verdicts(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict anomaly probabilities for pending audits and those from ``cutoff`` (default 2023-01-01) onwards."""
    audits, items = read_tables(
        spark, data_dir, "audited_orders", "audited_order_items"
    )
    products = read_table(spark, data_dir, "retail_products")
    baseline_features = build_order_features(*read_sales(spark, data_dir), products)
    return predict_anomaly_probabilities(
        audits, build_order_features(audits, items, products), baseline_features, cutoff
    )
