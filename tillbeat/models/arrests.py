"""Predict the probability that a crime report leads to an arrest, using features known at report time."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, hour, isnotnull

from tillbeat.models.logistic import fit_and_score
from tillbeat.plans.crime_counts import with_valid_crime_time
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_table

FIRST_SCORED_YEAR = 2023
FEATURE_COLUMNS = [
    "crime_type",
    "location_description",
    "domestic",
    "district",
    "quarter_of_day",
]
NUM_HASHED_FEATURES = 1 << 14


def predict_arrest_probabilities(
    crimes: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Score reports from ``first_scored_year`` onwards with a logistic regression trained on earlier reports.

    Reports with identical features and label are aggregated into one weighted row, so the table is scanned once
    rather than on every iteration. Feature hashing handles null and unseen values without a fitted vocabulary.
    """
    reports = with_valid_crime_time(crimes).withColumn(
        "quarter_of_day", floor(hour("occurred_at") / 6)
    )
    in_scoring_period = F.year("occurred_at") >= first_scored_year
    train_df = materialize(
        reports.filter(~in_scoring_period & isnotnull("arrest"))
        .groupBy(*FEATURE_COLUMNS, col("arrest").cast("int").alias("label"))
        .agg(count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        categoricalCols=FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    scoring_df = hasher.transform(reports.filter(in_scoring_period))
    return fit_and_score(
        hasher.transform(train_df), scoring_df, "arrest_probability", penalty=2.0
    ).select(
        "crime_id",
        "updated_on",
        col("crime_type").alias("primary_type"),
        "arrest",
        "arrest_probability",
    )


def predict_arrest(
    spark: SparkSession, data_dir: str, *, year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict arrest probabilities for reports from ``year`` (default 2023) onwards, training on earlier years."""
    return predict_arrest_probabilities(read_table(spark, data_dir, "crimes"), year)
