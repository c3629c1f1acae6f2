"""Impute a report's missing crime type from its description and location using a decision list.

Each feature (a full description, one of its tokens, or a location) yields a rule: its most frequent
type and an error rate. A report uses the rule for its description if that has enough support, and
otherwise the matching rule with the lowest error rate. Reworded descriptions thus still match by token.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillbeat.operators.skew import skew_join
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_table

TEXT_COLUMNS = ("crime_description", "location_description")
HELD_OUT_YEAR = "2023"
MIN_RULE_SUPPORT = 3
# Pseudo-count of misclassifications used to smooth each rule's error rate.
PRIOR_ERRORS = 2


def _extract_features() -> Column:
    """Explode a report's text into features. The ``any`` feature matches every report and predicts the majority class."""

    def make_feature(prefix: str, value: Column | str) -> Column:
        return concat(lit(f"{prefix}:"), value)

    description, location = TEXT_COLUMNS
    base_features = array_compact(
        array(
            make_feature("description", description),
            make_feature("location", location),
            lit("any"),
        )
    )
    tokens = regexp_extract_all(
        lower(coalesce(description, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return explode(
        concat(
            base_features,
            transform(
                array_distinct(tokens), lambda token: make_feature("word", token)
            ),
        )
    )


def learn_rules(training: DataFrame) -> DataFrame:
    """Learn a ``rule`` per feature (``clue``): a struct that ends in the predicted type. Better rules sort first."""
    label_counts = (
        training.groupBy(*TEXT_COLUMNS, "primary_type")
        .count()
        .withColumn("clue", _extract_features())
        .groupBy("clue", "primary_type")
        .agg(F.sum("count").alias("hits"))
    )
    support = F.sum("hits")
    rule = struct(
        (
            ~(col("clue").startswith("description:") & (support >= MIN_RULE_SUPPORT))
        ).alias("is_fallback"),
        (1 - F.max("hits") / (support + PRIOR_ERRORS)).alias("miss_rate"),
        min_by("primary_type", struct(-col("hits"), "primary_type")).alias(
            "predicted_type"
        ),
    )
    return label_counts.groupBy("clue").agg(rule.alias("rule"))


def predict_crime_types(
    crimes: DataFrame, held_out_year: str = HELD_OUT_YEAR
) -> DataFrame:
    """Predict the crime type of unlabelled reports and, for validation, of labelled reports in ``held_out_year``."""
    has_label = coalesce(col("primary_type") != "", lit(False))
    is_held_out = has_label & substring("crime_date", 7, 4).eqNullSafe(held_out_year)
    is_training = has_label & ~is_held_out

    # Score each distinct text once. Key it by hash so that a long text isn't copied for each of its tokens.
    text_hash = xxhash64(*TEXT_COLUMNS, *map(isnull, TEXT_COLUMNS))
    to_score = crimes.filter(~is_training).withColumns(
        {"held_out": is_held_out, "wording": text_hash}
    )
    features = materialize(
        to_score.select("wording", *TEXT_COLUMNS)
        .distinct()
        .select("wording", _extract_features().alias("clue"))
    )
    predictions = (
        skew_join(features, learn_rules(crimes.filter(is_training)), ["clue"])
        .groupBy("wording")
        .agg(F.min("rule")["predicted_type"].alias("predicted_type"))
    )
    reports = to_score.select(
        "crime_id", "updated_on", "primary_type", "held_out", "wording"
    )
    return skew_join(reports, predictions, ["wording"], "left").drop("wording")


def fill_missing_crime_types(
    spark: SparkSession, data_dir: str, *, year: str = HELD_OUT_YEAR
) -> DataFrame:
    """Predict the crime type of every unlabelled report and, for validation, of labelled reports in ``year``."""
    return predict_crime_types(read_table(spark, data_dir, "crimes"), year)
