"""Logistic regression that falls back to a smoothed base rate for empty or single-class training data."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbeat.sources.scratch import new_scratch_path

# Further digits are floating-point noise that depends on the order in which the tasks' partial sums are added.
PROBABILITY_DIGITS = 6


def fit_and_score(
    training: DataFrame, to_score: DataFrame, output_col: str, penalty: float = 1.0
) -> DataFrame:
    """Fit ``label`` on the ``features`` of ``training`` and add the predicted probability to ``to_score``.

    Each training row represents ``weight`` observations, so identical rows can be pre-aggregated.
    ``penalty`` is the L2 penalty on the summed loss, so its effect decreases as the data grows.
    ``training`` is read twice.
    """
    num_samples, num_positives = (
        training.agg(F.sum("weight"), F.sum(col("weight") * col("label")))
        .fillna(0)
        .first()
    )
    if num_positives in (0, num_samples):
        return to_score.withColumn(
            output_col, lit((num_positives + 1) / (num_samples + 2))
        )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / num_samples,
        standardization=False,
        tol=1e-5,
    )
    # Save and reload the model to drop its reference to the session, which cannot always be serialised to tasks.
    model_path = new_scratch_path(training.sparkSession, "model")
    estimator.fit(training).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    probability = F.round(vector_to_array(col("probability"))[1], PROBABILITY_DIGITS)
    return model.transform(to_score).select(
        *to_score.columns, probability.alias(output_col)
    )
