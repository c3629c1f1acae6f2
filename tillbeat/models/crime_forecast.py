"""Forecast monthly crime counts a year ahead as a linear trend times a seasonal factor per crime type.

Rare types are noisy, so each type's slope is shrunk towards zero according to its uncertainty, and its seasonality
towards the global seasonality. All months are fitted under a robust loss that downweights a month the further its
total lies from the global trend and seasonality. A spike of reports in one month, or a few outlying dates, therefore
cannot distort the forecast or change the weights of the other months.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lag,
    lit,
    map_from_arrays,
    try_divide,
)

from tillbeat.functions.dates import month_index_key
from tillbeat.plans.crime_trends import counts_by_calendar_month
from tillbeat.sources.scratch import materialize
from tillbeat.sources.tables import read_table

FORECAST_YEAR = 2023
# Prior strength of the global seasonality, as a pseudo-count of reports per crime type and month of the year.
PRIOR_REPORTS = 200
# Approximate noise in a monthly total, as a fraction of its expected value, in addition to Poisson noise.
MONTHLY_NOISE_SCALE = 0.1
# Tukey's biweight falls to zero at this many standard deviations.
BIWEIGHT_TUNING_CONSTANT = 4.685
IRLS_ITERATIONS = 50


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return (
        np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
        if len(values)
        else 0.0
    )


def fit_seasonality(
    monthly_totals: Mapping[int, int], scatter: float = MONTHLY_NOISE_SCALE
) -> tuple[dict[int, float], list[float]]:
    """Return a weight from 0 to 1 for each month and twelve seasonal factors, given report counts by month index.

    Fits level, slope and seasonality to the log counts by iteratively reweighted least squares, initialised from medians.
    """
    if not monthly_totals:
        return {}, [1.0] * 12
    months, counts = np.array(sorted(monthly_totals.items())).T
    log_counts = np.log(counts)
    month_dummies = months[:, None] % 12 == np.arange(12)
    design = np.column_stack(
        [np.ones(len(months)), (months - months[-1]) / 12, month_dummies]
    )
    # Regularise the slope more than the seasonal terms, so that a single year is fitted as seasonality rather than trend.
    penalty = np.diag([1e-9, 0.1, *[1e-3] * 12])

    # Use log counts as initial weights: a spike weighs little more than a normal month, an isolated report almost nothing.
    level = _weighted_median(log_counts, log_counts + 0.01)
    coefs = np.array(
        [
            level,
            0,
            *(
                _weighted_median(log_counts[mask] - level, log_counts[mask] + 0.01)
                for mask in month_dummies.T
            ),
        ]
    )
    for _ in range(IRLS_ITERATIONS):
        expected = design @ coefs
        scaled_residuals = (log_counts - expected) / np.sqrt(
            scatter**2 + np.exp(-np.maximum(expected, level))
        )
        weights = (
            np.maximum(1 - (scaled_residuals / BIWEIGHT_TUNING_CONSTANT) ** 2, 0) ** 2
        )
        coefs = np.linalg.solve(
            design.T * weights @ design + penalty, design.T * weights @ log_counts
        )
    return (
        dict(zip(months.tolist(), weights.round(4).tolist())),
        np.exp(coefs[2:]).round(4).tolist(),
    )


def forecast(
    counts: DataFrame, year: int = FORECAST_YEAR, scatter: float = MONTHLY_NOISE_SCALE
) -> DataFrame:
    """Forecast each month of ``year`` for every crime type that occurs in ``counts`` before that year.

    ``counts`` has ``crime_type``, a ``month`` index and ``crime_count``. Only the monthly totals, one row
    per calendar month, are collected to the driver; the types are fitted in parallel with window functions.
    """
    counts = materialize(counts)
    forecast_start = year * 12
    month = col("month")
    history = counts.filter(month < forecast_start)
    weights, global_factors = fit_seasonality(
        dict(history.groupBy("month").sum("crime_count").collect()), scatter
    )
    weights = (
        dict.fromkeys(range(forecast_start - 12, forecast_start + 12), 0.0) | weights
    )
    weight_by_month = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    type_month_grid = (
        history.select("crime_type")
        .distinct()
        .select("*", explode(weight_by_month).alias("month", "weight"))
        .join(counts, ["crime_type", "month"], "left")
        .fillna(0, "crime_count")
        .withColumn("common", lit(global_factors)[month % 12])
    )

    type_window = Window.partitionBy("crime_type").orderBy("month")
    unbounded_window = type_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def weighted_sum(
        value: Column | int, window: WindowSpec = unbounded_window
    ) -> Column:
        return F.sum(col("weight") * value).over(window)

    deseasonalized = col("crime_count") / col("common")
    centered_month = month - col("middle")
    fitted = (
        type_month_grid.withColumn(
            "level", try_divide(weighted_sum(deseasonalized), weighted_sum(1))
        )
        .withColumn("middle", try_divide(weighted_sum(month), weighted_sum(1)))
        .withColumn("span", weighted_sum(centered_month**2))
        .withColumn(
            "slope",
            try_divide(
                weighted_sum(centered_month * (deseasonalized - col("level"))), "span"
            ),
        )
    )
    # For count data, the variance of the slope is approximately level / span.
    shrunk_slope = expr(
        "coalesce(try_divide(pow(slope, 3), pow(slope, 2) + try_divide(level, span)), 0)"
    )
    trend = col("level") + shrunk_slope * centered_month
    with_trend = fitted.withColumn("trend", greatest(trend, lit(0.0)))

    seasonal_window = Window.partitionBy("crime_type", month % 12).orderBy("month")
    observed_sum, trend_sum = (
        weighted_sum(col(name), seasonal_window) for name in ("crime_count", "trend")
    )
    seasonal_factor = (observed_sum + PRIOR_REPORTS * col("common")) / (
        trend_sum + PRIOR_REPORTS
    )
    return (
        with_trend.withColumns(
            {
                "year_ago_count": lag("crime_count", 12).over(type_window),
                "forecast_count": col("trend") * seasonal_factor,
            }
        )
        .filter(month >= forecast_start)
        .select(
            "crime_type",
            month_index_key("month").alias("month_key"),
            col("crime_count").alias("actual_count"),
            "year_ago_count",
            "forecast_count",
        )
    )


def forecast_monthly_crimes(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = FORECAST_YEAR,
    scatter: float = MONTHLY_NOISE_SCALE
) -> DataFrame:
    """Return monthly forecasts per crime type for ``year``, alongside the actual and prior-year counts."""
    return forecast(
        counts_by_calendar_month(read_table(spark, data_dir, "crimes")), year, scatter
    )
