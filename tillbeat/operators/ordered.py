"""Running totals and lag/lead values that scale to groups too large for one task.

A plain window sorts an entire group in one task. Here, skewed groups are range-partitioned into bands:
each window covers one band, and values from outside it come from one summary row per band. Only those
rows, a few thousand at most, are sorted together. Any other group is a single band and needs no summary.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillbeat.operators.skew import Crowding, get_num_splits


@dataclass(frozen=True)
class Bands:
    """Range boundaries (``limits``) on the numeric ``order`` column for the skewed (``crowded``) groups of ``keys``.

    Keys must be non-null, and ``order`` must be unique within a group; nulls sort first. The boundaries
    only distribute the work, so bands computed from one table give correct results on any other.
    """

    keys: Sequence[str]
    order: str
    crowded: Column
    limits: Sequence[float]

    @classmethod
    def where_crowded(cls, df: DataFrame, keys: Sequence[str], order: str) -> "Bands":
        """Build bands for the skewed groups in ``df``, if there are any."""
        skew = Crowding.measure(df, keys)
        is_skewed = skew.is_crowded(keys)
        return cls(
            keys,
            order,
            is_skewed,
            _quantile_boundaries(df.filter(is_skewed), order) if skew.pieces else [],
        )

    @classmethod
    def everywhere(cls, df: DataFrame, keys: Sequence[str], order: str) -> "Bands":
        """Build bands for all groups. Use this when the groups are known to be few and large."""
        return cls(keys, order, lit(True), _quantile_boundaries(df, order))

    def along(
        self,
        df: DataFrame,
        *,
        sum_before: Mapping[str, str] | None = None,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running totals and lag/lead values per group. Each mapping is from output name to source column.

        ``sum_before`` sums the preceding rows (0 if none). ``previous`` and ``following`` give the
        nearest preceding or following non-null value. ``df`` may be read twice.
        """
        band_keys = [*self.keys, "_band"]
        rows_before = _preceding_rows_window(band_keys, asc(self.order))
        rows_after = _preceding_rows_window(band_keys, desc(self.order))
        bands_before = _preceding_rows_window(self.keys, asc("_band"))
        bands_after = _preceding_rows_window(self.keys, desc("_band"))

        # Each output column needs a per-band aggregate, a value carried over from other bands, and a final expression.
        band_aggs = []
        carryover_exprs = {}
        output_exprs = {}
        for name, column in (sum_before or {}).items():
            band_aggs.append(F.sum(column).alias(name))
            carryover_exprs[name] = F.sum(name).over(bands_before)
            output_exprs[name] = coalesce(
                F.sum(column).over(rows_before), lit(0)
            ) + coalesce(name, lit(0))
        for mapping, boundary_agg, row_window, band_window in (
            (previous, max_by, rows_before, bands_before),
            (following, min_by, rows_after, bands_after),
        ):
            for name, column in (mapping or {}).items():
                band_aggs.append(
                    boundary_agg(
                        column, when(isnotnull(column), struct(self.order))
                    ).alias(name)
                )
                carryover_exprs[name] = last(name, ignorenulls=True).over(band_window)
                output_exprs[name] = coalesce(
                    last(column, ignorenulls=True).over(row_window), name
                )

        if self.limits:
            banded = self.with_band(df)
            carryover = (
                banded.filter(self.crowded)
                .groupBy(*band_keys)
                .agg(*band_aggs)
                .withColumns(carryover_exprs)
            )
            banded = banded.join(carryover, band_keys, "left")
        else:
            banded = df.withColumns(
                {"_band": lit(0), **dict.fromkeys(carryover_exprs, lit(None))}
            )
        return banded.withColumns(output_exprs).drop("_band")

    def with_band(self, df: DataFrame) -> DataFrame:
        """Add a ``_band`` index that increases with the ``order`` column."""
        if not self.limits:
            return df.withColumn("_band", lit(0))
        sort_value = coalesce(
            when(self.crowded, col(self.order).cast("double")), lit(-math.inf)
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.limits, math.inf],
            inputCol="_place",
            outputCol="_bucket",
        )
        banded = bucketizer.transform(df.withColumn("_place", sort_value))
        return banded.select(*df.columns, col("_bucket").cast("int").alias("_band"))


def _quantile_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles of a numeric column that split ``df`` into roughly equal bands."""
    num_bands = get_num_splits(df.sparkSession)
    return sorted(
        set(
            df.approxQuantile(
                column,
                [band / num_bands for band in range(1, num_bands)],
                0.25 / num_bands,
            )
        )
    )


def _preceding_rows_window(partition_cols: Sequence[str], order: Column) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
