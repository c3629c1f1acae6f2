"""Incrementally maintain each month's top customers without re-ranking all of its customers.

Each month has a short candidate list and a revenue threshold (``floor``). Every known customer at or above the
threshold is a candidate; if there is no threshold, all are. A batch can therefore affect the ranking only through the
customers it contains. A month is fully re-ranked only if returns leave too few candidates to fill the published top N.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tillbeat.operators.merging import append_to_log
from tillbeat.operators.ranking import top_n_per_group
from tillbeat.plans import sales
from tillbeat.sources.layouts import INT, LONG, STRING, build_schema
from tillbeat.sources.scratch import materialize
from tillbeat.sources.store import Store, Table, by_id

EXTRA_CANDIDATE_RANKS = 15

# The month key is wrapped in a struct to make joins on it null-safe.
REVENUE_LOG = Table(
    "revenue_log",
    build_schema(month=build_schema(month_key=STRING), customer_id=LONG, cents=LONG),
    by_id("customer_id"),
)
CANDIDATES = Table(
    "contenders",
    build_schema(
        REVENUE_LOG.schema,
        customer_fname=STRING,
        customer_lname=STRING,
        rank=INT,
        floor=LONG,
    ),
)


def update_candidates(
    store: Store, revenue_deltas: DataFrame, customers: DataFrame, top_n: int
) -> DataFrame:
    """Log ``revenue_deltas`` to ``REVENUE_LOG``, update the candidates and return each month's top known customers."""
    new_deltas, prior_deltas = append_to_log(
        store, REVENUE_LOG, revenue_deltas, "customer_id"
    )
    candidates = store.read(CANDIDATES)
    thresholds = candidates.select("month", "floor").distinct()
    revenue = _compute_candidate_revenue(new_deltas, prior_deltas, candidates).join(
        thresholds, "month", "left"
    )
    eligible = materialize(revenue.filter("floor IS NULL OR cents >= floor"))
    store.replace(CANDIDATES, _select_top_candidates(eligible, customers, top_n))

    filled_months = (
        store.read(CANDIDATES).groupBy("month").count().filter(col("count") >= top_n)
    )
    months_to_rerank = thresholds.filter("floor IS NOT NULL").join(
        filled_months, "month", "left_anti"
    )
    if not months_to_rerank.isEmpty():
        grouped_deltas = (
            store.read(REVENUE_LOG)
            .join(months_to_rerank, "month", "left_semi")
            .groupBy("month", "customer_id")
        )
        totals = grouped_deltas.agg(
            F.sum("cents").alias("cents"), lit(None).cast(LONG).alias("floor")
        )
        unaffected_candidates = store.read(CANDIDATES).join(
            months_to_rerank, "month", "left_anti"
        )
        store.replace(
            CANDIDATES,
            unaffected_candidates.unionByName(
                _select_top_candidates(totals, customers, top_n)
            ),
        )
    return store.read(CANDIDATES).filter(col("rank") <= top_n)


def _compute_candidate_revenue(
    new_deltas: DataFrame, prior_deltas: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute revenue for the candidates and the batch's customers, given all ``prior_deltas`` of the latter."""
    combined = new_deltas.withColumn("is_credited", lit(True))
    for df in (
        prior_deltas,
        candidates.selectExpr("month", "customer_id", "cents AS listed_cents"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    cents = when(bool_or("is_credited"), F.sum("cents")).otherwise(
        F.max("listed_cents")
    )
    return (
        combined.groupBy("month", "customer_id")
        .agg(cents.alias("cents"))
        .filter("cents IS NOT NULL")
    )


def _select_top_candidates(
    eligible: DataFrame, customers: DataFrame, top_n: int
) -> DataFrame:
    """Select each month's top known customers from ``eligible``. A full list's lowest revenue is the new threshold."""
    max_candidates = top_n + EXTRA_CANDIDATE_RANKS
    month_window = Window.partitionBy("month")
    known_customers = eligible.join(
        sales.select_customer_names(customers), "customer_id"
    )
    candidates = top_n_per_group(
        known_customers, ["month"], "cents", max_candidates, "rank"
    )
    threshold = when(
        count("*").over(month_window) >= max_candidates,
        F.min("cents").over(month_window),
    ).otherwise(col("floor"))
    return candidates.withColumn("floor", threshold).select(CANDIDATES.schema.names)
