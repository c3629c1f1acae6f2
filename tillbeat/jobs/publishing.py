"""Publish the four core reports from the loaded tables as one resumable batch job."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillbeat.concurrency import run_concurrently
from tillbeat.functions.money import to_cents
from tillbeat.jobs.crime_reports import MONTHLY_CRIMES, RESIDENCE_CRIMES
from tillbeat.jobs.retail_reports import INACTIVE_CUSTOMERS, TOP_CUSTOMER_RANKS
from tillbeat.plans import crime_counts, sales, top_customers
from tillbeat.plans.inactivity import never_ordered
from tillbeat.sources.scratch import new_scratch_path
from tillbeat.sources.store import Store, Table
from tillbeat.sources.tables import read_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report definition: output table, input tables for ``build``, and expression summed for the control total."""

    table: Table
    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    control: Callable[[], Column]


def _build_monthly_crimes(crimes: DataFrame) -> DataFrame:
    return crime_counts.sort_for_report(
        crime_counts.monthly_counts(
            crimes.select(crime_counts.month_and_type_columns())
        )
    )


def _build_top_customers(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    monthly_revenue = sales.revenue_by_month_key(sales.order_revenue(orders, items))
    return top_customers.in_report_order(
        top_customers.top_unique_by_rank(monthly_revenue, customers)
    )


REPORTS = {
    report.table.name: report
    for report in (
        Report(
            INACTIVE_CUSTOMERS,
            ["retail_customers", "retail_orders"],
            never_ordered,
            lambda: lit(1),
        ),
        Report(
            MONTHLY_CRIMES,
            ["crimes"],
            _build_monthly_crimes,
            lambda: col("crime_count"),
        ),
        Report(
            RESIDENCE_CRIMES,
            ["crimes"],
            crime_counts.commonest_types,
            lambda: col("crime_count"),
        ),
        Report(
            TOP_CUSTOMER_RANKS,
            ["retail_orders", "retail_order_items", "retail_customers"],
            _build_top_customers,
            lambda: to_cents("total_revenue"),
        ),
    )
}


def _publish(
    spark: SparkSession, data_dir: str, output_dir: str, run_id: str, name: str
) -> DataFrame:
    report = REPORTS[name]
    store = Store(spark, f"{output_dir}/{name}")
    if store.marks.get("run_id") == run_id:
        log.info("%s was already published by run %s", name, run_id)
    else:
        store.replace(
            report.table, report.build(*read_tables(spark, data_dir, *report.inputs))
        )
        store.commit(run_id=run_id)
    return store.read(report.table).agg(
        lit(name).alias("report_name"),
        count("*").alias("row_count"),
        coalesce(F.sum(report.control()), lit(0)).alias("control_total"),
    )


def run_publication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_id: str,
    only: str | None = None,
) -> DataFrame:
    """Publish all reports, or only one, each to its own directory, and return their control totals.

    The reports run concurrently, and a failure in one doesn't stop the others. Reports already
    published under ``run_id`` are skipped, so rerunning with the same id resumes an interrupted
    run. A new id republishes everything.
    """
    if only is not None and only not in REPORTS:
        raise ValueError(f"unknown report {only!r}; choose from {', '.join(REPORTS)}")
    tasks = [
        partial(_publish, spark, data_dir, output_dir, run_id, name)
        for name in ([only] if only else REPORTS)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four core reports and return the row count and control total of each."""
    return run_publication(
        spark, data_dir, new_scratch_path(spark, "reports"), run_id="first"
    )
