"""Query raw text files through SQL temp views, recording every rejected line.

``customers``, ``orders`` and ``orderItems`` (alias ``order_items``) hold the records from the plain parser.
``crime_type`` has the first six fields of each crime line and ``crime_residence`` (alias ``crime_fields``) the first
eight, ignoring any extra fields; ``crimes`` has complete typed records from the quote-aware parser.
"""

import logging
import re
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillbeat.concurrency import run_concurrently
from tillbeat.jobs.crime_reports import DATE_AND_TYPE_PARSER, TYPE_AND_LOCATION_PARSER
from tillbeat.plans import text_reports
from tillbeat.sources.deliveries import (
    QUARANTINE,
    QUOTED_CRIMES_PARSER,
    Delivery,
    read_crime_delivery,
    customer_files,
    item_files,
    register_delivery_views,
    order_files,
    write_quarantine,
)
from tillbeat.sources.scratch import new_scratch_path
from tillbeat.sources.store import Store, Table
from tillbeat.sources.tables import read_tables
from tillbeat.sources.textfiles import unpack

log = logging.getLogger(__name__)

CRIME_PARSERS = {
    "crime_type": DATE_AND_TYPE_PARSER,
    "crime_residence": TYPE_AND_LOCATION_PARSER,
    "crime_fields": TYPE_AND_LOCATION_PARSER,
    "crimes": QUOTED_CRIMES_PARSER,
}


class Report(NamedTuple):
    """A report definition: SQL statement, input views, and expression summed for the control total."""

    statement: str
    reads: tuple[str, ...]
    control: str


REPORTS = {
    "inactive_customers": Report(
        text_reports.INACTIVE_CUSTOMERS, ("customers", "orders"), "1"
    ),
    "monthly_crimes": Report(
        text_reports.MONTHLY_CRIMES, ("crime_type",), "crime_count"
    ),
    "residence_crimes": Report(
        text_reports.RESIDENCE_CRIMES, ("crime_residence",), "crime_count"
    ),
    "top_customer_days": Report(
        text_reports.TOP_CUSTOMER_DAYS,
        ("orders", "orderItems"),
        "CAST(rint(total_revenue * 100) AS BIGINT)",
    ),
}


def _register_views(
    store: Store, deliveries: Mapping[str, Delivery], strict: bool
) -> dict[str, DataFrame]:
    """Register the deliveries as temp views and quarantine their rejects, deduplicated across crime parsers."""
    rejects = register_delivery_views(deliveries)
    write_quarantine(
        store, reduce(DataFrame.union, rejects.values()).distinct(), strict=strict
    )
    return rejects


def _write_report(store: Store, name: str, df: DataFrame) -> Table:
    table = Table(name, df.schema)
    store.replace(table, df)
    return table


def run_sql_on_text(
    spark: SparkSession,
    statement: str,
    orders_dir: str | None = None,
    items_dir: str | None = None,
    customers_dir: str | None = None,
    crimes_dir: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run a Spark SQL statement, or a core report given by name, on text files, and report the rejected lines.

    The inputs are registered as orders, orderItems, customers, crime_type, crime_residence and crimes. The reports are
    inactive_customers, monthly_crimes, residence_crimes and top_customer_days. Every field is validated, even if
    unused, and crime lines are validated by the parser of each view that the statement references. With strict, a
    malformed line fails the run.
    """
    statement = REPORTS[statement].statement if statement in REPORTS else statement
    retail_sources = {
        "orders": (order_files, orders_dir),
        "orderItems": (item_files, items_dir),
        "customers": (customer_files, customers_dir),
    }
    deliveries = {
        name: reader(spark, input_dir)
        for name, (reader, input_dir) in retail_sources.items()
        if input_dir
    }
    if crimes_dir:
        crime_views = sorted(
            CRIME_PARSERS.keys() & re.findall(r"\w+", statement.lower())
        ) or ["crime_type"]
        deliveries |= {
            name: read_crime_delivery(spark, crimes_dir, CRIME_PARSERS[name])
            for name in crime_views
        }
    if not deliveries:
        raise ValueError("name at least one folder of text files")

    store = Store(spark, output_dir or new_scratch_path(spark, "answer"))
    _register_views(store, deliveries, strict)
    if items_dir:
        spark.table("orderItems").createOrReplaceTempView("order_items")
    table = _write_report(store, "result", spark.sql(statement))
    reject_count = store.read(QUARANTINE).count()
    store.commit(counts={"rejected_lines": reject_count})
    log.log(
        logging.WARNING if reject_count else logging.INFO,
        "the answer leaves out %d malformed lines",
        reject_count,
    )
    return store.read_in_order(table)


def run_text_reports(
    spark: SparkSession,
    customers_dir: str,
    orders_dir: str,
    items_dir: str,
    crimes_dir: str,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Publish the four core SQL reports from text files; return their reject counts, row counts and control totals."""
    deliveries = {
        "customers": customer_files(spark, customers_dir),
        "orders": order_files(spark, orders_dir),
        "orderItems": item_files(spark, items_dir),
        **{
            name: read_crime_delivery(spark, crimes_dir, CRIME_PARSERS[name])
            for name in ("crime_type", "crime_residence")
        },
    }
    store = Store(spark, output_dir)
    rejects = _register_views(store, deliveries, strict)

    def run_report(name: str, report: Report) -> DataFrame:
        reject_count = reduce(
            DataFrame.union, (rejects[view] for view in report.reads)
        ).count()
        return store.read(
            _write_report(store, name, spark.sql(report.statement))
        ).select(
            lit(name).alias("report_name"),
            lit(reject_count).cast("bigint").alias("rejected_lines"),
            count("*").alias("row_count"),
            expr(f"coalesce(sum({report.control}), 0) AS control_total"),
        )

    summaries = run_concurrently(
        spark, *[partial(run_report, *entry) for entry in REPORTS.items()]
    )
    totals_table = _write_report(
        store, "control_totals", reduce(DataFrame.union, summaries)
    )
    store.commit()
    return store.read(totals_table)


def sql_on_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four core SQL reports on text files; return their reject counts, row counts and control totals."""
    raw_tables = read_tables(
        spark, data_dir, "customer_text", "order_text", "order_item_text", "crime_text"
    )
    return run_text_reports(
        spark, *unpack(*raw_tables), new_scratch_path(spark, "text-reports")
    )
