"""Command-line interface. Each command maps to a library function, with options generated from its parameters."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbeat.catalog import QUERIES
from tillbeat.jobs import (
    address_history,
    archive,
    buyer_summaries,
    crime_reports,
    crime_versions,
    daily_retail,
    export,
    loads,
    marts,
    order_merges,
    publishing,
    retail_reports,
    screening,
    text_sql,
)
from tillbeat.sources import deliveries, scratch
from tillbeat.sources.store import Store, Table
from tillbeat.sources.tables import register_views, list_tables
from tillbeat.streaming import crimes, customers, orders
from tillbeat.streaming.runner import Pace


def run_query(
    spark: SparkSession,
    query: Callable,
    output_dir: str | None = None,
    **parameters: object,
) -> DataFrame:
    """Run a named query on the input tables and publish the result if an output directory is given."""
    return _publish_result(query(spark, **parameters), query.__name__, output_dir)


def run_sql(
    spark: SparkSession, statement: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement with the input tables registered as views."""
    register_views(spark, data_dir, *list_tables(spark, data_dir))
    return _publish_result(spark.sql(statement), "result", output_dir)


def describe_output(spark: SparkSession, output_dir: str) -> dict:
    """Describe an output directory's latest commit: counts, rejects by reason, and current and superseded paths."""
    store = Store(spark, output_dir)
    return {
        "commit": store.version,
        **store.marks,
        "quarantined": dict(
            store.read(deliveries.QUARANTINE).groupBy("reason").count().collect()
        ),
        "tables": store.listing(),
        "superseded": store.superseded(),
    }


def _publish_result(
    df: DataFrame, table_name: str, output_dir: str | None
) -> DataFrame:
    if output_dir is None:
        return df
    store = Store(df.sparkSession, output_dir)
    table = Table(table_name, df.schema)
    store.replace(table, df)
    store.commit()
    return store.read_in_order(table)


COMMANDS: dict[str, Callable] = {
    "inactive-customers": retail_reports.run_inactive_customers,
    "top-customers": retail_reports.run_top_customers,
    "top-customer-lines": retail_reports.run_top_customer_lines,
    "top-customer-days": retail_reports.run_top_customer_days,
    "monthly-crimes": crime_reports.run_monthly_crime_count,
    "monthly-crime-lines": crime_reports.run_monthly_crime_lines,
    "top-crime-types": crime_reports.run_top_crime_types,
    "publish": publishing.run_publication,
    "load-orders": loads.run_order_load,
    "load-order-items": loads.run_order_item_load,
    "load-customers": loads.run_customer_load,
    "load-crimes": loads.run_crime_load,
    "load-products": loads.run_product_load,
    "load-category-tree": loads.run_category_tree_load,
    "archive": archive.run_archive,
    "archive-delivery": archive.run_delivery_archive,
    "daily-retail": daily_retail.run_daily_retail,
    "check-lines": screening.run_line_check,
    "gate-files": screening.run_file_gate,
    "export-customers": export.run_customer_export,
    "upsert-orders": order_merges.run_order_upsert,
    "append-order-items": order_merges.run_order_item_append,
    "address-history": address_history.run_address_history,
    "latest-crimes": crime_versions.run_latest_versions,
    "refresh-crime-counts": crime_versions.run_crime_count_refresh,
    "customer-revenue": marts.run_customer_revenue,
    "item-facts": marts.run_item_facts,
    "estimate-active-customers": buyer_summaries.run_active_customer_estimate,
    "screen-inactive-customers": buyer_summaries.run_inactive_customer_screen,
    "follow-monthly-crimes": crimes.follow_monthly_crime_count,
    "follow-residence-crimes": crimes.follow_residence_crimes,
    "follow-district-windows": crimes.follow_district_windows,
    "follow-top-customers": customers.follow_top_customers,
    "follow-inactive-customers": customers.follow_inactive_customers,
    "follow-customer-spells": customers.follow_customer_spells,
    "follow-product-totals": orders.follow_product_totals,
    "follow-order-statuses": orders.follow_order_statuses,
    "sql": run_sql,
    "sql-on-text": text_sql.run_sql_on_text,
    "reports-on-text": text_sql.run_text_reports,
    "describe": describe_output,
}


@dataclass(frozen=True)
class Program:
    """A named CLI program with its commands and queries."""

    name: str
    description: str
    commands: Mapping[str, Callable]
    queries: Mapping[str, Callable]


REPORTS_PROGRAM = Program(
    "tillbeat", "Retail and crime reports on Spark.", COMMANDS, QUERIES
)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is Pace:
        parser.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '5 minutes'",
        )
        parser.add_argument(
            "--max-files", type=int, help="the most files to take in one batch"
        )
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(option, required=True)
    else:
        value_type = {int: int, float: float, date: date.fromisoformat}.get(
            parameter.annotation, str
        )
        parser.add_argument(
            option,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    parser.description = inspect.getdoc(func)
    for parameter in list(inspect.signature(func).parameters.values())[1:]:
        _add_option(parser, parameter)


def build_parser(program: Program) -> argparse.ArgumentParser:
    """Build a parser with subcommands for ``list``, each command, and each query (nested under ``query``)."""
    parser = argparse.ArgumentParser(prog=program.name, description=program.description)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print; 0 for none",
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page, which is off by default",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the queries that the command 'query' can run."
    )
    for name, func in program.commands.items():
        _add_options(subparsers.add_parser(name, help=_get_doc_summary(func)), func)

    query_command = subparsers.add_parser("query", help=_get_doc_summary(run_query))
    query_subparsers = query_command.add_subparsers(
        dest="name", required=True, metavar="QUERY"
    )
    for name, func in program.queries.items():
        query_parser = query_subparsers.add_parser(name, help=_get_doc_summary(func))
        _add_options(query_parser, func)
        query_parser.add_argument("--output-dir", help="publish the result there")
    return parser


def main(argv: Sequence[str] | None = None, program: Program = REPORTS_PROGRAM) -> int:
    """Run a command and return its exit code. The master URL and Spark config come from ``spark-submit``."""
    options = vars(build_parser(program).parse_args(argv))
    command = options.pop("command")
    rows_to_show = options.pop("show")
    spark_ui = options.pop("spark_ui")
    if command == "list":
        print(
            "\n".join(
                f"{name}: {_get_doc_summary(query)}"
                for name, query in sorted(program.queries.items())
            )
        )
        return 0
    if command == "query":
        options["query"] = program.queries[options.pop("name")]
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("max_files"))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbeat").setLevel(logging.INFO)
    app_name = f"{program.name} {command}"
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", spark_ui)
        .getOrCreate()
    )
    with scratch.cleaned_up():
        try:
            result = (run_query if command == "query" else program.commands[command])(
                spark, **options
            )
        except (ValueError, FileExistsError, AnalysisException) as error:
            print(f"{app_name}: {error}", file=sys.stderr)
            return 1
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, dict):
            print(json.dumps(result, indent=2))
        elif rows_to_show:
            result.show(rows_to_show, truncate=80)
    return 0
