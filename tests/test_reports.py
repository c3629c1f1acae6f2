"""Test the reports on small inputs whose results can be verified by hand. All records are synthetic."""

import logging
from datetime import date, datetime

from tests.helpers import row_multiset, crime, make_df, item, collect_rows
from tillbeat.jobs.publishing import REPORTS
from tillbeat.plans import (
    audits,
    crime_corrections,
    profiling,
    returns,
    revenue,
    sql_reports,
    top_customers,
)
from tillbeat.sources.tables import read_tables


def test_sql_reports_match_dataframe_reports(spark, data_root):
    data_dir = data_root / "sf0.01"

    def build_report(name):
        return REPORTS[name].build(*read_tables(spark, data_dir, *REPORTS[name].inputs))

    monthly_counts = sql_reports.monthly_crime_count_sql(spark, data_dir).drop(
        "type_count"
    )
    assert row_multiset(monthly_counts) == row_multiset(build_report("monthly_crimes"))
    assert row_multiset(
        sql_reports.inactive_customers_sql(spark, data_dir)
    ) == row_multiset(build_report("inactive_customers"))
    assert collect_rows(
        sql_reports.top_three_residence_crimes_sql(spark, data_dir)
    ) == collect_rows(build_report("residence_crimes"))
    assert collect_rows(sql_reports.top_customers_sql(spark, data_dir)) == collect_rows(
        build_report("top_customers")
    )


def test_reports_are_sorted_by_month_then_metric_descending(spark, data_root):
    for query, metric in (
        (top_customers.top_customers_dense, "total_revenue"),
        (sql_reports.monthly_crime_count_sql, "type_count"),
    ):
        sort_keys = [
            (row.month_key is not None, row.month_key, -row[metric])
            for row in query(spark, data_root / "sf0.01").collect()
        ]
        assert sort_keys == sorted(sort_keys) and len(set(sort_keys)) > 100


def test_inactive_customer_count_is_logged(spark, tables, caplog):
    with caplog.at_level(logging.INFO, "tillbeat"):
        sql_reports.inactive_customers_sql(
            spark,
            tables(retail_customers=[(1,), (2,), (3,)], retail_orders=[(1, "d", 2)]),
        )
    assert "inactive customers: 2" in caplog.messages


def test_profile_compares_numbers_by_value_and_strings_exactly(spark):
    rows = zip(
        [0.0, -0.0, float("nan"), -float("nan"), float("nan"), None],
        ["", "  ", "\t", "é", "e\u0301", "𝒜𝒜𝒜"],
    )
    assert sorted(
        collect_rows(
            profiling.profile(
                make_df(spark, rows, "amount float, label string, unused string")
            )
        )
    ) == [
        ("amount", 6, 1, 2, 3, None, None),
        ("label", 6, 0, 6, 1, 2, 3),
        ("unused", 6, 6, 0, 0, 0, None),
    ]


def test_three_ranking_methods_select_different_customers(spark, tables):
    # Customer 9 has the highest monthly revenue but no customer record; customer 2 has the highest daily revenue.
    sales = [
        (9, "01", 4.0),
        (9, "02", 4.0),
        (1, "01", 3.0),
        (1, "02", 3.0),
        (2, "01", 5.0),
    ]
    data_dir = tables(
        retail_orders=[
            (n, f"2021-01-{day}", customer)
            for n, (customer, day, _) in enumerate(sales)
        ],
        retail_order_items=[
            item(n, n, amount) for n, (_, _, amount) in enumerate(sales)
        ],
        retail_customers=[(1,), (2,)],
    )
    inputs = read_tables(
        spark, data_dir, "retail_orders", "retail_order_items", "retail_customers"
    )
    assert sorted(
        collect_rows(top_customers.compare_ranking_methods(*inputs, n=1))
    ) == [
        ("202101", 1, 6.0, True, False, False),
        ("202101", 2, 5.0, False, False, True),
    ]


def test_revenue_bridge_reconciles_month_over_month_change(spark, tables):
    sales = [
        (1, "01", 10),
        (2, "01", 20),
        (3, "01", 5),
        (1, "02", 13),
        (2, "02", 12),
        (4, "02", 1),
        (3, "04", 7),
    ]
    data_dir = tables(
        retail_orders=[
            (n, f"2021-{month}-01", customer)
            for n, (customer, month, _) in enumerate(sales)
        ],
        retail_order_items=[
            item(n, n, amount) for n, (_, _, amount) in enumerate(sales)
        ],
    )
    assert sorted(collect_rows(revenue.monthly_revenue_bridge(spark, data_dir))) == [
        ("202101", 0, 35, 0, 0, 0, 0, 35),
        ("202102", 35, 1, 0, 3, -8, -5, 26),
        ("202103", 26, 0, 0, 0, 0, -26, 0),
        ("202104", 0, 0, 7, 0, 0, 0, 7),
    ]


def test_return_matches_customers_latest_purchase_as_of_return_date(spark, tables):
    returned_items = [
        item(10 + order_id, order_id, -1.0, quantity=-1) for order_id in (2, 2, 3, 4)
    ]
    data_dir = tables(
        retail_orders=[
            (1, "2021-01-01", 7),
            (2, "2021-01-10", 7),
            (3, "2021-02-01", 7),
            (4, "2021-01-10", 8),
        ],
        retail_order_items=[item(1, 1), item(3, 3), *returned_items],
    )
    result = returns.returns_with_purchases(spark, data_dir).select(
        "order_id", "purchase_day", "days_kept"
    )
    assert sorted(collect_rows(result)) == [
        (2, date(2021, 1, 1), 9),
        (3, date(2021, 2, 1), 0),
        (4, None, None),
    ]


def test_late_reports_and_corrections_restate_a_closed_month(spark, tables):
    before_close = datetime(2021, 1, 31, 23, 59, 59)
    after_close = datetime(2021, 2, 1)
    reports = [crime(n, updated_on=before_close) for n in (1, 2, 3)]
    reports += [
        crime(n, kind=crime_type, updated_on=after_close)
        for n, crime_type in [(1, "THEFT"), (2, "ARSON"), (4, "THEFT")]
    ]
    data_dir = tables(crimes=reports)
    assert sorted(
        collect_rows(crime_corrections.monthly_crime_restatements(spark, data_dir))
    ) == [
        ("202101", "ARSON", 0, 1, 0, 1),
        ("202101", "THEFT", 3, 1, 1, 3),
    ]
    assert sorted(
        collect_rows(crime_corrections.crime_type_corrections(spark, data_dir))
    ) == [
        ("THEFT", "ARSON", 1, 0.25),
        ("THEFT", "THEFT", 3, 0.75),
    ]


def test_spelling_variants_map_to_most_frequent_label(spark, tables):
    labels = [
        "THEFT",
        "THEFT",
        "theft",
        " THEFT",
        "THEFTS",
        "ÉTÉ",
        "été",
        "",
        " ",
        None,
    ]
    data_dir = tables(crimes=[crime(n, kind=label) for n, label in enumerate(labels)])
    assert sorted(collect_rows(audits.label_spelling_variants(spark, data_dir))) == [
        ("primary_type", " THEFT", 1, "THEFT", 2),
        ("primary_type", "theft", 1, "THEFT", 2),
    ]
