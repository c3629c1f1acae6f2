"""Failure recovery and idempotency tests for jobs that maintain stored tables. All records are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.helpers import (
    row_multiset,
    crime,
    make_df,
    item,
    make_line_rows,
    collect_rows,
    count_rows_on_disk,
    stopped_at_commit,
)
from tillbeat.jobs import (
    address_history,
    crime_versions,
    daily_retail,
    marts,
    order_merges,
    publishing,
)
from tillbeat.plans.top_customers import top_customers_dense
from tillbeat.sources.deliveries import QUARANTINE
from tillbeat.sources.layouts import LINES
from tillbeat.sources.store import ID_RANGE_BITS, Store
from tillbeat.sources.tables import read_tables

DISTANT_ID = 5 << ID_RANGE_BITS


def read_quarantined_ids(spark, output_dir):
    return sorted(
        line_id
        for (line_id,) in collect_rows(
            Store(spark, output_dir).read(QUARANTINE).select("line_id")
        )
    )


def test_restarted_publication_runs_only_unfinished_reports(spark, tables, output_dir):
    data_dir = tables(
        retail_customers=[(1,), (2,)],
        retail_orders=[(1, "2021-01-01", 1)],
        retail_order_items=[item(1, 1, 12.34)],
        crimes=[crime(1), crime(2, place="STREET")],
    )

    def get_report_versions():
        return [
            Store(spark, f"{output_dir}/{name}").version for name in publishing.REPORTS
        ]

    with stopped_at_commit(after=2):
        publishing.run_publication(spark, data_dir, output_dir, "monday")
    assert sorted(get_report_versions()) == [0, 0, 1, 1]
    assert collect_rows(
        publishing.run_publication(spark, data_dir, output_dir, "monday")
    ) == [
        ("inactive_customers", 1, 1),
        ("monthly_crimes", 1, 2),
        ("residence_crimes", 1, 1),
        ("top_customers", 1, 1234),
    ]
    assert get_report_versions() == [1, 1, 1, 1]
    publishing.run_publication(
        spark, data_dir, output_dir, "tuesday", only="monthly_crimes"
    )
    assert get_report_versions() == [1, 2, 1, 1]
    with pytest.raises(ValueError, match="unknown report"):
        publishing.run_publication(
            spark, data_dir, output_dir, "tuesday", only="weather"
        )


def test_upsert_is_atomic_and_idempotent(spark, tables, output_dir):
    existing_orders = [
        (1, "d", 1, "OPEN"),
        (2, None, 1, "OPEN"),
        (3, "d", 1, "OPEN"),
        (DISTANT_ID, "d", 1, "OPEN"),
    ]
    lines = [
        "1,d,1,HELD",
        "1,d,1,SENT",
        "2,,1,OPEN",
        "3,d,1,HELD",
        "3,d,1,OPEN",
        "4,d,1,OPEN",
        "broken",
    ]
    data_dir = tables(retail_orders=existing_orders, order_text=make_line_rows(lines))
    with stopped_at_commit(after=1):
        order_merges.run_order_upsert(spark, data_dir, output_dir)
    initial_store = Store(spark, output_dir)
    assert (
        sorted(row[:4] for row in collect_rows(initial_store.read(order_merges.ORDERS)))
        == existing_orders
    )

    merged_rows = sorted(
        collect_rows(order_merges.run_order_upsert(spark, data_dir, output_dir))
    )
    assert [row[3:] for row in merged_rows] == [
        ("SENT", "updated"),
        ("OPEN", "updated"),
        ("OPEN", "unchanged"),
        ("OPEN", "inserted"),
        ("OPEN", "unchanged"),
    ]
    assert Store(spark, output_dir).folders(
        order_merges.ORDERS, ["5"]
    ) == initial_store.folders(order_merges.ORDERS, ["5"])
    rerun_rows = sorted(
        collect_rows(order_merges.run_order_upsert(spark, data_dir, output_dir))
    )
    assert rerun_rows == [(*row[:4], "unchanged") for row in merged_rows]
    assert read_quarantined_ids(spark, output_dir) == [7]


def test_stale_delivery_does_not_overwrite_newer_data(spark, tables, output_dir):
    lines = make_line_rows(["1,d,1,HELD", "1,d,1,SENT"])
    order_merges.run_order_upsert(spark, tables(order_text=lines), output_dir)
    merged_df = order_merges.merge_orders(make_df(spark, lines[:1], LINES), output_dir)
    assert collect_rows(merged_df) == [(1, "d", 1, "SENT", "unchanged")]


@pytest.mark.parametrize(
    ("merge", "line"),
    [
        (order_merges.merge_orders, "{},d,1,OPEN"),
        (order_merges.append_order_items, "{},1,1,1,1,1"),
        (address_history.merge_addresses, "{},Pat,Doe,,,Main St,,,"),
        (
            crime_versions.refresh_counts,
            "{0},K,0{0}/15/2021 10:00:00 AM,,,THEFT,,,,,,,,07/01/2021 01:00:00 AM",
        ),
    ],
)
def test_late_line_with_lower_id_is_applied_exactly_once(
    spark, output_dir, merge, line
):
    initial_lines = [(10, "a", line.format(1)), (1000, "a", line.format(2))]
    late_lines = [
        (3, "b", line.format(3)),
        (-(2**63), "b", line.format(4)),
        (4, "b", "broken"),
        (2**63 - 1, "c", line.format(5)),
    ]
    assert merge(make_df(spark, initial_lines, LINES), output_dir).count() == 2
    assert (
        merge(make_df(spark, initial_lines + late_lines, LINES), output_dir).count()
        == 5
    )
    rows_written = count_rows_on_disk(output_dir)
    assert (
        merge(make_df(spark, initial_lines + late_lines, LINES), output_dir).count()
        == 5
    )
    assert count_rows_on_disk(output_dir) == rows_written and read_quarantined_ids(
        spark, output_dir
    ) == [4]


def test_late_line_does_not_override_noop_update_with_higher_id(
    spark, tables, output_dir
):
    data_dir = tables(
        retail_orders=[(1, "d", 1, "OPEN")],
        order_text=make_line_rows(["1,d,1,OPEN"], 9),
    )
    order_merges.run_order_upsert(spark, data_dir, output_dir)
    merged_df = order_merges.merge_orders(
        make_df(spark, make_line_rows(["1,d,1,HELD"], 2), LINES), output_dir
    )
    assert collect_rows(merged_df) == [(1, "d", 1, "OPEN", "unchanged")]


@pytest.mark.parametrize(
    ("run", "merge", "table", "line"),
    [
        (
            order_merges.run_order_upsert,
            order_merges.merge_orders,
            "retail_orders",
            "{},d,1,SENT",
        ),
        (
            address_history.run_address_history,
            address_history.merge_addresses,
            "retail_customers",
            "{},P,D,,,New St,,,",
        ),
    ],
)
def test_upsert_does_not_rewrite_existing_rows(
    spark, tables, output_dir, run, merge, table, line
):
    run(spark, tables(**{table: [(n,) for n in range(20_000)]}), output_dir)
    merged_df = merge(
        make_df(spark, make_line_rows([line.format(7), line.format(20_000)]), LINES),
        output_dir,
    )
    assert merged_df.count() > 20_000 and count_rows_on_disk(output_dir) < 20_010


def test_daily_job_is_independent_of_delivery_order_and_recovers_from_failure(
    spark, tables, tmp_path
):
    initial_data_dir = tables(
        retail_customers=[(1,), (2,), (3,)],
        retail_orders=[(1, "2021-01-01", 1)],
        retail_order_items=[item(1, 1, 5.0)] * 2,
    )
    monday_dir = tables(
        order_text=make_line_rows(["1,2021-01-01,3,OPEN", "broken"], 1, "monday.txt"),
        order_item_text=make_line_rows(["1,1,1,1,99,99", "2,1,1,1,2,2"]),
    )
    tuesday_dir = tables(
        customer_text=make_line_rows(['4,"Doe, Jr",,,,,,,']),
        order_text=make_line_rows(["1,2021-01-01,2,OPEN"], 3, "tuesday.txt"),
        order_item_text=make_line_rows(["2,1,1,1,30,30"], 3),
    )
    for scenario, delivery_dirs in {
        "in order": (monday_dir, tuesday_dir),
        "late": (tuesday_dir, monday_dir),
    }.items():
        store_dir = tmp_path / scenario
        with stopped_at_commit(after=1, committed=scenario == "late"):
            daily_retail.run_daily_retail(
                spark, delivery_dirs[0], store_dir, initial_data_dir
            )
        for delivery_dir in delivery_dirs:
            changes_df = daily_retail.run_daily_retail(spark, delivery_dir, store_dir)
        expected = [
            ("top_customers", "202101", 2, 7.0),
            *[("inactive_customers", None, n, None) for n in (1, 3, 4)],
        ]
        assert row_multiset(
            daily_retail.snapshot_reports(Store(spark, store_dir))
        ) == row_multiset(expected)
        assert collect_rows(
            Store(spark, store_dir).read(QUARANTINE).select("file_name", "line_id")
        ) == [("monday.txt", 2)]
    assert ("top_customers", "202101", 2, True, True, 35.0, 7.0) in collect_rows(
        changes_df
    )
    with pytest.raises(ValueError, match="no archived retail lines"):
        daily_retail.run_daily_retail(spark, tmp_path / "nowhere", store_dir)


@pytest.mark.parametrize("committed", [False, True])
def test_restarted_append_does_not_lose_or_duplicate_rows(
    spark, tables, output_dir, committed
):
    lines = [
        "1,1,1,1,1.00,1",
        "1,1,1,1,2,1",
        "2,1,1,1,5,5",
        "2,1,1,1,6,6",
        "2,1,1,1,6,6",
        "broken",
    ]
    data_dir = tables(
        retail_order_items=[item(1, 1)] * 2, order_item_text=make_line_rows(lines)
    )
    with stopped_at_commit(after=1, committed=committed):
        order_merges.run_order_item_append(spark, data_dir, output_dir)
    appended_df = order_merges.run_order_item_append(spark, data_dir, output_dir)
    assert sorted(collect_rows(appended_df)) == [
        (*item(1, 1), False, 1),
        (*item(2, 1, 5.0), not committed, 2),
    ]
    assert read_quarantined_ids(spark, output_dir) == [6]


def test_reports_include_rows_merged_into_data_dir(spark, tables):
    data_dir = tables(
        retail_customers=[(1,)],
        retail_orders=[(1, "2021-01-01", 1)],
        retail_order_items=[item(1, 1, 5.0)],
        order_text=make_line_rows(["2,2021-01-02,1,OPEN"]),
        order_item_text=make_line_rows(["2,2,1,1,2.50,2.50"]),
    )
    order_merges.run_order_upsert(spark, data_dir, f"{data_dir}/retail_orders")
    order_merges.run_order_item_append(
        spark, data_dir, f"{data_dir}/retail_order_items"
    )
    assert [row[:3] for row in collect_rows(top_customers_dense(spark, data_dir))] == [
        ("202101", 1, 7.5)
    ]


def test_address_history_matches_for_single_overlapping_and_late_deliveries(
    spark, tables, tmp_path
):
    street_updates = [
        (1, "B"),
        (2, "X"),
        (1, "B"),
        (1, "A"),
        (2, "Y"),
        (1, "C"),
        (1, "A"),
    ]
    lines = make_line_rows(
        [
            f"{customer_id},Pat,Doe,,,{street},,,"
            for customer_id, street in street_updates
        ]
        + ["broken"]
    )
    existing_customers = [
        {"customer_id": 1, "customer_street": "A", "customer_city": ""}
    ]
    data_dir = tables(retail_customers=existing_customers, customer_text=lines)
    full_load_df = address_history.run_address_history(spark, data_dir, tmp_path / "a")
    versions_df = full_load_df.select(
        "customer_id", "version_no", "customer_street", "from_line_id", "to_line_id"
    )
    assert sorted(collect_rows(versions_df)) == [
        (1, 1, "A", None, 1),
        (1, 2, "B", 1, 4),
        (1, 3, "A", 4, 6),
        (1, 4, "C", 6, 7),
        (1, 5, "A", 7, None),
        (2, 1, "X", 2, 5),
        (2, 2, "Y", 5, None),
    ]

    address_history.run_address_history(
        spark, tables(retail_customers=existing_customers), tmp_path / "b"
    )
    for delivery in (lines[:4], lines[2:], lines):
        incremental_df = address_history.merge_addresses(
            make_df(spark, delivery, LINES), tmp_path / "b"
        )
    assert row_multiset(incremental_df) == row_multiset(full_load_df)
    assert read_quarantined_ids(spark, tmp_path / "b") == [8]

    address_history.run_address_history(
        spark,
        tables(retail_customers=existing_customers, customer_text=lines[3:]),
        tmp_path / "c",
    )
    assert row_multiset(
        address_history.merge_addresses(
            make_df(spark, lines[:3], LINES), tmp_path / "c"
        )
    ) == row_multiset(full_load_df)


def test_refresh_applies_corrections_and_rewrites_only_affected_partitions(
    spark, tables, output_dir
):
    def make_update_line(crime_id, month, updated_on):
        return f"{crime_id},K,{month}/15/2021 10:00:00 AM,,,THEFT,,,,,,,,{updated_on}"

    existing_crimes = [
        crime(n, f"0{n}/15/2021 10:00:00 AM", updated_on=datetime(2021, 6, 1))
        for n in (1, 2, 3)
    ]
    lines = [
        make_update_line(1, "02", "07/01/2021 01:00:00 AM"),
        make_update_line(3, "04", "05/01/2021 01:00:00 AM"),
        make_update_line(4, "04", "?"),
    ]
    data_dir = tables(crimes=existing_crimes, crime_text=make_line_rows(lines))
    with stopped_at_commit(after=1):
        crime_versions.run_crime_count_refresh(spark, data_dir, output_dir)
    march_dirs = Store(spark, output_dir).folders(
        crime_versions.MONTHLY_COUNTS, ["202103"]
    )

    for _ in range(2):
        counts_df = crime_versions.run_crime_count_refresh(spark, data_dir, output_dir)
        assert sorted(collect_rows(counts_df)) == [
            ("202102", "THEFT", 2),
            ("202103", "THEFT", 1),
        ]
    assert (
        Store(spark, output_dir).folders(crime_versions.MONTHLY_COUNTS, ["202103"])
        == march_dirs
    )
    assert read_quarantined_ids(spark, output_dir) == [3]


def test_revenue_rerun_overwrites_only_requested_month(spark, tables, output_dir):
    orders = [(1, "2021-01-01", 1), (2, "2021-02-01", 1), (3, "", 1), (4, None, 1)]
    initial_dir = tables(
        retail_orders=orders, retail_order_items=[item(n, n) for n in range(5)]
    )
    marts.run_customer_revenue(spark, initial_dir, output_dir)
    corrected_dir = tables(
        retail_orders=orders, retail_order_items=[item(n, n, 2.0) for n in (1, 3, 4)]
    )

    def rerun_month(month):
        revenue_df = marts.run_customer_revenue(
            spark, corrected_dir, output_dir, month, undated=month is None
        )
        return dict(collect_rows(revenue_df.select("month_key", "total_revenue")))

    assert rerun_month("202101") == {"202101": 2.0, "202102": 1.0, "": 1.0, None: 1.0}
    assert rerun_month("") == {"202101": 2.0, "202102": 1.0, "": 2.0, None: 1.0}
    assert rerun_month("202102") == {"202101": 2.0, "": 2.0, None: 1.0}
    assert rerun_month(None) == {"202101": 2.0, "": 2.0, None: 2.0}


def test_item_facts_rerun_overwrites_table(spark, tables, output_dir):
    items = [item(1, 1), item(1, 1), item(2, 9)]
    for month in ("2021-01", "2021-02"):
        data_dir = tables(
            retail_orders=[(1, f"{month}-01", 1)], retail_order_items=items
        )
        facts_df = marts.run_item_facts(spark, data_dir, output_dir)
    assert row_multiset(facts_df.select("order_item_id", "month_key")) == row_multiset(
        [(1, "202102"), (2, None)]
    )


def test_large_item_join_limits_partition_size_and_deduplicates(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    data_dir = tables(retail_orders=[(1, "2021-01-01", 1)])
    table_names = (
        "retail_orders",
        "retail_customers",
        "retail_products",
        "retail_categories",
        "retail_departments",
    )
    orders_df, *lookup_dfs = read_tables(session, data_dir, *table_names)
    ids_df = session.range(1_200_000).union(session.range(1_000))
    items_df = ids_df.selectExpr(
        "id AS order_item_id",
        "id DIV 3 AS order_item_order_id",
        "id % 7 AS order_item_product_id",
        "1 AS order_item_quantity",
        "1.5D AS order_item_subtotal",
    )
    facts_df = marts.build_item_facts(orders_df, items_df, *lookup_dfs).withColumn(
        "task", spark_partition_id()
    )
    _, partition_sizes, dated_counts = zip(
        *collect_rows(facts_df.groupBy("task").agg(count("*"), count("month_key")))
    )
    assert (sum(partition_sizes), sum(dated_counts)) == (1_200_000, 3)
    assert max(partition_sizes) < 500_000
