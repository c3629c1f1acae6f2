"""Tests for streaming queries: micro-batch processing, restarts and incremental output."""

import random
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    crime,
    connect_duckdb,
    item,
    make_line_rows,
    collect_rows,
    count_rows_on_disk,
    write_parquet,
    write_tables,
)
from tillbeat.catalog import QUERIES
from tillbeat.crosscheck import load_duckdb_statement
from tillbeat.sources.deliveries import QUARANTINE
from tillbeat.sources.store import Store
from tillbeat.sources.tables import SCHEMAS
from tillbeat.streaming import crimes, customers, orders
from tillbeat.streaming.replay import NUM_BATCHES, replay_tables
from tillbeat.streaming.runner import Pace


@dataclass
class StreamHarness:
    """Manage one input directory per source table and the output directory of the stream under test."""

    root: Path
    names: list[str]
    files: int = 0

    def __post_init__(self):
        self.output_dir = str(self.root / "output")
        for name in self.names:
            (self.root / name).mkdir()

    def deliver(self, **rows):
        for name, table_rows in rows.items():
            self.files += 1
            path = self.root / name / f"file-{self.files}"
            if name == "crime_text":
                path.write_text(
                    "".join(f"{line}\n" for _, _, line in table_rows), encoding="utf-8"
                )
            else:
                write_parquet(path, table_rows, SCHEMAS[name])

    def run(self, spark, start_stream, **rows):
        self.deliver(**rows)
        start_stream(
            spark, *[str(self.root / name) for name in self.names], self.output_dir
        ).awaitTermination()
        return Store(spark, self.output_dir)


STREAMS = {
    "stream_monthly_crime_count": (
        crimes.follow_monthly_crime_count,
        ["crime_text"],
        crimes.MONTHLY_CRIMES,
    ),
    "stream_top_three_residence_crimes": (
        crimes.follow_residence_crimes,
        ["crimes"],
        crimes.RESIDENCE_CRIMES,
    ),
    "stream_district_crime_windows": (
        crimes.follow_district_windows,
        ["crimes"],
        crimes.DISTRICT_WINDOWS,
    ),
    "stream_top_customers": (
        customers.follow_top_customers,
        ["retail_orders", "retail_order_items"],
        customers.TOP_CUSTOMERS,
    ),
    "stream_inactive_customers": (
        customers.follow_inactive_customers,
        ["retail_customers", "retail_orders"],
        customers.INACTIVE_LIST,
    ),
    "stream_customer_spells": (
        customers.follow_customer_spells,
        ["retail_orders"],
        customers.SESSIONS,
    ),
    "stream_product_revenue_once": (
        orders.follow_product_totals,
        ["retail_order_items"],
        orders.PRODUCT_TOTALS,
    ),
    "stream_order_status_changes": (
        orders.follow_order_statuses,
        ["order_text"],
        orders.STATUS_CHANGES,
    ),
}


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    table_dir = tmp_path / "retail_order_items.parquet"
    table_dir.mkdir()
    for part in range(6):
        write_parquet(
            table_dir / f"part-{part}.parquet",
            [item(part, 1), item(99, 1)],
            SCHEMAS["retail_order_items"],
        )
    files = sorted(table_dir.iterdir())
    start_stream = mock.Mock(wraps=orders.follow_product_totals)
    store = replay_tables(
        spark, start_stream, tmp_path, retail_order_items=orders.SOLD_ITEM_SCHEMA
    )
    assert start_stream.call_args.args[1] == str(table_dir)
    assert (store.version, collect_rows(store.read(orders.PRODUCT_TOTALS))) == (
        NUM_BATCHES,
        [(1, 7, 7, 700)],
    )
    assert sorted(table_dir.iterdir()) == files


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, (_, sources, _) in STREAMS.items()
        if not sources[0].endswith("_text")
    ],
)
def test_table_stream_matches_duckdb_on_multi_file_tables(spark, tmp_path, name):
    rows = generate_edge_case_tables(seed=3)
    for source, schema in SCHEMAS.items():
        (tmp_path / "parts" / f"{source}.parquet").mkdir(parents=True)
        for part in range(NUM_BATCHES):
            write_parquet(
                tmp_path / "parts" / f"{source}.parquet" / f"{part}.parquet",
                rows.get(source, [])[part::NUM_BATCHES],
                schema,
            )
    expected = (
        connect_duckdb(write_tables(tmp_path, **rows))
        .execute(load_duckdb_statement(name))
        .fetchall()
    )
    assert_same_rows(
        collect_rows(QUERIES[name](spark, str(tmp_path / "parts"))), expected
    )


@pytest.mark.parametrize(
    "name",
    ["stream_top_customers", "stream_inactive_customers", "stream_customer_spells"],
)
def test_small_batch_does_not_rewrite_large_state(spark, tables, tmp_path, name):
    start_stream, sources, _ = STREAMS[name]
    large_batch = {
        "retail_customers": [(n,) for n in range(30_000)],
        "retail_orders": [(n, "2021-01-01", n) for n in range(20_000)],
        "retail_order_items": [item(n, n, float(n)) for n in range(20_000)],
    }
    small_batch = {
        "retail_orders": [(20_000, "2021-01-09", 77)],
        "retail_order_items": [item(20_000, 20_000, 5.0)],
    }
    if start_stream is customers.follow_top_customers:
        start_stream = partial(start_stream, data_dir=tables(**large_batch))
    harness = StreamHarness(tmp_path, sources)
    harness.run(
        spark, start_stream, **{source: large_batch[source] for source in sources}
    )
    initial_row_count = count_rows_on_disk(harness.output_dir)
    harness.run(
        spark,
        start_stream,
        **{source: small_batch[source] for source in sources if source in small_batch},
    )
    assert (
        10_000
        <= initial_row_count
        < count_rows_on_disk(harness.output_dir)
        < initial_row_count + 30
    )


def test_ranking_refills_candidates_when_returns_deplete_them(spark, tables, tmp_path):
    harness = StreamHarness(tmp_path, ["retail_orders", "retail_order_items"])
    start_stream = partial(
        customers.follow_top_customers,
        data_dir=tables(retail_customers=[(n,) for n in range(60) if n != 29]),
    )

    def run_and_get_ranking(**rows):
        return sorted(
            (row[3], row[1])
            for row in collect_rows(
                harness.run(spark, start_stream, **rows).read(customers.TOP_CUSTOMERS)
            )
        )

    undated_orders = [(n, None, n) for n in range(60)]
    purchases = [item(n, n, float(n)) for n in range(60)]
    assert run_and_get_ranking(
        retail_orders=undated_orders, retail_order_items=purchases
    ) == list(enumerate([59, 58, 57, 56, 55], 1))
    returned_items = [item(100 + n, n, -100.0) for n in range(31, 59)]
    assert run_and_get_ranking(retail_order_items=returned_items) == list(
        enumerate([59, 30, 28, 27, 26], 1)
    )
    assert run_and_get_ranking(retail_order_items=[item(200, 1, 25.0)]) == [
        (1, 59),
        (2, 30),
        (3, 28),
        (4, 27),
        (5, 1),
        (5, 26),
    ]


def test_single_file_table_is_replayed_in_multiple_batches(spark, tables):
    data_dir = tables(retail_order_items=[item(n % 5, 1) for n in range(9)])
    store = replay_tables(
        spark,
        orders.follow_product_totals,
        data_dir,
        retail_order_items=orders.SOLD_ITEM_SCHEMA,
    )
    assert (store.version, collect_rows(store.read(orders.PRODUCT_TOTALS))) == (
        NUM_BATCHES,
        [(1, 5, 5, 500)],
    )


def test_correction_retracts_previous_version_and_stale_version_is_ignored(
    spark, tmp_path
):
    harness = StreamHarness(tmp_path, ["crimes"])

    def run_and_get_top_crimes(*records):
        return collect_rows(
            harness.run(spark, crimes.follow_residence_crimes, crimes=records).read(
                crimes.RESIDENCE_CRIMES
            )
        )

    corrected_at = datetime(2022, 1, 1)
    assert run_and_get_top_crimes(crime(1), crime(2)) == [("THEFT", 2)]
    corrections = crime(1, kind="ARSON", updated_on=corrected_at), crime(
        2, place="STREET", updated_on=corrected_at
    )
    assert run_and_get_top_crimes(*corrections) == [("ARSON", 1)]
    assert run_and_get_top_crimes(crime(1), crime(2)) == [("ARSON", 1)]


def test_items_are_buffered_until_order_arrives_and_returns_update_ranking(
    spark, tables, tmp_path
):
    harness = StreamHarness(tmp_path, ["retail_orders", "retail_order_items"])
    start_stream = partial(
        customers.follow_top_customers, data_dir=tables(retail_customers=[(1,), (2,)])
    )

    def run_and_get_ranking(**rows):
        return sorted(
            row[1:4]
            for row in collect_rows(
                harness.run(spark, start_stream, **rows).read(customers.TOP_CUSTOMERS)
            )
        )

    assert (
        run_and_get_ranking(retail_order_items=[item(1, 1, 9.0), item(2, 2, 5.0)]) == []
    )
    assert run_and_get_ranking(
        retail_orders=[(1, "2021-01-01", 1), (2, "2021-01-02", 2)]
    ) == [(1, 9.0, 1), (2, 5.0, 2)]
    assert run_and_get_ranking(retail_order_items=[item(3, 1, -9.0)]) == [
        (1, 0.0, 2),
        (2, 5.0, 1),
    ]


def test_late_order_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(tmp_path, ["retail_orders"])
    initial_orders = [(1, "2021-01-01", 1), (2, "2021-03-02", 1)]
    initial_store = harness.run(
        spark, customers.follow_customer_spells, retail_orders=initial_orders
    )
    assert initial_store.read(customers.SESSIONS).count() == 2
    merged_store = harness.run(
        spark, customers.follow_customer_spells, retail_orders=[(3, "2021-01-31", 1)]
    )
    assert collect_rows(merged_store.read(customers.SESSIONS)) == [
        (1, date(2021, 1, 1), date(2021, 3, 2), 3)
    ]


def test_malformed_and_out_of_order_status_lines_are_quarantined(
    spark, tables, tmp_path
):
    harness = StreamHarness(tmp_path, ["order_text"])
    start_stream = partial(
        orders.follow_order_statuses,
        data_dir=tables(retail_orders=[(1, "d", 1, "OPEN")]),
    )
    harness.run(
        spark,
        start_stream,
        order_text=make_line_rows(["1,d,1,HELD", "broken"], first_id=10),
    )
    store = harness.run(
        spark,
        start_stream,
        order_text=make_line_rows(["1,d,1,LOST"], 5)
        + make_line_rows(["1,d,1,OPEN"], 20),
    )
    assert sorted(collect_rows(store.read(orders.STATUS_CHANGES))) == [
        (10, 1, "OPEN", "HELD"),
        (20, 1, "HELD", "OPEN"),
    ]
    assert dict(collect_rows(store.read(QUARANTINE).select("line_id", "reason"))) == {
        5: "out_of_order",
        11: "missing_field",
    }


def test_running_stream_processes_new_files_on_arrival(spark, tmp_path):
    harness = StreamHarness(tmp_path, ["crime_text"])
    trigger = Pace(interval="100 milliseconds", max_files=1)
    query = crimes.follow_monthly_crime_count(
        spark, tmp_path / "crime_text", harness.output_dir, trigger
    )
    try:
        for file_count in (1, 2):
            (tmp_path / "draft").write_text("1,K,01/01/2021,B,C,THEFT\nbroken\n")
            (tmp_path / "draft").rename(tmp_path / "crime_text" / f"file-{file_count}")
            query.processAllAvailable()
            store = Store(spark, harness.output_dir)
            assert collect_rows(store.read(crimes.MONTHLY_CRIMES)) == [
                ("202101", "THEFT", file_count)
            ]
            assert store.read(QUARANTINE).count() == file_count
    finally:
        query.stop()


def test_stream_fails_when_store_is_ahead_of_checkpoint(spark, tmp_path):
    harness = StreamHarness(tmp_path, ["crime_text"])
    Store(spark, harness.output_dir).commit(batch_id=7)
    with pytest.raises(Exception, match="holds batch 7"):
        harness.run(
            spark,
            crimes.follow_monthly_crime_count,
            crime_text=make_line_rows(["broken"]),
        )
