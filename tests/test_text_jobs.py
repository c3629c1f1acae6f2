"""Tests for jobs that read text files. All customers, crimes and malformed lines are synthetic."""

from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import trim

from tests.awkward_tables import CRIME_HEADER
from tests.helpers import row_multiset, make_df, make_line_rows, collect_rows
from tillbeat.jobs import (
    archive,
    crime_reports,
    export,
    loads,
    retail_reports,
    screening,
    text_sql,
)
from tillbeat.plans import text_reports
from tillbeat.sources import scratch
from tillbeat.sources.deliveries import QUARANTINE, MalformedLineError
from tillbeat.sources.files import Files
from tillbeat.sources.layouts import LINES
from tillbeat.sources.store import Store
from tillbeat.sources.tables import read_table
from tillbeat.sources.textfiles import TextFiles, unpack

CUSTOMERS = [
    f"{n},First{n},Last{n},mail,hidden,street,city,ZZ,00{n}" for n in (1, 2, 3, 4)
]
# Customer 9 is missing from CUSTOMERS, and customer 3 has orders on two days in January.
ORDERS = [
    "1,2021-01-05,9,OPEN",
    "2,2021-01-05,1,OPEN",
    "3,2021-01-05,2,OPEN",
    "4,2021-01-05,3,OPEN",
    "5,2021-01-06,3,OPEN",
    "6,2020-12-31,2,OPEN",
]
SUBTOTALS = [(1, 50), (2, 0.1), (2, 0.2), (3, 0.3), (4, 0.15), (5, 0.1), (6, -1)]
ITEMS = [f"1,{order_id},1,1,{subtotal},1" for order_id, subtotal in SUBTOTALS]


def make_crime_line(crime_date, crime_type, location="RESIDENCE"):
    return f"1,K1,{crime_date} 01:00:00 AM,BLOCK,01,{crime_type},DETAILS,{location},true,false,1,0,0,01/01/2022 01:00:00 AM"


CRIMES = [
    CRIME_HEADER,
    *[make_crime_line("10/01/2021", "THEFT")] * 2,
    CRIME_HEADER,
    make_crime_line("02/01/2021", "FRAUD"),
    *[make_crime_line("02/01/2021", "THEFT", "STREET")] * 2,
    make_crime_line("10/01/2021", "ARSON"),
    make_crime_line("10/01/2021", "BRIBERY"),
]


@pytest.fixture
def shop(text_folder):
    return (
        text_folder(ORDERS[:2], ORDERS[2:]),
        text_folder(ITEMS),
        text_folder(CUSTOMERS),
    )


def read_quarantined_rows(spark, output_dir, *columns):
    return row_multiset(Store(spark, output_dir).read(QUARANTINE).select(*columns))


def test_inactive_customers_with_counts_and_quarantine(spark, text_folder, output_dir):
    orders_dir = text_folder(ORDERS, ["7,2021-01-01, 4,OPEN", ""])
    report_df = retail_reports.run_inactive_customers(
        spark, text_folder(CUSTOMERS), orders_dir, output_dir
    )
    assert collect_rows(report_df) == [(4, "First4", "Last4")]
    assert Store(spark, output_dir).marks["counts"] == {
        "orders": 6,
        "customers": 4,
        "inactive_customers": 1,
    }
    assert read_quarantined_rows(
        spark, output_dir, "file_name", "line_no", "bad_column", "raw_line"
    ) == row_multiset(
        [
            ("part-1.txt", 1, "order_customer_id", "7,2021-01-01, 4,OPEN"),
            ("part-1.txt", 2, None, ""),
        ]
    )


def test_strict_mode_fails_on_malformed_line_and_preserves_previous_report(
    spark, shop, text_folder, output_dir
):
    orders_dir, items_dir, customers_dir = shop
    retail_reports.run_top_customers(
        spark, orders_dir, items_dir, customers_dir, output_dir, strict=True
    )
    malformed_items_dir = text_folder(["1,1,1,1,1,$1"])
    with pytest.raises(
        MalformedLineError, match="bad_number in order_item_product_price"
    ):
        retail_reports.run_top_customers(
            spark,
            orders_dir,
            malformed_items_dir,
            customers_dir,
            output_dir,
            strict=True,
        )
    assert Store(spark, output_dir).read(retail_reports.TOP_CUSTOMER_RANKS).count() == 4


def test_unknown_customers_are_dropped_before_ranking_and_equal_totals_tie(
    spark, shop, output_dir
):
    assert collect_rows(
        retail_reports.run_top_customers(spark, *shop, output_dir, n=2)
    ) == [
        ("202012", 2, -1.0, "First2", "Last2", 1, 1),
        ("202101", 1, 0.3, "First1", "Last1", 1, 1),
        ("202101", 2, 0.3, "First2", "Last2", 1, 1),
    ]


def test_text_report_ranks_before_dropping_unknown_customers(spark, shop, output_dir):
    expected = [
        "First2,Last2,202012,-1.00",
        "First1,Last1,202101,0.30",
        "First2,Last2,202101,0.30",
    ]
    report_df = retail_reports.run_top_customer_lines(spark, *shop, output_dir, n=2)
    assert [line for (line,) in collect_rows(report_df)] == expected
    (report_dir,) = Store(spark, output_dir).folders(retail_reports.TOP_CUSTOMER_LINES)
    assert (
        "".join(
            file.read_text() for file in sorted(Path(report_dir).glob("part-*"))
        ).splitlines()
        == expected
    )


def test_top_customer_days_ranks_daily_totals_and_registers_views(
    spark, shop, output_dir
):
    report_rows = collect_rows(
        retail_reports.run_top_customer_days(spark, *shop[:2], output_dir)
    )
    assert report_rows[:2] == [(202012, 2, -1.0, 1), (202101, 9, 50.0, 1)]
    assert report_rows[-2:] == [(202101, 3, 0.15, 3), (202101, 3, 0.1, 4)]
    assert (spark.table("orders").count(), spark.table("orderItems").count()) == (6, 7)
    assert collect_rows(spark.sql(text_reports.TOP_CUSTOMER_DAYS)) == report_rows


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (retail_reports.run_inactive_customers, (CUSTOMERS, ORDERS)),
        (retail_reports.run_top_customers, (ORDERS, ITEMS, CUSTOMERS)),
        (retail_reports.run_top_customer_lines, (ORDERS, ITEMS, CUSTOMERS)),
        (retail_reports.run_top_customer_days, (ORDERS, ITEMS)),
        (crime_reports.run_monthly_crime_count, (CRIMES,)),
        (crime_reports.run_monthly_crime_lines, (CRIMES,)),
        (crime_reports.run_top_crime_types, (CRIMES,)),
        (text_sql.run_text_reports, (CUSTOMERS, ORDERS, ITEMS, CRIMES)),
    ],
)
def test_strict_mode_identifies_malformed_line_and_commits_nothing(
    spark, text_folder, output_dir, job, inputs
):
    input_dirs = [
        *map(text_folder, inputs[:-1]),
        text_folder([*inputs[-1][:2], "broken"]),
    ]
    with pytest.raises(
        MalformedLineError, match="file part-0.txt, line 3: missing_field"
    ):
        job(spark, *input_dirs, output_dir, strict=True)
    assert Store(spark, output_dir).version == 0


def test_text_report_quarantines_date_with_incomplete_month(
    spark, shop, text_folder, output_dir
):
    job_args = text_folder([*ORDERS, "7,2021-1,1,OPEN"]), *shop[1:], output_dir
    retail_reports.run_top_customer_lines(spark, *job_args)
    assert read_quarantined_rows(
        spark, output_dir, "line_no", "reason", "bad_column"
    ) == row_multiset([(7, "bad_value", "order_date")])
    with pytest.raises(MalformedLineError, match="bad_value in order_date"):
        retail_reports.run_top_customer_lines(spark, *job_args, strict=True)


@pytest.mark.parametrize(
    "job", [crime_reports.run_monthly_crime_count, loads.run_crime_load]
)
@mock.patch.object(scratch, "SMALL_BYTES", 0)
def test_quarantine_tracks_source_lines_across_subdirectories_headers_and_splits(
    spark, tmp_path, output_dir, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    malformed_by_file = {
        "mon day/a+b 100%.txt": (1, 77, 200),
        "tuesday/a+b 100%.txt": (150,),
    }
    for file_name, line_numbers in malformed_by_file.items():
        (tmp_path / "in box" / file_name).parent.mkdir(parents=True)
        lines = (
            "broken" if line_no in line_numbers else CRIMES[line_no % 9]
            for line_no in range(1, 201)
        )
        (tmp_path / "in box" / file_name).write_text("\n".join(lines))
    job(session, tmp_path / "in box", output_dir)
    expected = [
        (file_name, line_no)
        for file_name, line_numbers in malformed_by_file.items()
        for line_no in line_numbers
    ]
    assert read_quarantined_rows(
        spark, output_dir, "file_name", "line_no"
    ) == row_multiset(expected)


def test_quarantine_preserves_original_file_name_of_archived_lines(spark, output_dir):
    long_name = "née/=%" * 200
    lines = [
        (-7 * n, long_name, "broken" if n in (5, 2500) else ORDERS[0])
        for n in range(1, 4001)
    ]
    with mock.patch.object(scratch, "SMALL_BYTES", 0):
        (unpacked_dir,) = unpack(
            make_df(
                spark, [*lines, (1, "", ORDERS[0]), (2, "", "")], LINES
            ).repartition(3)
        )
    assert len(list(Path(unpacked_dir).glob("files/*/band=*"))) > 4
    loads.run_order_load(spark, unpacked_dir, output_dir)
    assert read_quarantined_rows(
        spark, output_dir, "file_name", "line_no"
    ) == row_multiset([(long_name, 3996), (long_name, 1501), ("", 2)])


def test_category_tree_load_quarantines_lines_from_both_sources(
    spark, text_folder, output_dir
):
    tree_df = loads.run_category_tree_load(
        spark,
        text_folder(["1,2,Kites", "x,2,Toys"]),
        text_folder(["2,Out", "3"]),
        output_dir,
    )
    assert collect_rows(tree_df) == [(2, "Out", 1, "Kites")]
    expected_rejects = [
        ("category_text", 2, "bad_number"),
        ("department_text", 2, "missing_field"),
    ]
    assert read_quarantined_rows(
        spark, output_dir, "source_table", "line_no", "reason"
    ) == row_multiset(expected_rejects)


def test_sql_on_text_counts_rejected_lines_using_each_report_schema(
    spark, text_folder, output_dir, caplog
):
    crimes_dir = text_folder(
        CRIMES, ["1,K,03/01/2021,BLOCK,01,SIX FIELDS", "ID,Case Number,Date"]
    )
    for report_name, row_count, rejected_count in (
        ("monthly_crimes", 6, 1),
        ("residence_crimes", 3, 2),
    ):
        assert (
            text_sql.run_sql_on_text(
                spark, report_name, crimes_dir=crimes_dir, output_dir=output_dir
            ).count()
            == row_count
        )
        assert Store(spark, output_dir).marks["counts"] == {
            "rejected_lines": rejected_count
        }
        assert f"leaves out {rejected_count} malformed lines" in caplog.text


def test_strict_sql_on_text_fails_on_malformed_unused_field(spark, text_folder):
    with pytest.raises(MalformedLineError, match="order_item_product_price"):
        text_sql.run_sql_on_text(
            spark,
            "SELECT count(*) FROM order_items",
            items_dir=text_folder(["1,1,1,1,1,$1"]),
            strict=True,
        )


def test_top_n_below_one_is_rejected_before_reading_input(spark, output_dir):
    with pytest.raises(ValueError, match="at least 1"):
        retail_reports.run_top_customer_lines(
            spark, "missing", "missing", "missing", output_dir, n=0
        )


def test_monthly_crimes_are_sorted_and_counted(spark, text_folder, output_dir):
    report_df = crime_reports.run_monthly_crime_count(
        spark, text_folder(CRIMES), output_dir, strict=True
    )
    assert collect_rows(report_df)[:3] == [
        ("202102", "THEFT", 2),
        ("202102", "FRAUD", 1),
        ("202110", "THEFT", 2),
    ]
    assert Store(spark, output_dir).marks["counts"] == {"result_rows": 5}


def test_unpadded_month_keys_sort_lexicographically_and_require_numeric_month(
    spark, text_folder, output_dir
):
    crimes_dir = text_folder(CRIMES, [make_crime_line("1/1/2021", "X")])
    report_df = crime_reports.run_monthly_crime_lines(spark, crimes_dir, output_dir)
    expected = [
        "202110,2,THEFT",
        "202110,1,ARSON",
        "202110,1,BRIBERY",
        "20212,2,THEFT",
        "20212,1,FRAUD",
    ]
    assert [line for (line,) in collect_rows(report_df)] == expected
    assert read_quarantined_rows(
        spark, output_dir, "reason", "bad_column"
    ) == row_multiset([("bad_value", "crime_date")])


def test_top_crime_types_break_ties_by_name(spark, text_folder, output_dir):
    crimes_dir = text_folder(CRIMES)
    residence_df = crime_reports.run_top_crime_types(spark, crimes_dir, output_dir)
    assert collect_rows(residence_df) == [("THEFT", 2), ("ARSON", 1), ("BRIBERY", 1)]
    assert collect_rows(
        crime_reports.run_top_crime_types(
            spark, crimes_dir, output_dir, location="STREET"
        )
    ) == [("THEFT", 2)]


@pytest.mark.parametrize(
    ("load", "lines", "records"),
    [
        (loads.run_order_load, ORDERS, 6),
        (loads.run_order_item_load, ITEMS, 7),
        (loads.run_customer_load, CUSTOMERS, 4),
        (loads.run_crime_load, CRIMES, 7),
        (loads.run_product_load, ["1,2,Kite,,9.99,kite.jpg"], 1),
    ],
)
def test_load_is_idempotent(spark, text_folder, output_dir, load, lines, records):
    input_dir = text_folder(lines, ["broken"])
    for _ in range(2):
        assert load(spark, input_dir, output_dir).count() == records
    assert read_quarantined_rows(spark, output_dir, "raw_line") == row_multiset(
        [("broken",)]
    )


def test_load_accepts_single_file_or_nested_directories(spark, tmp_path, output_dir):
    for day, lines in {"monday": ORDERS[:2], "tuesday": ORDERS[2:]}.items():
        (tmp_path / "in" / day).mkdir(parents=True)
        (tmp_path / "in" / day / "orders.txt").write_text("\r\n".join(lines))
    assert (
        loads.run_order_load(
            spark, tmp_path / "in" / "monday" / "orders.txt", output_dir
        ).count()
        == 2
    )
    assert row_multiset(
        loads.run_order_load(spark, tmp_path / "in", output_dir).select("order_status")
    ) == {("OPEN",): 6}


def test_orders_are_partitioned_by_month(spark, text_folder, output_dir):
    loads.run_order_load(
        spark, text_folder(ORDERS, ["7,2021-02-30,1,OPEN"]), output_dir
    )
    partition_dirs = Store(spark, output_dir).folders(loads.ORDERS)
    assert [Path(path).name for path in partition_dirs] == [
        "month=202012",
        "month=202101",
        "month=other",
    ]


def test_file_validation_writes_no_rows_from_rejected_file(spark, tables, output_dir):
    lines = make_line_rows(ORDERS[:2], 1, "good.txt") + make_line_rows(
        [*ORDERS[2:], ""], 3, "bad.txt"
    )
    assert row_multiset(
        screening.run_file_gate(spark, tables(order_text=lines), output_dir)
    ) == row_multiset(
        [
            ("order_text", "good.txt", 2, 0, None, True, 2),
            ("order_text", "bad.txt", 5, 1, 7, False, 0),
        ]
    )
    accepted_df = Store(spark, output_dir).read(screening.ACCEPTED_TABLES["order_text"])
    assert row_multiset(accepted_df.select("order_id")) == row_multiset([(1,), (2,)])


def test_archive_assigns_line_ids_in_file_order_and_ingests_each_file_once(
    spark, text_folder, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    files = [
        [f"file {file_no} line {line_no}" for line_no in range(300)] + [""]
        for file_no in range(3)
    ]
    assert (
        archive.run_archive(
            session, text_folder(*files[:2]), tmp_path, "order_text"
        ).count()
        == 602
    )
    assert (
        archive.run_archive(
            session, text_folder(*files), tmp_path, "order_text"
        ).count()
        == 301
    )
    archived_df = read_table(spark, tmp_path, "order_text").select(
        "line_id", "raw_line"
    )
    assert sorted(collect_rows(archived_df)) == list(enumerate(sum(files, []), 1))


def test_archive_ingests_modified_files_and_subdirectories(spark, tmp_path):
    def write_and_archive(**files):
        for file_name, content in files.items():
            (tmp_path / "in" / "order_text" / file_name).parent.mkdir(
                parents=True, exist_ok=True
            )
            (tmp_path / "in" / "order_text" / file_name).write_text(content)
        return row_multiset(
            archive.run_delivery_archive(
                spark, tmp_path / "in", tmp_path / "archive"
            ).drop("source_table")
        )

    initial_rows = row_multiset(
        [
            ("part", 1, "a"),
            ("part", 2, "b"),
            ("late/part", 1, "a"),
            ("late/part", 2, "b"),
        ]
    )
    assert (
        write_and_archive(**{"part": "a\nb\n", "late/part": "a\nb\n"})
        == write_and_archive()
        == initial_rows
    )
    with mock.patch.object(Files, "move", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        write_and_archive(part="b\na\n")
    assert write_and_archive() == initial_rows + row_multiset(
        [("part", 1, "b"), ("part", 2, "a")]
    )
    assert sorted(
        collect_rows(
            read_table(spark, tmp_path / "archive", "order_text").select("line_id")
        )
    ) == [(n,) for n in range(1, 7)]


def test_archive_rejects_existing_file_name_without_digest(
    spark, text_folder, tmp_path
):
    make_df(
        spark, make_line_rows(["old"], file_name="part-0.txt"), LINES
    ).write.parquet(str(tmp_path / "order_text.parquet"))
    with pytest.raises(ValueError, match="part-0.txt is in the table without a digest"):
        archive.run_archive(spark, text_folder(["new"]), tmp_path, "order_text")


def test_archived_lines_round_trip_through_unpack(spark):
    lines = ["\ufeff1,first", "\ufeff2,second", "", " ", '"', "𝒜\x00"]
    (unpacked_dir,) = unpack(make_df(spark, make_line_rows(lines), LINES).coalesce(1))
    assert [
        line
        for (line,) in collect_rows(
            TextFiles.read(spark, unpacked_dir).lines.select("raw_line")
        )
    ] == lines


def test_export_round_trips_and_overwrites_previous_export(spark, output_dir):
    values = [None, "", " ", '"', '""', ",", "a\r\nb", "\n", "\r", "\\", '\\"', "#"]
    values += ["\ufeff", "𝒜", "null", "x" * 50_000]
    values += [
        "".join(characters)
        for length in (1, 2, 3)
        for characters in product('\x00",a', repeat=length)
    ]
    rows = [(n, a, b) for n, (a, b) in enumerate(zip(values, reversed(values)))]
    for input_rows in (rows, rows[:3]):
        df = make_df(spark, input_rows, "id bigint, a string, b string")
        assert row_multiset(export.export_rows(df, output_dir)) == row_multiset(
            input_rows
        )


def test_lossy_export_is_not_committed(spark, output_dir):
    df = make_df(spark, [(1, " padded ")], "id bigint, a string")
    with mock.patch.object(export, "quoted_field", trim), pytest.raises(
        export.ExportMismatchError
    ):
        export.export_rows(df, output_dir)
    assert Store(spark, output_dir).version == 0
