"""Test helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from threading import Lock
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbeat.sources.store import Store
from tillbeat.sources.tables import SCHEMAS


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Tuples may omit trailing columns; missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema):
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(directory, **rows):
    for name, schema in SCHEMAS.items():
        write_parquet(directory / f"{name}.parquet", rows.pop(name, []), schema)
    assert not rows, f"unknown tables: {list(rows)}"
    return str(directory)


def make_line_rows(lines, first_id=1, file_name="delivery.txt"):
    return [(line_id, file_name, line) for line_id, line in enumerate(lines, first_id)]


def item(item_id, order_id, subtotal=1.0, product_id=1, quantity=1):
    return item_id, order_id, product_id, quantity, subtotal, subtotal


def crime(
    crime_id,
    date_str="01/15/2021 10:00:00 AM",
    kind="THEFT",
    place="RESIDENCE",
    **overrides,
):
    base_fields = {
        "crime_id": crime_id,
        "crime_date": date_str,
        "primary_type": kind,
        "location_description": place,
    }
    return {"updated_on": datetime(2021, 2, 1), **base_fields, **overrides}


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def row_multiset(result):
    """Return the rows of a DataFrame or list as a multiset for order-insensitive comparison."""
    return Counter(result if isinstance(result, list) else collect_rows(result))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating floating-point error due to operation order."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [
                f"{v + 0.0:.9g}" if isinstance(v, float) else repr(v) for v in row
            ],
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def count_rows_on_disk(directory):
    """Count the rows in all Parquet files under a directory, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopped_at_commit(after=0, committed=False):
    """Allow ``after`` commits, then inject a failure just before the next one, or just after it if ``committed``."""
    original_commit = Store.commit
    successful_commits = []
    commit_lock = Lock()

    def commit_with_failure(store, **commit_kwargs):
        with commit_lock:
            if len(successful_commits) < after or committed:
                original_commit(store, **commit_kwargs)
            if len(successful_commits) >= after:
                raise InterruptedError("stopped for the test")
            successful_commits.append(store)

    with mock.patch.object(Store, "commit", commit_with_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
