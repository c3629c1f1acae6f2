"""Run every query on four datasets and compare the results with its DuckDB reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import assert_same_rows, connect_duckdb, collect_rows, write_tables
from tillbeat.catalog import QUERIES
from tillbeat.crosscheck import load_duckdb_statement, list_statement_names
from tillbeat.operators import skew
from tillbeat.sources import scratch


@pytest.fixture(scope="module", params=["sf0.01", "odd", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("there is no folder odd beside the samples")
    if request.param in ("sf0.01", "odd"):
        yield str(data_root / request.param)
        return
    rows_by_table = generate_edge_case_tables() if request.param == "awkward" else {}
    # Lower the skew threshold so these small tables exercise the salted join and banding code paths.
    with mock.patch.object(skew, "MIN_PIECE_ROWS", 3):
        yield write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. They run concurrently because each is too small to saturate the machine."""

    def run_query(name):
        session = spark.newSession()
        with scratch.cleaned_up():
            result_df = QUERIES[name](session, data_dir)
            return result_df.columns, collect_rows(result_df)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_duckdb_reference(results, data_dir, name):
    columns, rows = results[name].result()
    expected = connect_duckdb(data_dir).execute(load_duckdb_statement(name))
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_statement_names())))
def test_query_without_reference_returns_finite_values(results, name):
    _, rows = results[name].result()
    assert all(
        abs(value) < float("inf")
        for row in rows
        for value in row
        if isinstance(value, float)
    )
