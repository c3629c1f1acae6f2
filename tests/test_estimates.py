"""Test the approximate reports against exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, expr, xxhash64

from tests.helpers import connect_duckdb, collect_rows
from tillbeat.crosscheck import load_duckdb_statement, with_shared_ctes
from tillbeat.jobs.buyer_summaries import (
    approx_active_customers,
    approx_inactive_customers,
    filter_inactive_customers,
    write_buyer_filter,
)
from tillbeat.plans.estimates import (
    approx_customer_revenue_quantiles,
    approx_frequent_crime_spots,
)


@pytest.fixture(params=["sf0.001", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def run_exact_query(data_dir, statement):
    return connect_duckdb(data_dir).execute(with_shared_ctes(statement)).fetchall()


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    periods_sql = "SELECT *, unnest([month_key, month_key[1:4], 'all']) AS period FROM dated_orders"
    expected = run_exact_query(
        data_dir,
        f"SELECT period, count(*), count(DISTINCT customer_id) FROM ({periods_sql}) GROUP BY ALL",
    )
    assert sorted(collect_rows(approx_active_customers(spark, data_dir))) == [
        (period, orders, pytest.approx(buyers, rel=0.05, abs=2))
        for period, orders, buyers in sorted(expected)
    ]


def test_revenue_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    revenue_sql = "SELECT month_key, sum(amount)::DOUBLE AS r FROM dated_orders WHERE item_count > 0 GROUP BY 1, customer_id"
    revenues = dict(
        run_exact_query(
            data_dir,
            f"SELECT month_key, list(r ORDER BY r) FROM ({revenue_sql}) GROUP BY ALL",
        )
    )
    rows = collect_rows(approx_customer_revenue_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        month: len(values) for month, values in revenues.items()
    }
    for month, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(revenues[month], estimate) + 1
            max_rank = bisect_right(revenues[month], estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * count + 1)
                <= quantile * count
                <= max_rank + (0.002 * count + 1)
            )


def test_frequent_crime_spots_match_exact_heavy_hitters(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT block_name, primary_type, count(*) AS n, sum(count(*)) OVER () AS total FROM crimes
           WHERE block_name IS NOT NULL AND primary_type IS NOT NULL GROUP BY 1, 2 QUALIFY n * 500 >= total""",
    )
    assert (
        sorted(collect_rows(approx_frequent_crime_spots(spark, data_dir)))
        == sorted(expected)
        != []
    )


def test_approx_inactive_customers_has_perfect_precision_and_high_recall(
    spark, data_dir
):
    expected = set(
        connect_duckdb(data_dir)
        .execute(load_duckdb_statement("inactive_customers_sql"))
        .fetchall()
    )
    actual = collect_rows(approx_inactive_customers(spark, data_dir))
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
    assert set(actual) <= expected


@pytest.mark.parametrize(
    ("spread", "share"),
    [(col, 0.1), (xxhash64, 0.45)],
    ids=["dense ids", "scattered ids"],
)
def test_buyer_filter_is_much_smaller_than_raw_ids(spark, tmp_path, spread, share):
    customers_df = spark.range(300_000).select(
        spread("id").alias("customer_id"), expr("hash(id) % 3 != 0 AS buys")
    )
    orders_df = customers_df.filter("buys").selectExpr(
        "customer_id AS order_customer_id"
    )
    orders_df.write.parquet(str(tmp_path / "ids"))
    write_buyer_filter(orders_df, tmp_path / "summary")
    ids_size, filter_size = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("ids", "summary")
    )
    assert filter_size < share * ids_size

    inactive_df = filter_inactive_customers(
        customers_df.selectExpr("*", "'' AS customer_fname", "'' AS customer_lname"),
        tmp_path / "summary",
    )
    counts = dict(
        collect_rows(
            inactive_df.join(customers_df, "customer_id").groupBy("buys").count()
        )
    )
    assert (
        list(counts) == [False]
        and counts[False] > 0.99 * customers_df.filter("NOT buys").count()
    )


def test_all_customers_are_inactive_without_orders(spark, tables):
    assert (
        approx_inactive_customers(
            spark, tables(retail_customers=[(n,) for n in range(50)])
        ).count()
        == 50
    )
