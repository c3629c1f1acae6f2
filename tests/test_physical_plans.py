"""Check the physical plan properties that let the reports scale, with auto-broadcast disabled to mimic large inputs."""

import re

import pytest

from tests.helpers import get_executed_plan
from tillbeat.catalog import QUERIES
from tillbeat.plans import sales
from tillbeat.plans.inactivity import never_ordered
from tillbeat.plans.top_customers import top_unique_by_rank
from tillbeat.sources.deliveries import PLAIN_ORDER_ITEMS_PARSER
from tillbeat.sources.tables import read_sales, read_table, read_tables


@pytest.fixture(scope="module")
def session(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return no_broadcast_session


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def plan_of(session, data_dir):
    return lambda name: get_executed_plan(QUERIES[name](session, data_dir))


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", ",".join(schemas)))


def test_inactive_customers_use_anti_join_on_distinct_customer_ids(session, data_dir):
    plan = get_executed_plan(
        never_ordered(
            *read_tables(session, data_dir, "retail_customers", "retail_orders")
        )
    )
    assert "LeftAnti" in plan and "HashAggregate(keys=[customer_id" in plan
    assert get_scanned_columns(plan) == {
        "customer_id",
        "customer_fname",
        "customer_lname",
        "order_customer_id",
    }


def test_top_three_crimes_push_down_filter_and_avoid_global_sort(plan_of):
    plan = plan_of("top_three_residence_crimes_sql")
    assert (
        "EqualTo(location_description,RESIDENCE)" in plan
        and "TakeOrderedAndProject(limit=3" in plan
    )
    assert get_scanned_columns(plan) == {"primary_type", "location_description"}


@pytest.mark.parametrize(
    "name", ["top_customers_dense", "top_customers_sql", "top_customer_streaks"]
)
def test_rankings_aggregate_before_join_and_apply_group_limit_before_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    assert re.search(
        r"HashAggregate\(keys=\[order_item_order_id\S*\], functions=\[partial_sum", plan
    )
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)
    assert {c for c in get_scanned_columns(plan) if "item" in c} == {
        "order_item_order_id",
        "order_item_subtotal",
    }


def test_order_revenue_with_duplicates_shuffles_each_input_once(session, data_dir):
    plan = get_executed_plan(
        sales.order_revenue_with_duplicates(*read_sales(session, data_dir))
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_unique_customer_ranking_scans_each_table_once(session, data_dir):
    monthly = sales.revenue_by_month_key(
        sales.order_revenue(*read_sales(session, data_dir))
    )
    assert (
        get_executed_plan(
            top_unique_by_rank(
                monthly, read_table(session, data_dir, "retail_customers")
            )
        ).count("FileScan")
        == 3
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [("cohort_retention", "customer_id"), ("monthly_crime_restatements", "crime_id")],
)
def test_operations_on_same_key_share_one_shuffle(plan_of, name, key):
    assert plan_of(name).count(f"Exchange hashpartitioning({key}") == 1


def test_date_is_parsed_once_without_blocking_predicate_pushdown(plan_of):
    plan = plan_of("residence_crime_hours")
    assert plan.count("RLIKE(") == 1
    assert "EqualTo(location_description,RESIDENCE)" in plan


def test_line_parsing_does_not_shuffle(session, data_dir):
    plan = get_executed_plan(
        PLAIN_ORDER_ITEMS_PARSER.records(
            read_table(session, data_dir, "order_item_text")
        )
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "customer_revenue_concentration",
        "crime_month_change",
        "daily_revenue_trend",
        "monthly_revenue_bridge",
        "products_bought_together",
        "recommend_products",
        "repeat_residence_crimes",
        "similar_customer_names",
        "unsold_products_by_month",
    ],
)
def test_queries_avoid_cross_joins_forced_broadcasts_and_unpartitioned_windows(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search(r"CartesianProduct|Broadcast", plan)
    # A window spec lists its partition columns first, so one starting with a sort order or frame is unpartitioned.
    assert not re.search(
        r"windowspecdefinition\(([^,]* (ASC|DESC)|specifiedwindowframe)", plan
    )
