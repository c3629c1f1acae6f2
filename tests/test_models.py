"""Evaluate the models against simple baselines on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_same_rows,
    crime,
    connect_duckdb,
    make_df,
    item,
    collect_rows,
)
from tillbeat.crosscheck import with_shared_ctes
from tillbeat.models import (
    arrests,
    audit_verdicts,
    crime_forecast,
    crime_types,
    lapse,
    odd_orders,
    offers,
    segments,
)
from tillbeat.plans.crime_trends import counts_by_calendar_month
from tillbeat.sources.layouts import CRIMES, PRODUCTS
from tillbeat.sources.tables import read_sales, read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def to_pandas(df):
    return df.toArrow().to_pandas()


def select(data_dir, query):
    return connect_duckdb(data_dir).execute(with_shared_ctes(query)).fetchall()


def area_under_curve(scores, labels):
    labels = np.asarray(labels, dtype=bool)
    mean_rank = pd.Series(np.asarray(scores)).rank()[labels].mean()
    return (mean_rank - (labels.sum() + 1) / 2) / (~labels).sum()


def test_lapse_model_beats_recency_and_constant_baselines(spark, data_dir):
    predictions = to_pandas(lapse.predict_customer_lapse(spark, data_dir))
    expected = select(
        data_dir,
        """SELECT customer_id, DATE '2023-07-01' - max(order_day) FILTER (order_day < '2023-07-01') AS days,
                  NOT bool_or(order_day BETWEEN '2023-07-01' AND '2023-12-31')
           FROM dated_orders GROUP BY customer_id HAVING days IS NOT NULL""",
    )
    assert sorted(predictions.iloc[:, :3].itertuples(index=False, name=None)) == sorted(
        expected
    )
    assert predictions.lapse_probability.between(0, 1).all()
    recency_auc = area_under_curve(predictions.days_inactive, predictions.lapsed)
    assert (
        area_under_curve(predictions.lapse_probability, predictions.lapsed)
        > recency_auc
    )
    assert (
        (predictions.lapse_probability - predictions.lapsed) ** 2
    ).mean() < 0.7 * predictions.lapsed.var()


def test_lapse_probabilities_ignore_orders_after_cutoff(spark, data_root):
    orders, items = read_sales(spark, data_root / "sf0.01")
    full_history_scores, pre_cutoff_scores = (
        dict(
            collect_rows(
                lapse.predict_lapse_probabilities(df, items).select(
                    "customer_id", "lapse_probability"
                )
            )
        )
        for df in (orders, orders.where("order_date < '2023-07-01'"))
    )
    assert full_history_scores == pytest.approx(pre_cutoff_scores, abs=2e-6)


def test_segments_are_compact_and_ordered_by_revenue(spark, data_dir):
    customers = to_pandas(segments.segment_customers(spark, data_dir))
    log_rfm = np.log1p(customers[list(segments.RFM_COLUMNS)].clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.total_revenue.is_monotonic_increasing
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(customers)), customers.segment].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


def test_identical_customers_share_one_segment(spark):
    customers = make_df(
        spark,
        [(0, 1, -2.0)] * 3,
        "days_inactive int, order_count bigint, total_revenue double",
    )
    assert (
        collect_rows(segments.with_segment(customers).select("segment")) == [(0,)] * 3
    )


def test_recommendations_exclude_past_purchases_and_beat_best_seller_baseline(
    spark, data_dir
):
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    purchases_sql = """SELECT customer_id, product_id, min(order_day) FROM items JOIN dated_orders USING (order_id)
                   JOIN retail_products USING (product_id) WHERE quantity > 0 GROUP BY ALL"""
    for customer, product, first_day in select(data_dir, purchases_sql):
        (purchased if first_day < offers.CUTOFF else held_out)[customer].add(product)
    recommended = defaultdict(dict)
    for customer, rank, product in collect_rows(
        offers.recommend_products(spark, data_dir)
    ):
        recommended[customer][rank] = product

    assert recommended.keys() == purchased.keys()
    assert all(sorted(ranks) == list(range(1, 11)) for ranks in recommended.values())
    assert all(
        len(set(recommended[customer].values()) - purchased[customer]) == 10
        for customer in purchased
    )
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    eval_customers = held_out.keys() & purchased.keys()
    baseline_hits = sum(
        not held_out[c].isdisjoint(
            [p for p in best_sellers if p not in purchased[c]][:10]
        )
        for c in eval_customers
    )
    assert (
        sum(not held_out[c].isdisjoint(recommended[c].values()) for c in eval_customers)
        > 1.05 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(1)
    categories = rng.integers(1, 5, size=30)
    purchases = rng.poisson(
        np.outer(rng.exponential(2, size=60), rng.exponential(0.4, size=30))
    )
    purchases[:, 29], purchases[0, :28] = 0, 1
    purchase_rows = [
        (int(c), int(p), int(purchases[c, p])) for c, p in zip(*purchases.nonzero())
    ]
    result = offers.best_offers(
        make_df(
            spark,
            purchase_rows,
            "customer_id bigint, product_id bigint, purchases bigint",
        ),
        make_df(
            spark,
            [(product, str(category)) for product, category in enumerate(categories)],
            PRODUCTS,
        ),
        n=4,
        prior=3,
    )

    same_category = categories[:, None] == categories
    popularity = purchases.sum(axis=0)
    scores = popularity * (
        purchases @ same_category / (popularity @ same_category) + 3 / popularity.sum()
    )
    top_scores = defaultdict(list)
    for customer, _, product in sorted(collect_rows(result)):
        assert not purchases[customer, product]
        top_scores[customer].append(scores[customer, product])
    for customer in np.flatnonzero(purchases.any(axis=1)):
        assert top_scores[customer] == pytest.approx(
            sorted(scores[customer, purchases[customer] == 0], reverse=True)[:4]
        )


def test_count_purchases_includes_only_pre_cutoff_purchases_of_known_products(
    spark, tables
):
    data_dir = tables(
        retail_orders=[
            (1, "2023-06-30", 7),
            (2, "2023-07-01", 7),
            (3, "2023-02-30", 7),
        ],
        retail_order_items=[item(n, n) for n in (1, 2, 3)]
        + [item(4, 1, quantity=-1), item(5, 1, product_id=99)],
        retail_products=[(1,)],
    )
    products = read_table(spark, data_dir, "retail_products")
    assert collect_rows(
        offers.count_purchases(*read_sales(spark, data_dir), products, date(2023, 7, 1))
    ) == [(7, 1, 1)]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    forecasts = to_pandas(crime_forecast.forecast_monthly_crimes(spark, data_dir))
    count_rows = select(
        data_dir,
        "SELECT crime_type, month_key, count(*) FROM timed_crimes GROUP BY ALL",
    )
    counts = Counter({row[:2]: row[2] for row in count_rows})
    training_types = {
        crime_type
        for crime_type, month in counts
        if crime_type is not None and month < "2023"
    }
    assert sorted(forecasts.iloc[:, :4].itertuples(index=False, name=None)) == sorted(
        (
            crime_type,
            f"2023{m:02}",
            counts[crime_type, f"2023{m:02}"],
            counts[crime_type, f"2022{m:02}"],
        )
        for crime_type in training_types
        for m in range(1, 13)
    )
    assert (forecasts.forecast_count >= 0).all()
    baseline_error = (forecasts.year_ago_count - forecasts.actual_count).abs().sum()
    assert (
        forecasts.forecast_count - forecasts.actual_count
    ).abs().sum() < 0.9 * baseline_error


@pytest.mark.parametrize("share", [0.05, 1 / 3, 0.5])
def test_forecast_and_month_weights_are_robust_to_an_outlier_month(
    spark, data_dir, share
):
    rows = collect_rows(
        counts_by_calendar_month(read_table(spark, data_dir, "crimes")).select(
            "crime_type", "month", "crime_count"
        )
    )
    june = 2021 * 12 + 5
    june_total = sum(count for _, month, count in rows if month == june)
    factor = (
        share / (1 - share) * (sum(row[2] for row in rows) - june_total) / june_total
    )
    skewed_rows = [
        (crime_type, month, round(count * factor) if month == june else count)
        for crime_type, month, count in rows
    ]
    forecasts = to_pandas(
        crime_forecast.forecast(
            make_df(
                spark, skewed_rows, "crime_type string, month int, crime_count bigint"
            )
        )
    )
    baseline_error = (forecasts.year_ago_count - forecasts.actual_count).abs().sum()
    assert (
        forecasts.forecast_count - forecasts.actual_count
    ).abs().sum() < 0.9 * baseline_error

    def fit_weights(counts):
        return crime_forecast.fit_seasonality(
            sum((Counter({month: count}) for _, month, count in counts), Counter())
        )[0]

    assert (
        fit_weights(skewed_rows)
        == pytest.approx(fit_weights(rows) | {june: 0}, abs=0.02)
        and min(fit_weights(rows).values()) > 0
    )


def test_forecast_captures_trend_and_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def expected_count(month):
        return (10_000 + 100 * (month - 2019 * 12)) * (2 if month % 12 == 6 else 1)

    def run_forecast(rows):
        result = crime_forecast.forecast(
            make_df(spark, rows, "crime_type string, month int, crime_count bigint")
        )
        return [row[-1] for row in sorted(collect_rows(result))]

    history = [
        ("THEFT", month, expected_count(month)) for month in range(2019 * 12, 2023 * 12)
    ]
    clean_forecast = run_forecast(history)
    assert clean_forecast == pytest.approx(
        [expected_count(month) for month in range(2023 * 12, 2024 * 12)], rel=0.01
    )
    assert (
        run_forecast([*history, ("THEFT", 1970 * 12, 1), ("THEFT", 2023 * 12, 10**9)])
        == clean_forecast
    )


def test_arrest_model_beats_per_type_arrest_rate_baseline(spark, data_dir):
    predictions = to_pandas(arrests.predict_arrest(spark, data_dir))
    assert [(len(predictions),)] == select(
        data_dir, "SELECT count(*) FROM timed_crimes WHERE occurred_at >= '2023-01-01'"
    )
    assert predictions.arrest_probability.between(0, 1).all()
    rates_sql = "SELECT crime_type, avg(arrest::INT) FROM timed_crimes WHERE occurred_at < '2023-01-01' GROUP BY ALL"
    labeled = predictions.dropna(subset="arrest")
    type_rates = labeled.primary_type.map(dict(select(data_dir, rates_sql)))
    baseline_auc = area_under_curve(
        type_rates.fillna(type_rates.mean()), labeled.arrest
    )
    assert (
        area_under_curve(labeled.arrest_probability, labeled.arrest)
        > baseline_auc + 0.05
    )


def test_arrest_model_avoids_label_leakage_and_handles_unseen_categories(spark):
    after_cutoff = "06/01/2023 10:00:00 AM"
    train_rows = [
        crime(n, kind=crime_type, arrest=crime_type == "ARSON")
        for n, crime_type in enumerate(["ARSON", "THEFT"] * 20)
    ]
    test_rows = [
        crime(100, after_cutoff, arrest=True, case_number="A"),
        crime(101, after_cutoff, arrest=False, updated_on=datetime(2024, 1, 1)),
        crime(102, after_cutoff, kind=None, place="MOON"),
        crime(103, after_cutoff, kind="ARSON"),
    ]
    result = arrests.predict_arrest_probabilities(
        make_df(spark, train_rows + test_rows, CRIMES)
    )
    theft_score, other_theft_score, unseen_score, arson_score = [
        row[-1] for row in sorted(collect_rows(result))
    ]
    assert theft_score == other_theft_score < unseen_score < arson_score


def test_crime_type_accuracy_matches_description_lookup_baseline(spark, data_dir):
    result = crime_types.fill_missing_crime_types(spark, data_dir)
    expected_sql = """SELECT crime_id, updated_on, primary_type, coalesce(primary_type, '') <> '' AS typed FROM crimes
                  WHERE NOT typed OR crime_date[7:10] = '2023'"""
    assert_same_rows(
        collect_rows(result.drop("predicted_type")), select(data_dir, expected_sql)
    )
    ((baseline_accuracy,),) = select(
        data_dir,
        """WITH typed AS (SELECT *, crime_date[7:10] IS NOT DISTINCT FROM '2023' AS held
                          FROM crimes WHERE primary_type <> '')
           SELECT avg((guess IS NOT DISTINCT FROM primary_type)::INT) FROM typed
           LEFT JOIN (SELECT crime_description, mode(primary_type) AS guess FROM typed WHERE NOT held GROUP BY ALL)
           USING (crime_description) WHERE held""",
    )
    held_out = to_pandas(result).query("held_out")
    assert (
        held_out.predicted_type == held_out.primary_type
    ).mean() >= baseline_accuracy - 0.002


def test_crime_type_prediction_falls_back_to_tokens_then_majority_class(spark):
    train_rows = [
        crime(1, kind="ARSON", place=None, crime_description="SET A FIRE")
    ] * 3
    train_rows += [
        crime(2, kind="THEFT", place=None, crime_description="TOOK A BAG")
    ] * 5
    descriptions = ["SET A FIRE", "filler " * 5000 + "fire!", "unheard of", None]
    unlabeled = [
        crime(n, kind="", crime_description=description)
        for n, description in enumerate(descriptions, 10)
    ]
    predictions = sorted(
        collect_rows(
            crime_types.predict_crime_types(
                make_df(spark, train_rows + unlabeled, CRIMES)
            )
        )
    )
    assert [row[-1] for row in predictions] == ["ARSON", "ARSON", "THEFT", "THEFT"]
    assert [
        row[-1]
        for row in collect_rows(
            crime_types.predict_crime_types(make_df(spark, unlabeled, CRIMES))
        )
    ] == [None] * 4


def test_order_anomalies_are_relative_to_customer_history(spark, tables):
    rng = np.random.default_rng(2)
    bulk_buyer, small_buyer = 0, 1
    line_items = [
        (customer, int(rng.integers(1, 5)), 10.0)
        for customer in range(1, 100)
        for _ in range(12)
    ]
    line_items += [(bulk_buyer, int(rng.integers(400, 600)), 10.0) for _ in range(12)]
    line_items += [(small_buyer, 500, 10.0), (small_buyer + 1, 2, 25.0)]
    data_dir = tables(
        retail_orders=[
            (order_id, None, customer)
            for order_id, (customer, _, _) in enumerate(line_items)
        ],
        retail_order_items=[
            (n, n, 1, units, units * price, price)
            for n, (_, units, price) in enumerate(line_items)
        ],
        retail_products=[{"product_id": 1, "product_price": 10.0}],
    )
    scored_orders = to_pandas(odd_orders.unusual_orders(spark, data_dir)).sort_values(
        "order_id"
    )
    anomalies = scored_orders.query("is_unusual")
    assert len(scored_orders) == len(line_items)
    assert list(anomalies.order_id) == [len(line_items) - 2, len(line_items) - 1]
    assert list(anomalies.main_trait) == ["units", "list_price_gap"]
    assert anomalies.usual_total.between(10, 40).all()


def test_audit_verdict_model_beats_order_total_baseline(spark, data_dir):
    predictions = to_pandas(audit_verdicts.predict_audit_verdicts(spark, data_dir))
    assert (
        predictions.order_id.is_unique
        and predictions.found_odd.isna().any()
        and predictions.odd_probability.between(0, 1).all()
    )
    totals_sql = "SELECT order_item_order_id, sum(order_item_subtotal) FROM audited_order_items GROUP BY ALL"
    labeled = predictions.dropna(subset="found_odd")
    baseline_auc = area_under_curve(
        labeled.order_id.map(dict(select(data_dir, totals_sql))), labeled.found_odd
    )
    assert (
        area_under_curve(labeled.odd_probability, labeled.found_odd)
        > baseline_auc + 0.05
    )
