"""Registry of queries by name. Each takes a SparkSession and the input table directory, and returns a DataFrame."""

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
from tillbeat.plans import (
    accounts,
    audits,
    baskets,
    crime_corrections,
    crime_counts,
    crime_trends,
    customer_value,
    estimates,
    hotspots,
    inactivity,
    products,
    profiling,
    returns,
    revenue,
    sql_reports,
    top_customers,
)
from tillbeat.streaming import crimes, customers, orders

_QUERIES = (
    address_history.customer_address_history,
    buyer_summaries.approx_active_customers,
    buyer_summaries.approx_inactive_customers,
    crime_reports.monthly_crime_count_job,
    crime_reports.monthly_crime_lines_job,
    crime_reports.top_three_residence_crimes_job,
    crime_versions.latest_crime_versions,
    crime_versions.refresh_monthly_crime_counts,
    export.export_customers_text,
    loads.load_orders,
    loads.load_order_items,
    loads.load_customers,
    loads.load_crimes,
    loads.load_products,
    loads.load_category_tree,
    marts.monthly_customer_revenue,
    marts.order_item_facts,
    order_merges.upsert_orders,
    order_merges.append_new_order_items,
    publishing.publish_reports,
    retail_reports.inactive_customers_job,
    retail_reports.top_customers_job,
    retail_reports.top_customers_lines_job,
    retail_reports.top_customer_days_job,
    screening.rejected_retail_lines,
    screening.strict_file_gate,
    archive.archive_deliveries,
    daily_retail.daily_retail_job,
    text_sql.sql_on_text_job,
    profiling.profile_loaded_tables,
    accounts.linked_customer_accounts,
    accounts.similar_customer_names,
    audits.orphan_references,
    audits.subtotal_mismatches,
    audits.month_key_audit,
    audits.crime_split_audit,
    audits.label_spelling_variants,
    baskets.products_bought_together,
    baskets.frequent_product_sets,
    crime_corrections.monthly_crime_restatements,
    crime_corrections.crime_type_corrections,
    crime_counts.top_three_crimes_per_location,
    crime_counts.arrest_rate_totals,
    crime_trends.crime_month_change,
    crime_trends.residence_crime_hours,
    crime_trends.daily_crime_spikes,
    crime_trends.repeat_residence_crimes,
    customer_value.customer_revenue_concentration,
    customer_value.customer_value_scores,
    estimates.approx_customer_revenue_quantiles,
    estimates.approx_frequent_crime_spots,
    hotspots.crime_hotspot_regions,
    inactivity.customers_inactive_in_period,
    inactivity.inactive_share_by_place,
    inactivity.cohort_retention,
    products.department_revenue_totals,
    products.top_products_per_category,
    products.unsold_products_by_month,
    returns.returns_with_purchases,
    revenue.monthly_orders_by_status,
    revenue.daily_revenue_trend,
    revenue.monthly_revenue_bridge,
    sql_reports.inactive_customers_sql,
    sql_reports.monthly_crime_count_sql,
    sql_reports.top_three_residence_crimes_sql,
    sql_reports.top_customers_sql,
    top_customers.top_customers_dense,
    top_customers.top_customers_rule_comparison,
    top_customers.top_customer_streaks,
    crimes.stream_monthly_crime_count,
    crimes.stream_top_three_residence_crimes,
    crimes.stream_district_crime_windows,
    customers.stream_top_customers,
    customers.stream_inactive_customers,
    customers.stream_customer_spells,
    orders.stream_product_revenue_once,
    orders.stream_order_status_changes,
    arrests.predict_arrest,
    crime_forecast.forecast_monthly_crimes,
    crime_types.fill_missing_crime_types,
    lapse.predict_customer_lapse,
    odd_orders.unusual_orders,
    audit_verdicts.predict_audit_verdicts,
    offers.recommend_products,
    segments.segment_customers,
)

QUERIES = {query.__name__: query for query in _QUERIES}
