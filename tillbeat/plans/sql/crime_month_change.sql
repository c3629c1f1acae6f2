WITH kept AS (
    SELECT * FROM timed_crimes WHERE crime_type IS NOT NULL
), months AS (
    SELECT strftime(unnest(generate_series(date_trunc('month', min(occurred_at)), max(occurred_at), INTERVAL 1 MONTH)),
                    '%Y%m') AS month_key
    FROM kept
)
SELECT *, (crime_count - year_ago_count) / nullif(year_ago_count, 0) AS year_change
FROM (
    SELECT crime_type, month_key, count(crime_id) AS crime_count,
           lag(count(crime_id), 1) OVER by_month AS previous_count,
           lag(count(crime_id), 12) OVER by_month AS year_ago_count
    FROM (SELECT * FROM (SELECT DISTINCT crime_type FROM kept), months) LEFT JOIN kept USING (crime_type, month_key)
    GROUP BY crime_type, month_key
    WINDOW by_month AS (PARTITION BY crime_type ORDER BY month_key)
)
