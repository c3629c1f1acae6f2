WITH versions AS (
    SELECT crime_id, crime_type, month_key, occurred_at, updated_on,
           date_trunc('month', occurred_at) + INTERVAL 1 MONTH AS closed_at,
           row_number() OVER newest_first AS age, lag(updated_on) OVER newest_first AS replaced_on
    FROM all_crimes
    WINDOW newest_first AS (
        PARTITION BY crime_id ORDER BY updated_on DESC, crime_date DESC NULLS LAST, crime_type DESC NULLS LAST
    )
), reports AS (
    SELECT month_key, crime_type, crime_id, bool_or(age = 1) AS is_current,
           bool_or(updated_on < closed_at AND (age = 1 OR replaced_on >= closed_at)) AS at_close
    FROM versions WHERE occurred_at IS NOT NULL GROUP BY ALL
)
SELECT month_key, crime_type, count(*) FILTER (at_close) AS count_at_close,
       count(*) FILTER (NOT at_close) AS added_since, count(*) FILTER (NOT is_current) AS removed_since,
       count(*) FILTER (is_current) AS current_count
FROM reports WHERE at_close OR is_current
GROUP BY ALL
