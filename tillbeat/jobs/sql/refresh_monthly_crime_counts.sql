SELECT strftime(occurred_at, '%Y%m') AS month_key, crime_type, count(*) AS crime_count
FROM (
    SELECT * FROM (
        SELECT crime_id, updated_on, nullif(crime_date, '') AS crime_date, nullif(crime_type, '') AS crime_type,
               occurred_at
        FROM all_crimes
        UNION ALL
        SELECT ids[1], times[14], f[3], f[6], times[3] FROM quoted_crimes WHERE times[14] IS NOT NULL AND NOT is_header
    )
    QUALIFY row_number() OVER (
        PARTITION BY crime_id ORDER BY updated_on DESC, crime_date DESC NULLS LAST, crime_type DESC NULLS LAST
    ) = 1
)
GROUP BY ALL
