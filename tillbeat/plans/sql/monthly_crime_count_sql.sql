SELECT month_key, crime_type, count(*) AS row_count, count(crime_type) AS type_count FROM all_crimes GROUP BY ALL
