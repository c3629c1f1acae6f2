SELECT first_type, current_type, count(*) AS report_count,
       count(*) / sum(count(*)) OVER (PARTITION BY first_type) AS first_type_share
FROM (
    SELECT first(primary_type ORDER BY updated_on, crime_date NULLS FIRST, primary_type NULLS FIRST) AS first_type,
           last(primary_type ORDER BY updated_on, crime_date NULLS FIRST, primary_type NULLS FIRST) AS current_type
    FROM crimes GROUP BY crime_id
)
GROUP BY first_type, current_type
