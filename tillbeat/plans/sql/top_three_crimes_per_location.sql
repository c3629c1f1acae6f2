SELECT month_key, location_description, crime_type, count(*) AS crime_count,
       (rank() OVER (PARTITION BY month_key, location_description ORDER BY count(*) DESC))::INT AS type_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY month_key, location_description) AS location_share
FROM timed_crimes
WHERE crime_type IS NOT NULL AND location_description IS NOT NULL
GROUP BY month_key, location_description, crime_type
QUALIFY type_rank <= 3
