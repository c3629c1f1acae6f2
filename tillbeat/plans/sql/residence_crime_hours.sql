SELECT crime_type, hour(occurred_at)::INT AS hour_of_day,
       count(*) FILTER (isodow(occurred_at) = 1) AS monday,
       count(*) FILTER (isodow(occurred_at) = 2) AS tuesday,
       count(*) FILTER (isodow(occurred_at) = 3) AS wednesday,
       count(*) FILTER (isodow(occurred_at) = 4) AS thursday,
       count(*) FILTER (isodow(occurred_at) = 5) AS friday,
       count(*) FILTER (isodow(occurred_at) = 6) AS saturday,
       count(*) FILTER (isodow(occurred_at) = 7) AS sunday,
       count(*) AS crime_count
FROM timed_crimes
WHERE location_description = 'RESIDENCE'
GROUP BY ALL
