SELECT occurred_at::DATE - days_back::INT AS window_start, district, count(*) AS crime_count,
       count(*) FILTER (location_description = 'RESIDENCE') AS residence_count,
       count(*) FILTER (updated_on > occurred_at + INTERVAL 168 HOURS) AS late_count
FROM (SELECT *, unnest(range(7)) AS days_back FROM timed_crimes)
GROUP BY ALL
