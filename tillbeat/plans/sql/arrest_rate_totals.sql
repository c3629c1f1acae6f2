SELECT ['both', 'type', 'location', 'all'][grouping(crime_type, location_description) + 1] AS grain,
       crime_type, location_description, count(*) AS crime_count, count(arrest) AS known_count,
       count(*) FILTER (arrest) AS arrest_count, avg(arrest::INT) AS arrest_rate
FROM all_crimes
GROUP BY CUBE (crime_type, location_description)
