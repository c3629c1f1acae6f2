SELECT crime_type, count(crime_type) AS crime_count
FROM all_crimes
WHERE location_description = 'RESIDENCE'
GROUP BY ALL
ORDER BY crime_count DESC, crime_type
LIMIT 3
