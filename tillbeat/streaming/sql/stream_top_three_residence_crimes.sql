SELECT primary_type AS crime_type, count(*) AS crime_count
FROM (
    SELECT * FROM crimes
    QUALIFY row_number() OVER (
        PARTITION BY crime_id
        ORDER BY updated_on DESC, crime_date DESC NULLS LAST, primary_type DESC NULLS LAST,
                 location_description DESC NULLS LAST
    ) = 1
)
WHERE location_description = 'RESIDENCE' AND primary_type IS NOT NULL
GROUP BY ALL
ORDER BY crime_count DESC, crime_type
LIMIT 3
