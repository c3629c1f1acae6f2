SELECT crime_id, crime_date, primary_type, location_description, arrest, updated_on,
       count(DISTINCT updated_on) OVER (PARTITION BY crime_id) AS version_count,
       count(*) OVER (PARTITION BY crime_id) AS row_count
FROM crimes
QUALIFY row_number() OVER (
    PARTITION BY crime_id
    ORDER BY updated_on DESC, crime_date DESC NULLS LAST, primary_type DESC NULLS LAST,
             location_description DESC NULLS LAST, arrest DESC NULLS LAST
) = 1
