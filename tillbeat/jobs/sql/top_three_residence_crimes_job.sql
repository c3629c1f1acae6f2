SELECT f[6] AS crime_type, count(*) AS crime_count
FROM plain_lines
WHERE source_table = 'crime_text' AND f[8] = 'RESIDENCE' AND f[6] <> 'Primary Type'
GROUP BY ALL
ORDER BY crime_count DESC, crime_type
LIMIT 3
