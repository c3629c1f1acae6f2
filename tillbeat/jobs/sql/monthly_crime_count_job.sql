SELECT f[3][7:10] || f[3][1:2] AS month_key, f[6] AS crime_type, count(*) AS crime_count
FROM plain_lines
WHERE source_table = 'crime_text' AND len(f) >= 6 AND f[3] <> 'Date'
GROUP BY ALL
