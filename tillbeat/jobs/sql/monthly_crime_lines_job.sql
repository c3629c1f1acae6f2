SELECT concat_ws(',', month_label, crime_count, crime_type) AS report_line
FROM (
    SELECT f[3][7:10] || try_cast(f[3][1:2] AS INT) AS month_label, f[6] AS crime_type, count(*) AS crime_count
    FROM plain_lines
    WHERE source_table = 'crime_text' AND len(f) >= 6 AND length(f[3]) >= 10 AND f[3][1:2] SIMILAR TO '[0-9]{2}'
    GROUP BY ALL
)
