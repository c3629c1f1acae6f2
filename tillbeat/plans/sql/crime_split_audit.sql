SELECT f[6] AS crime_type, count(*) AS line_count,
       count(*) FILTER (nullif(cut[6], '') IS DISTINCT FROM f[6]) AS type_misread,
       count(*) FILTER (nullif(cut[8], '') IS DISTINCT FROM f[8]) AS location_misread,
       count(*) FILTER (f[8] = 'RESIDENCE' AND cut[8] <> 'RESIDENCE') AS residence_missed
FROM (SELECT f, string_split(raw_line, ',') AS cut FROM quoted_crimes)
GROUP BY ALL
