SELECT ids[1] AS crime_id, f[2] AS case_number, times[3] AS occurred_at, f[4] AS block_name, f[5] AS offence_code,
       f[6] AS primary_type, f[7] AS crime_description, f[8] AS location_description,
       if(f[9] IN ('true', 'false'), f[9] = 'true', NULL) AS arrest,
       if(f[10] IN ('true', 'false'), f[10] = 'true', NULL) AS domestic,
       try_cast(ids[11] AS INT) AS district, try_cast(ids[12] AS INT) AS x_coord, try_cast(ids[13] AS INT) AS y_coord,
       times[14] AS updated_on, strftime(times[3], '%Y%m') AS month_key
FROM quoted_crimes
WHERE NOT is_header
