SELECT source_table, file_name, count(*) AS line_count,
       count(*) FILTER (NOT well_formed) AS malformed_count,
       min(line_id) FILTER (NOT well_formed) AS first_bad_line_id,
       bool_and(well_formed) AS accepted,
       if(bool_and(well_formed), count(*), 0) AS loaded_rows
FROM retail_lines
GROUP BY source_table, file_name
