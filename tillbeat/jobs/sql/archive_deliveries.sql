SELECT source_table, file_name,
       row_number() OVER (PARTITION BY source_table, file_name ORDER BY line_id) AS line_no, raw_line
FROM delivered
