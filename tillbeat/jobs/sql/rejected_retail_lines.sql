SELECT source_table, line_id, file_name, if(is_short, 'missing_field', 'bad_number') AS reason, bad_column, raw_line
FROM retail_lines
WHERE NOT well_formed
