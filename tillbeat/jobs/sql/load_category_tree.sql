WITH catalogue_lines AS (SELECT * FROM plain_lines WHERE source_table = 'catalog_text' AND ids[1] IS NOT NULL)
SELECT department_id, department_name, category_id, category_name
FROM (
    SELECT ids[1] AS department_id, f[2] AS department_name
    FROM catalogue_lines WHERE file_name = 'departments.txt' AND len(f) >= 2
)
FULL JOIN (
    SELECT ids[1] AS category_id, ids[2] AS department_id, f[3] AS category_name
    FROM catalogue_lines WHERE file_name = 'categories.txt' AND len(f) >= 3 AND ids[2] IS NOT NULL
) USING (department_id)
