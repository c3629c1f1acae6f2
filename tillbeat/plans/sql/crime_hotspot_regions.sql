WITH RECURSIVE hot AS (
    SELECT floor(x_coord / 200)::INT AS x, floor(y_coord / 200)::INT AS y, count(*) AS n
    FROM crimes WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL GROUP BY x, y
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), reached(cell_x, cell_y, crime_count, x, y, n) AS (
    SELECT x, y, n, x, y, n FROM hot
    UNION
    SELECT cell_x, cell_y, crime_count, h.x, h.y, h.n
    FROM reached r JOIN hot h ON h.x BETWEEN r.x - 1 AND r.x + 1 AND h.y BETWEEN r.y - 1 AND r.y + 1
)
SELECT cell_x, cell_y, crime_count, min([x, y])[1] AS region_x, min([x, y])[2] AS region_y,
       count(*) AS region_cells, sum(n)::BIGINT AS region_crimes
FROM reached
GROUP BY cell_x, cell_y, crime_count
