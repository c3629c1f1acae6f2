WITH incidents AS (
    SELECT crime_id, block_name, min(occurred_at) AS occurred_at
    FROM timed_crimes WHERE location_description = 'RESIDENCE' AND block_name <> '' GROUP BY ALL
)
SELECT *,
       count(*) OVER (by_time RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING)
           AS earlier_incidents,
       date_diff('second', max(occurred_at) OVER (
           by_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
       ), occurred_at) AS seconds_since_previous
FROM incidents
WINDOW by_time AS (PARTITION BY block_name ORDER BY occurred_at)
