WITH daily AS (
    SELECT crime_type, occurred_at::DATE AS crime_day, count(*) AS crime_count
    FROM timed_crimes WHERE crime_type IS NOT NULL GROUP BY ALL
), sums AS (
    SELECT d.*, coalesce(sum(b.crime_count), 0) AS total, coalesce(sum(b.crime_count * b.crime_count), 0) AS squares
    FROM daily d LEFT JOIN daily b ON b.crime_type = d.crime_type AND d.crime_day - b.crime_day BETWEEN 1 AND 28
    WHERE d.crime_day >= (SELECT min(crime_day) + 28 FROM daily)
    GROUP BY ALL
)
SELECT crime_type, crime_day, crime_count, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_deviation,
       crime_count >= 5 AND 28 * crime_count > total
           AND (28 * crime_count - total) * (28 * crime_count - total) > 9 * (28 * squares - total * total) AS is_spike
FROM sums
