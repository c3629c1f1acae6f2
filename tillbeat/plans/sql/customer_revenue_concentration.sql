SELECT customer_id, cents / 100 AS total_revenue, rank() OVER highest_first AS revenue_rank,
       sum(cents) OVER highest_first / sum(cents) OVER () AS cumulative_share
FROM (SELECT customer_id, (sum(amount) * 100)::BIGINT AS cents FROM all_orders GROUP BY ALL HAVING cents > 0)
WINDOW highest_first AS (ORDER BY cents DESC)
