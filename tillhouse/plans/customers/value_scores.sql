-- Recency, frequency and spend of each buyer, scored by the fifths of buyers that are worse.
-- uses: staged_orders
WITH buyers AS (
    SELECT customer_id, (DATE '2026-09-15' - max(order_date)::DATE)::INT AS recency_days,
           count(DISTINCT order_id) AS orders, coalesce(sum(total_amount), 0) AS spend
    FROM staged_orders
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
