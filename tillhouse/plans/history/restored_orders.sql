-- The present raw orders, and those of a minute ago whose id has gone missing.
-- uses: order_copies_over_time, orders_a_minute_ago
WITH present AS (
    SELECT order_id, customer_id, order_date, status, total_amount
    FROM (SELECT *, unnest(range(at_present)) FROM order_copies_over_time)
)
SELECT *, false AS restored FROM present
UNION ALL
SELECT *, true FROM orders_a_minute_ago ANTI JOIN present USING (order_id)
