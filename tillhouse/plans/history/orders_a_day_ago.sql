-- The raw orders as they were 24 hours ago.
-- uses: order_copies_over_time
SELECT order_id, customer_id, order_date, status, total_amount
FROM (SELECT *, unnest(range(a_day_ago)) FROM order_copies_over_time)
