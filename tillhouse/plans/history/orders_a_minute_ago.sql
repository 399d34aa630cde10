-- The raw orders as they were 60 seconds ago.
-- uses: order_copies_over_time
SELECT order_id, customer_id, order_date, status, total_amount
FROM (SELECT *, unnest(range(a_minute_ago)) FROM order_copies_over_time)
