-- The raw orders after every logged change.
-- uses: order_copies_over_time
SELECT order_id, customer_id, order_date, status, total_amount
FROM (SELECT *, unnest(range(in_the_end)) FROM order_copies_over_time)
