-- The raw orders without the ids of the first 1000 rows.
FROM raw_orders ANTI JOIN (FROM raw_orders ORDER BY order_id LIMIT 1000) USING (order_id)
