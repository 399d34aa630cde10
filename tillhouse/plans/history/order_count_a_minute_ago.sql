-- The size of the raw orders table 60 seconds ago.
-- uses: orders_a_minute_ago
SELECT count(*) AS row_count FROM orders_a_minute_ago
