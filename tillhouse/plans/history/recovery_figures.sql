-- What a recovery drill must show: only the delete changes the figures.
-- uses: surviving_orders
SELECT unnest(['start', 'past', 'restored', 'restored_again']) AS phase,
       count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       sum(total_amount) AS amount_sum
FROM raw_orders
UNION ALL
SELECT 'deleted', count(*), count(DISTINCT order_id), sum(total_amount) FROM surviving_orders
