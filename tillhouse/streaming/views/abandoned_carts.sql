-- The cart additions, at least an hour old, that no logged order followed within an hour.
-- uses: streamed_events, screened_orders
SELECT DISTINCT user_id, product_id, "timestamp" AS added_at
FROM streamed_events
ANTI JOIN (FROM screened_orders WHERE valid AND meta_action = 'INSERT')
    ON customer_id = user_id AND order_date BETWEEN "timestamp" AND "timestamp" + INTERVAL 1 HOUR
WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND "timestamp" <= TIMESTAMP '2026-09-14 23:00:00'
