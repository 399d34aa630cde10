-- Per viewed product, its signed-in viewers and those who ordered it within seven days.
-- uses: staged_web_events, staged_orders, staged_order_items
SELECT v.product_id, count(DISTINCT event_id) AS views, count(DISTINCT user_id) AS viewers,
       count(DISTINCT customer_id) AS buyers, buyers / nullif(viewers, 0) AS conversion
FROM staged_web_events v
LEFT JOIN (FROM staged_orders JOIN staged_order_items USING (order_id)) b
    ON customer_id = user_id AND b.product_id = v.product_id
   AND order_date BETWEEN "timestamp" AND "timestamp" + INTERVAL 168 HOUR
WHERE event_type = 'product_view' AND v.product_id IS NOT NULL
GROUP BY v.product_id
