-- Each order with the latest referrer of its customer in the seven days before.
-- uses: staged_orders, staged_web_events
SELECT order_id, order_date, total_amount, referrer, "timestamp" AS touched_at
FROM (SELECT *, row_number() OVER () AS copy FROM staged_orders)
LEFT JOIN staged_web_events
    ON user_id = customer_id AND referrer IS NOT NULL
   AND "timestamp" BETWEEN order_date - INTERVAL 168 HOUR AND order_date
QUALIFY row_number() OVER (PARTITION BY copy ORDER BY "timestamp" DESC, referrer) = 1
