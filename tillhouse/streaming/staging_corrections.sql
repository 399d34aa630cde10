-- The rows that the cleaned raw tables hold more or less often than the merged staging tables.
-- uses: order_copies_over_time, line_copies_over_time, merged_orders, merged_order_items
WITH weighted AS (
    SELECT 'orders' AS table_name, order_id, customer_id, order_date,
           upper(trim(status, ' ')) AS status, total_amount, in_the_end AS weight
    FROM order_copies_over_time
    WHERE valid AND in_the_end > 0
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, order_id, product_id, quantity, unit_price,
           in_the_end AS weight
    FROM line_copies_over_time
    WHERE valid AND in_the_end > 0
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, *, -1 AS weight FROM merged_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, *, -1 AS weight FROM merged_order_items
)
SELECT * EXCLUDE (weight), sum(weight)::BIGINT AS copies
FROM weighted
GROUP BY ALL
HAVING copies <> 0
