-- The raw rows of each table by the first staging rule they break.
-- uses: screened_web_events
WITH outcomes AS (
    SELECT 'customers' AS table_name,
           if(signup_date > DATE '2026-09-15', 'future_date', 'kept') AS outcome
    FROM raw_customers
    UNION ALL
    SELECT 'products',
           CASE WHEN price < 0 THEN 'negative_amount'
                WHEN price > 99999999.99 THEN 'amount_too_large'
                ELSE 'kept' END
    FROM raw_products
    UNION ALL
    SELECT 'orders',
           CASE WHEN order_id IS NULL OR customer_id IS NULL THEN 'missing_id'
                WHEN order_date IS NULL THEN 'missing_date'
                WHEN order_date > TIMESTAMP '2026-09-15' THEN 'future_date'
                WHEN total_amount < 0 THEN 'negative_amount'
                WHEN total_amount > 99999999.99 THEN 'amount_too_large'
                ELSE 'kept' END
    FROM raw_orders
    UNION ALL
    SELECT 'order_items',
           CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_id'
                WHEN quantity <= 0 THEN 'bad_quantity'
                WHEN unit_price < 0 THEN 'negative_amount'
                WHEN unit_price > 99999999.99 THEN 'amount_too_large'
                ELSE 'kept' END
    FROM raw_order_items
    UNION ALL
    SELECT 'web_events', outcome FROM screened_web_events WHERE batch_id IS NULL
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
