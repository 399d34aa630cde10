-- The 20 products with the most revenue in the last 30 days, from the first load.
-- uses: staged_orders, staged_order_items, staged_products
SELECT product_id, name AS product_name, sum(quantity * unit_price)::DECIMAL(38, 2) AS total_price
FROM staged_orders
LEFT JOIN staged_order_items USING (order_id)
LEFT JOIN staged_products USING (product_id)
WHERE order_date >= TIMESTAMP '2026-08-16'
GROUP BY product_id, name
ORDER BY total_price DESC NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST
LIMIT 20
