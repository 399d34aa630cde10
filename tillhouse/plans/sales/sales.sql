-- Each order paired with each of its priced lines, and the category of the line's product.
-- uses: staged_orders, staged_order_items, staged_products
SELECT order_id, order_date, product_id, category, quantity, quantity * unit_price AS amount
FROM staged_orders
JOIN staged_order_items USING (order_id)
LEFT JOIN (SELECT product_id, min(category) AS category FROM staged_products GROUP BY ALL)
    USING (product_id)
WHERE amount IS NOT NULL
