-- Orders, their lines and the lines' products in one table.
-- uses: staged_orders, staged_order_items, staged_products
SELECT order_id, customer_id, order_date, status, product_id, name AS product_name, category, brand,
       quantity, unit_price, (quantity * unit_price)::DECIMAL(38, 2) AS line_amount
FROM staged_orders
LEFT JOIN staged_order_items USING (order_id)
LEFT JOIN staged_products USING (product_id)
