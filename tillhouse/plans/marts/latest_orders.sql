-- The 20 newest orders with their customers' names.
-- uses: staged_orders, staged_customers
SELECT order_date, status AS order_status, total_amount AS order_total_amount,
       first_name || ' ' || last_name AS customer
FROM staged_orders JOIN staged_customers USING (customer_id)
ORDER BY order_date DESC, order_id, order_status, order_total_amount, customer
LIMIT 20
