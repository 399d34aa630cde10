-- The customer rows whose id is on no valid order.
-- uses: staged_customers, staged_orders
SELECT customer_id, email, signup_date
FROM staged_customers ANTI JOIN staged_orders USING (customer_id)
