-- The valid orders of the first load.
-- uses: screened_orders
SELECT order_id, customer_id, order_date, clean_status AS status, clean_amount AS total_amount
FROM screened_orders
WHERE valid AND batch_id IS NULL
