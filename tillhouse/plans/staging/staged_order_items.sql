-- The valid order lines of the first load.
-- uses: screened_order_items
SELECT order_id, product_id, quantity, clean_price AS unit_price
FROM screened_order_items
WHERE valid AND batch_id IS NULL
