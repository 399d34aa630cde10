-- The first load, as INSERTs without a batch, and the line log; each row also in its staging form.
SELECT *,
       if(meta_action = 'DELETE', -1, 1) AS weight,
       try_cast(unit_price AS DECIMAL(10, 2)) AS clean_price,
       order_id IS NOT NULL AND product_id IS NOT NULL
           AND coalesce(quantity, 1) > 0
           AND coalesce(unit_price, 0) BETWEEN 0 AND 99999999.99 AS valid
FROM (FROM raw_order_items UNION ALL BY NAME FROM order_item_changes)
