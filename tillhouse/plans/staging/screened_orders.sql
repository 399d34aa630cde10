-- The first load, as INSERTs without a batch, and the order log; each row also in its staging form.
SELECT *,
       if(meta_action = 'DELETE', -1, 1) AS weight,
       upper(trim(status, ' ')) AS clean_status,
       try_cast(total_amount AS DECIMAL(10, 2)) AS clean_amount,
       order_id IS NOT NULL AND customer_id IS NOT NULL
           AND coalesce(order_date <= TIMESTAMP '2026-09-15', false)
           AND coalesce(total_amount, 0) BETWEEN 0 AND 99999999.99 AS valid
FROM (FROM raw_orders UNION ALL BY NAME FROM order_changes)
