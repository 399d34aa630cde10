-- The staged orders that one batch both removed and overwrote, or overwrote in different ways.
-- uses: screened_orders, merged_orders_by_batch
WITH effects AS (
    SELECT order_id, batch_id, dense_rank() OVER (ORDER BY batch_id) - 1 AS step,
           bool_or(meta_action = 'DELETE' AND NOT meta_isupdate)::INT
               + count(DISTINCT (customer_id, order_date, clean_status, clean_amount))
                     FILTER (meta_action = 'INSERT' AND meta_isupdate) AS demands
    FROM screened_orders
    WHERE valid AND batch_id IS NOT NULL
    GROUP BY order_id, batch_id
)
SELECT order_id, effects.batch_id
FROM effects SEMI JOIN merged_orders_by_batch USING (step, order_id)
WHERE demands > 1
