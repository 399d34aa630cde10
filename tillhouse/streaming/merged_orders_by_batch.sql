-- All staging orders before the log, as step 0, and after each batch that has a valid change.
-- uses: staged_orders, screened_orders
WITH RECURSIVE changes AS (
    SELECT dense_rank() OVER (ORDER BY batch_id) AS step, batch_id, order_id,
           {customer_id: customer_id, order_date: order_date,
            status: clean_status, total_amount: clean_amount} AS payload,
           meta_action, meta_isupdate
    FROM screened_orders
    WHERE valid AND batch_id IS NOT NULL
), effects AS (
    SELECT step, order_id,
           bool_or(meta_action = 'DELETE' AND NOT meta_isupdate) AS removed,
           list(DISTINCT payload) FILTER (meta_action = 'INSERT' AND meta_isupdate) AS overwrites
    FROM changes
    GROUP BY ALL
), states AS (
    SELECT 0::BIGINT AS step, order_id,
           {customer_id: customer_id, order_date: order_date,
            status: status, total_amount: total_amount} AS payload
    FROM staged_orders
    UNION ALL (
        WITH stored AS (SELECT * REPLACE (step + 1 AS step) FROM states)
        SELECT step, order_id, if(len(overwrites) = 1 AND NOT removed, overwrites[1], payload)
        FROM stored LEFT JOIN effects USING (step, order_id)
        WHERE step <= (SELECT max(step) FROM changes)
          AND (removed IS NOT true OR overwrites IS NOT NULL)
        UNION ALL
        SELECT step, order_id, payload
        FROM changes ANTI JOIN stored USING (step, order_id)
        WHERE meta_action = 'INSERT' AND step = (SELECT max(step) FROM stored)
    )
)
SELECT step, batch_id, order_id, unnest(payload)
FROM states LEFT JOIN (SELECT DISTINCT step, batch_id FROM changes) USING (step)
