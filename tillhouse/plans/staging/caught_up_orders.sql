-- Staging orders after one merge of the net effect of the whole log.
-- uses: staged_orders, screened_orders
WITH stored AS (
    SELECT order_id,
           {customer_id: customer_id, order_date: order_date,
            status: status, total_amount: total_amount} AS payload
    FROM staged_orders
), net AS (
    SELECT order_id,
           {customer_id: customer_id, order_date: order_date,
            status: clean_status, total_amount: clean_amount} AS payload,
           valid, sum(weight)::BIGINT AS n,
           min(n) OVER same_key < 0 AND max(n) OVER same_key > 0 AS updated
    FROM screened_orders
    WHERE batch_id IS NOT NULL
    GROUP BY order_id, status, total_amount, payload, valid
    WINDOW same_key AS (PARTITION BY order_id)
), effects AS (
    SELECT order_id,
           bool_or(n < 0 AND NOT updated) AS removed,
           list(DISTINCT payload) FILTER (n > 0 AND updated) AS overwrites
    FROM net
    WHERE valid
    GROUP BY ALL
)
SELECT order_id, unnest(payload)
FROM (
    SELECT order_id, if(len(overwrites) = 1, overwrites[1], payload) AS payload
    FROM stored LEFT JOIN effects USING (order_id)
    WHERE removed IS NOT true
    UNION ALL
    SELECT order_id, unnest(list_transform(range(n), lambda copy: payload))
    FROM net ANTI JOIN stored USING (order_id)
    WHERE valid AND n > 0
)
