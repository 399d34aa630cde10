-- Staging order lines after one merge of the net effect of the whole log.
-- uses: staged_order_items, screened_order_items
WITH stored AS (
    SELECT order_id, product_id,
           {quantity: quantity, unit_price: unit_price} AS payload
    FROM staged_order_items
), net AS (
    SELECT order_id, product_id,
           {quantity: quantity, unit_price: clean_price} AS payload,
           valid, sum(weight)::BIGINT AS n,
           min(n) OVER same_key < 0 AND max(n) OVER same_key > 0 AS updated
    FROM screened_order_items
    WHERE batch_id IS NOT NULL
    GROUP BY order_id, product_id, unit_price, payload, valid
    WINDOW same_key AS (PARTITION BY order_id, product_id)
), effects AS (
    SELECT order_id, product_id,
           bool_or(n < 0 AND NOT updated) AS removed,
           list(DISTINCT payload) FILTER (n > 0 AND updated) AS overwrites
    FROM net
    WHERE valid
    GROUP BY ALL
)
SELECT order_id, product_id, unnest(payload)
FROM (
    SELECT order_id, product_id, if(len(overwrites) = 1, overwrites[1], payload) AS payload
    FROM stored LEFT JOIN effects USING (order_id, product_id)
    WHERE removed IS NOT true
    UNION ALL
    SELECT order_id, product_id, unnest(list_transform(range(n), lambda copy: payload))
    FROM net ANTI JOIN stored USING (order_id, product_id)
    WHERE valid AND n > 0
)
