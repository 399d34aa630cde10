-- The product pairs found together in at least three orders.
-- uses: staged_orders, staged_order_items
WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holding
    FROM staged_order_items SEMI JOIN staged_orders USING (order_id)
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       baskets / a.holding AS confidence_ab,
       baskets / b.holding AS confidence_ba,
       confidence_ab / (b.holding / (SELECT count(DISTINCT order_id) FROM contents)) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING baskets >= 3
