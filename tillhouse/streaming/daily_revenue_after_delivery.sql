-- Daily revenue once the landed orders and lines with new keys have joined the staged ones.
-- uses: staged_orders, staged_order_items, loaded_orders, loaded_order_items
WITH orders AS (
    SELECT order_id, order_date FROM staged_orders
    UNION ALL
    SELECT order_id, order_date
    FROM loaded_orders ANTI JOIN staged_orders USING (order_id)
    WHERE customer_id IS NOT NULL AND order_date <= TIMESTAMP '2026-09-15'
      AND coalesce(total_amount, 0) BETWEEN 0 AND 99999999.99
), lines AS (
    FROM staged_order_items
    UNION ALL
    FROM loaded_order_items ANTI JOIN staged_order_items USING (order_id, product_id)
    WHERE product_id IS NOT NULL AND coalesce(quantity, 1) > 0
      AND coalesce(unit_price, 0) BETWEEN 0 AND 99999999.99
)
SELECT order_date::DATE AS jour,
       sum(quantity * unit_price)::DECIMAL(38, 2) AS ca_jour,
       count(DISTINCT order_id) AS nb_commandes_jour
FROM orders LEFT JOIN lines USING (order_id)
GROUP BY jour
