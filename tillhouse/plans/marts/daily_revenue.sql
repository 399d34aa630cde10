-- Line revenue and distinct orders per day, from the first load.
-- uses: staged_orders, staged_order_items
SELECT order_date::DATE AS jour,
       sum(quantity * unit_price)::DECIMAL(38, 2) AS ca_jour,
       count(DISTINCT order_id) AS nb_commandes_jour
FROM staged_orders LEFT JOIN staged_order_items USING (order_id)
GROUP BY jour
