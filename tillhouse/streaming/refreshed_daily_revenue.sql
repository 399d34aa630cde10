-- Line revenue and distinct orders per day, after the last batch.
-- uses: merged_orders, merged_order_items
SELECT order_date::DATE AS jour,
       sum(quantity * unit_price)::DECIMAL(38, 2) AS ca_jour,
       count(DISTINCT order_id) AS nb_commandes_jour
FROM merged_orders LEFT JOIN merged_order_items USING (order_id)
GROUP BY jour
