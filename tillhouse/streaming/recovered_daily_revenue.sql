-- Daily revenue once the orders and lines deleted in the last minute are back, and what it gained.
-- uses: order_copies_over_time, line_copies_over_time, refreshed_daily_revenue
WITH orders AS (
    SELECT order_id, order_date FROM merged_orders
    UNION ALL
    SELECT order_id, order_date
    FROM (SELECT *, unnest(range(a_minute_ago)) FROM order_copies_over_time WHERE valid)
    ANTI JOIN (FROM order_copies_over_time WHERE at_present > 0) USING (order_id)
    ANTI JOIN merged_orders USING (order_id)
), lines AS (
    FROM merged_order_items
    UNION ALL
    SELECT order_id, product_id, quantity, unit_price
    FROM (SELECT *, unnest(range(a_minute_ago)) FROM line_copies_over_time WHERE valid)
    ANTI JOIN (FROM line_copies_over_time WHERE at_present > 0) USING (order_id, product_id)
    ANTI JOIN merged_order_items USING (order_id, product_id)
), repaired AS (
    SELECT order_date::DATE AS jour,
           sum(quantity * unit_price)::DECIMAL(38, 2) AS ca_jour,
           count(DISTINCT order_id) AS nb_commandes_jour
    FROM orders LEFT JOIN lines USING (order_id)
    GROUP BY jour
)
SELECT repaired.*,
       coalesce(repaired.ca_jour, 0) - coalesce(damaged.ca_jour, 0) AS revenue_recovered,
       repaired.nb_commandes_jour - coalesce(damaged.nb_commandes_jour, 0) AS orders_recovered
FROM repaired LEFT JOIN refreshed_daily_revenue damaged USING (jour)
