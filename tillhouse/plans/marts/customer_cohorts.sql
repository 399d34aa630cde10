-- Per signup month its customers and those who ever ordered, from the first load.
-- uses: staged_customers, staged_orders
SELECT strftime(signup_date, '%Y-%m') AS mois_inscription,
       count(DISTINCT customer_id) AS inscrits_depart,
       count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS clients_actifs,
       ((2000 * clients_actifs + inscrits_depart) // (2 * inscrits_depart) * 0.1)::DECIMAL(4, 1)
           AS taux_retention
FROM staged_customers LEFT JOIN staged_orders USING (customer_id)
WHERE signup_date IS NOT NULL
GROUP BY mois_inscription
HAVING clients_actifs > 0
