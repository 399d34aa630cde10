-- The members of each signup cohort who ordered in each month from their signup on.
-- uses: staged_customers, staged_orders, customer_cohorts
WITH active AS (
    SELECT strftime(signup_date, '%Y-%m') AS mois_inscription,
           date_diff('month', signup_date, order_date::DATE)::INT AS months_since,
           count(DISTINCT customer_id) AS members
    FROM staged_customers JOIN staged_orders USING (customer_id)
    WHERE months_since >= 0
    GROUP BY ALL
)
SELECT mois_inscription, months_since, inscrits_depart, members AS clients_actifs,
       ((2000 * members + inscrits_depart) // (2 * inscrits_depart) * 0.1)::DECIMAL(4, 1)
           AS taux_retention
FROM active JOIN customer_cohorts USING (mois_inscription)
