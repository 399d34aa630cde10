-- Staged customers and products, old and landed, and the marts and latest orders over them.
-- uses: loaded_customers, loaded_products, staged_orders, staged_order_items
WITH customers AS (
    SELECT customer_id, lower(trim(email, ' ')) AS email, signup_date,
           trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS customer
    FROM (FROM raw_customers UNION ALL BY NAME FROM loaded_customers)
    WHERE customer_id IS NOT NULL AND coalesce(signup_date <= DATE '2026-09-15', true)
), products AS (
    SELECT product_id, trim(name, ' ') AS product_name
    FROM (
        SELECT product_id, name, price FROM raw_products
        UNION ALL
        SELECT product_id, name, price FROM loaded_products
    )
    WHERE product_id IS NOT NULL AND coalesce(price, 0) BETWEEN 0 AND 99999999.99
), best AS (
    SELECT product_id, product_name, sum(quantity * unit_price)::DECIMAL(38, 2) AS total_price
    FROM staged_orders
    LEFT JOIN staged_order_items USING (order_id)
    LEFT JOIN products USING (product_id)
    WHERE order_date >= TIMESTAMP '2026-08-16'
    GROUP BY ALL
    ORDER BY total_price DESC NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST
    LIMIT 20
), cohorts AS (
    SELECT strftime(signup_date, '%Y-%m') AS mois_inscription,
           count(DISTINCT customer_id) AS inscrits_depart,
           count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS clients_actifs,
           ((2000 * clients_actifs + inscrits_depart) // (2 * inscrits_depart) * 0.1)::DECIMAL(4, 1)
               AS taux_retention
    FROM customers LEFT JOIN staged_orders USING (customer_id)
    WHERE signup_date IS NOT NULL
    GROUP BY mois_inscription
    HAVING clients_actifs > 0
), latest AS (
    SELECT order_date, status AS order_status, total_amount AS order_total_amount, customer
    FROM staged_orders JOIN customers USING (customer_id)
    ORDER BY order_date DESC, order_id, order_status, order_total_amount, customer
    LIMIT 20
)
SELECT 'customers' AS section, customer_id, email FROM customers
UNION ALL BY NAME SELECT 'products' AS section, * FROM products
UNION ALL BY NAME SELECT 'top_products' AS section, * FROM best
UNION ALL BY NAME SELECT 'customer_cohorts' AS section, * FROM cohorts
UNION ALL BY NAME SELECT 'latest_orders' AS section, * FROM latest
