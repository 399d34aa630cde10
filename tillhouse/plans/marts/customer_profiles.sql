-- Each staged customer id with its orders, sales, best category and web activity.
-- uses: staged_customers, staged_products, staged_orders, staged_order_items, staged_web_events
WITH accounts AS (
    SELECT customer_id, min(signup_date) AS signup_date FROM staged_customers GROUP BY ALL
), ordering AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, max(order_date) AS last_order_at
    FROM staged_orders
    GROUP BY ALL
), by_category AS (
    SELECT customer_id, category, sum(quantity * unit_price) AS spent
    FROM staged_orders
    JOIN staged_order_items USING (order_id)
    LEFT JOIN (SELECT product_id, min(category) AS category FROM staged_products GROUP BY ALL)
        USING (product_id)
    WHERE quantity * unit_price IS NOT NULL
    GROUP BY ALL
), spending AS (
    SELECT customer_id, sum(spent) AS revenue,
           first(category ORDER BY spent DESC, category) FILTER (category IS NOT NULL) AS top_category
    FROM by_category
    GROUP BY ALL
), browsing AS (
    SELECT user_id AS customer_id, count(DISTINCT session_id) AS sessions,
           max(timestamp) AS last_seen_at
    FROM staged_web_events
    GROUP BY ALL
)
SELECT customer_id, signup_date, coalesce(orders, 0) AS orders, last_order_at,
       coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue, top_category,
       coalesce(sessions, 0) AS sessions, last_seen_at
FROM accounts
LEFT JOIN ordering USING (customer_id)
LEFT JOIN spending USING (customer_id)
LEFT JOIN browsing USING (customer_id)
