-- The five best-selling products of each category in the last 30 days.
-- uses: sales
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY sum(amount) DESC, product_id)::INT
           AS position,
       product_id, sum(amount) AS revenue
FROM sales
WHERE order_date >= TIMESTAMP '2026-08-16'
GROUP BY category, product_id
QUALIFY position <= 5
