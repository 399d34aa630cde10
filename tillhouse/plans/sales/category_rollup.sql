-- Sales per month and category, per month, and in total.
-- uses: sales
SELECT CASE grouping(month, category) WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'total' END
           AS level,
       month, category, sum(amount) AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM sales)
GROUP BY ROLLUP (month, category)
HAVING orders > 0
