-- All sold products by revenue, classed by the share of those ahead of them.
-- uses: sales
SELECT product_id, revenue,
       row_number() OVER ranking AS position,
       sum(revenue) OVER ranking AS running_revenue,
       CASE WHEN running_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN running_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(amount) AS revenue FROM sales GROUP BY product_id)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
