-- The days reported four days ago whose revenue or order count has changed since.
-- uses: order_copies_over_time, screened_order_items
WITH lines AS (
    SELECT order_id, product_id, quantity, unit_price, quantity * clean_price AS amount,
           greatest(sum(if(commit_ts > TIMESTAMP '2026-09-11', 0, weight)), 0)::INT
               AS four_days_ago,
           greatest(sum(if(commit_ts > TIMESTAMP '2026-09-15', 0, weight)), 0)::INT AS at_present
    FROM screened_order_items
    WHERE valid
    GROUP BY ALL
)
SELECT order_date::DATE AS jour,
       coalesce(sum(amount * l.four_days_ago * greatest(o.four_days_ago, 0)), 0) AS revenue_before,
       coalesce(sum(amount * l.at_present * greatest(o.at_present, 0)), 0) AS revenue_after,
       revenue_after - revenue_before AS revenue_change,
       count(DISTINCT order_id) FILTER (o.four_days_ago > 0) AS orders_before,
       count(DISTINCT order_id) FILTER (o.at_present > 0) AS orders_after
FROM order_copies_over_time o LEFT JOIN lines l USING (order_id)
WHERE valid AND jour < DATE '2026-09-11'
GROUP BY jour
HAVING revenue_change <> 0 OR orders_before <> orders_after
