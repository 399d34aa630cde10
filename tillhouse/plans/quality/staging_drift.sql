-- The orders whose merged staging rows are not the cleaned rows of the current raw table.
-- uses: order_copies_over_time, merged_orders
WITH expected AS (
    SELECT order_id, customer_id, order_date, upper(trim(status, ' ')) AS status, total_amount
    FROM (SELECT *, unnest(range(in_the_end)) FROM order_copies_over_time WHERE valid)
), differing AS (
    SELECT order_id FROM (FROM expected EXCEPT ALL FROM merged_orders)
    UNION
    SELECT order_id FROM (FROM merged_orders EXCEPT ALL FROM expected)
)
SELECT order_id, coalesce(e.n, 0) AS expected_rows, coalesce(s.n, 0) AS staged_rows,
       CASE WHEN staged_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'stale'
            ELSE 'different' END AS finding
FROM differing
LEFT JOIN (SELECT order_id, count(*) AS n FROM expected GROUP BY ALL) e USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n FROM merged_orders GROUP BY ALL) s USING (order_id)
