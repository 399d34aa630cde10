-- The changes that lead from the raw orders to the later extract.
WITH changes AS (
    SELECT *, 'INSERT' AS meta_action FROM (FROM order_extract EXCEPT ALL FROM raw_orders)
    UNION ALL
    SELECT *, 'DELETE' FROM (FROM raw_orders EXCEPT ALL FROM order_extract)
)
SELECT *, count(DISTINCT meta_action) OVER (PARTITION BY order_id) = 2 AS meta_isupdate
FROM changes
