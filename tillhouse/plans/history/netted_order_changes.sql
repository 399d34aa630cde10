-- The net effect of the order changes after the reader's position.
WITH unread AS (
    FROM order_changes
    WHERE commit_ts > TIMESTAMP '2026-09-08 23:55:00' AND commit_ts <= TIMESTAMP '2026-09-15'
), added AS (
    SELECT order_id, customer_id, order_date, status, total_amount
    FROM unread WHERE meta_action = 'INSERT'
), removed AS (
    SELECT order_id, customer_id, order_date, status, total_amount
    FROM unread WHERE meta_action = 'DELETE'
), changes AS (
    SELECT *, 'INSERT' AS meta_action FROM (FROM added EXCEPT ALL FROM removed)
    UNION ALL
    SELECT *, 'DELETE' FROM (FROM removed EXCEPT ALL FROM added)
)
SELECT *, count(DISTINCT meta_action) OVER (PARTITION BY order_id) = 2 AS meta_isupdate
FROM changes
