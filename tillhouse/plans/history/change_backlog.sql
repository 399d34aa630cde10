-- What waits in each change log beyond its reader's position.
SELECT 'order_changes' AS log_name, count(*) > 0 AS has_data, count(*) AS pending_rows,
       count(DISTINCT batch_id) AS pending_batches, min(commit_ts) AS oldest_pending
FROM order_changes WHERE commit_ts > TIMESTAMP '2026-09-12 23:55:00'
UNION ALL
SELECT 'order_item_changes', count(*) > 0, count(*), count(DISTINCT batch_id), min(commit_ts)
FROM order_item_changes WHERE commit_ts > TIMESTAMP '2026-09-11 12:05:00'
UNION ALL
SELECT 'web_event_changes', count(*) > 0, count(*), count(DISTINCT batch_id), min(commit_ts)
FROM web_event_changes WHERE commit_ts > TIMESTAMP '2026-09-15'
