-- The changes to, and the size of, each tracked table at every commit.
WITH entries AS (
    SELECT 'orders' AS table_name, meta_action, commit_ts
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_changes)
    UNION ALL
    SELECT 'order_items', meta_action, commit_ts
    FROM (FROM raw_order_items UNION ALL BY NAME FROM order_item_changes)
    UNION ALL
    SELECT 'web_events', meta_action, commit_ts
    FROM (FROM raw_web_events UNION ALL BY NAME FROM web_event_changes)
), commits AS (
    SELECT DISTINCT unnest(['orders', 'order_items', 'web_events']) AS table_name, commit_ts
    FROM entries
    WHERE commit_ts IS NOT NULL
)
SELECT table_name, c.commit_ts,
       count(*) FILTER (e.commit_ts = c.commit_ts AND meta_action = 'INSERT') AS inserted,
       count(*) FILTER (e.commit_ts = c.commit_ts AND meta_action = 'DELETE') AS deleted,
       count(e.table_name) FILTER (e.commit_ts IS NULL)
           + count(*) FILTER (e.commit_ts <= c.commit_ts AND meta_action = 'INSERT')
           - count(*) FILTER (e.commit_ts <= c.commit_ts AND meta_action = 'DELETE') AS row_count
FROM commits c LEFT JOIN entries e USING (table_name)
GROUP BY table_name, c.commit_ts
