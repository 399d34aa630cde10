-- What becomes of the second day's files, and the size of their raw tables afterwards.
-- uses: file_verdicts
WITH named AS (
    SELECT unnest([
        'orders/orders_0000001.csv', 'orders/orders_0000002.csv',
        'order_items/order_items_0000001.csv',
        'web_events/web_events_0000001.json', 'web_events/web_events_0000001.jsonl'
    ]) AS file_name
), outcomes AS (
    SELECT file_name, split_part(file_name, '/', 1) AS folder,
           CASE loads WHEN true THEN 'loaded' WHEN false THEN 'rejected' ELSE 'missing' END AS status,
           coalesce(rows_loaded, 0) AS rows_loaded
    FROM named LEFT JOIN file_verdicts USING (file_name)
)
SELECT file_name, status, rows_loaded,
       (sum(rows_loaded) OVER (PARTITION BY folder) + CASE folder
            WHEN 'orders' THEN (SELECT count(*) FROM raw_orders)
            WHEN 'order_items' THEN (SELECT count(*) FROM raw_order_items)
            ELSE (SELECT count(*) FROM raw_web_events) END)::BIGINT AS table_rows
FROM outcomes
