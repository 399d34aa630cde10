-- For each batch and step, its changes and the size of its staging table afterwards.
-- uses: merged_orders_by_batch, merged_order_items_by_batch, screened_web_events
WITH logged AS (
    SELECT batch_id, 'orders' AS step FROM order_changes
    UNION ALL SELECT batch_id, 'order_items' FROM order_item_changes
    UNION ALL SELECT batch_id, 'web_events' FROM web_event_changes
), sizes AS (
    SELECT 'orders' AS step, batch_id, count(*) AS n FROM merged_orders_by_batch GROUP BY batch_id
    UNION ALL
    SELECT 'order_items', batch_id, count(*) FROM merged_order_items_by_batch GROUP BY batch_id
    UNION ALL
    SELECT 'web_events', batch_id, sum(count(*)) OVER (ORDER BY batch_id NULLS FIRST)::BIGINT
    FROM screened_web_events WHERE outcome = 'kept' GROUP BY batch_id
), slots AS (
    SELECT DISTINCT batch_id, unnest(['orders', 'order_items', 'web_events']) AS step FROM logged
), counted AS (
    SELECT batch_id, step, count(logged.step) AS change_rows
    FROM slots LEFT JOIN logged USING (batch_id, step)
    GROUP BY batch_id, step
)
SELECT batch_id, step, change_rows, change_rows > 0 AS ran,
       coalesce((SELECT n FROM sizes s
                 WHERE s.step = c.step AND coalesce(s.batch_id <= c.batch_id, true)
                 ORDER BY s.batch_id DESC NULLS LAST LIMIT 1), 0) AS staged_rows
FROM counted c
