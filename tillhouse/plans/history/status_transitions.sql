-- The unambiguous updates that changed an order's status.
WITH halves AS (
    SELECT * REPLACE (upper(trim(status, ' ')) AS status)
    FROM order_changes
    WHERE meta_isupdate
    QUALIFY count(*) OVER (PARTITION BY batch_id, order_id, meta_action) = 1
)
SELECT was.status AS from_status, became.status AS to_status,
       count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg(epoch(became.commit_ts - became.order_date) / 3600)
           FILTER (became.commit_ts >= became.order_date) AS mean_age_hours
FROM halves was JOIN halves became USING (batch_id, order_id)
WHERE was.meta_action = 'DELETE' AND became.meta_action = 'INSERT'
  AND was.status IS DISTINCT FROM became.status
GROUP BY ALL
