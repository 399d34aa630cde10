-- Each user's events, cut wherever more than 30 minutes pass.
-- uses: streamed_events
WITH paused AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp")
                  > INTERVAL 30 MINUTE AS after_pause
    FROM streamed_events
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit
    FROM paused
)
SELECT user_id, min("timestamp") AS visit_start, max("timestamp") AS visit_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, visit
