-- One row per browsing session.
-- uses: staged_web_events
SELECT session_id,
       first(user_id ORDER BY "timestamp" DESC, user_id) FILTER (user_id IS NOT NULL) AS user_id,
       min("timestamp") AS started_at, max("timestamp") AS ended_at,
       count(DISTINCT event_id) AS events,
       count(DISTINCT product_id) FILTER (event_type = 'product_view') AS products_viewed,
       first(referrer ORDER BY "timestamp", referrer) FILTER (referrer IS NOT NULL)
           AS entry_referrer,
       count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM staged_web_events
WHERE session_id IS NOT NULL
GROUP BY session_id
