-- Events per five minutes and type.
-- uses: streamed_events
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start, event_type,
       count(*) AS events, count(user_id) AS signed_in_events
FROM streamed_events
GROUP BY ALL
